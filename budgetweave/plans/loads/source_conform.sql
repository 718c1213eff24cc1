SELECT table_name, year_num, posting_date, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT 'ledger_entries' AS table_name, CAST(year(posting_date) AS INTEGER) AS year_num,
           posting_date, amount
    FROM ledger_entries
    UNION ALL
    SELECT 'plan_expense', year_num, NULL, amount FROM plan_expense
    UNION ALL
    SELECT 'plan_revenue', year_num, NULL, amount FROM plan_revenue
)
GROUP BY ALL
