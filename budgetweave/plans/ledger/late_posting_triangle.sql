-- uses: ledger_load
SELECT *, sum(amount) OVER (period ORDER BY lag_months) AS known_amount,
       known_amount / nullif(sum(amount) OVER period, 0) AS completeness
FROM (
    SELECT flow, year_num, month_num,
           CAST(greatest(date_diff('month', posting_date, loaded_at), 0) AS INTEGER) AS lag_months,
           count(*) AS row_count, sum(amount) AS amount
    FROM ledger_load
    GROUP BY ALL
)
WINDOW period AS (PARTITION BY flow, year_num, month_num)
