-- uses: keyed_plan
SELECT if(table_flow = 'despesa', 'plan_expense', 'plan_revenue') AS source_table, nature_code,
       count(*) AS row_count, sum(amount) AS amount
FROM keyed_plan
WHERE snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
GROUP BY ALL
