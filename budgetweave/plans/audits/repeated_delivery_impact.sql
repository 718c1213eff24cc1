-- uses: ledger_load, actuals_refresh
SELECT key.flow, key.group_name, key.month_num, reported_actual,
       coalesce(amount, 0) AS current_actual, reported_actual - current_actual AS excess
FROM (
    SELECT struct_pack(flow, group_name, month_num) AS key, sum(amount) AS reported_actual
    FROM ledger_load
    WHERE year_num = 2026
    GROUP BY key
)
LEFT JOIN (
    SELECT struct_pack(flow, group_name, month_num) AS key, amount
    FROM actuals_refresh
    WHERE year_num = 2026
) USING (key)
WHERE excess <> 0
