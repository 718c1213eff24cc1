-- uses: keyed_plan, mapped_editions, labelled_ledger, forecast_months
WITH editions AS (
    SELECT DISTINCT snapshot_name, year_num
    FROM keyed_plan
    WHERE snapshot_name IS NOT NULL AND year_num IS NOT NULL
), planned AS (
    SELECT struct_pack(snapshot_name, year_num, flow, group_name, month_num) AS key, planned
    FROM mapped_editions
), actuals AS (
    SELECT struct_pack(snapshot_name, year_num, flow, group_name, month_num) AS key,
           sum(amount) AS actual
    FROM labelled_ledger JOIN editions USING (year_num)
    GROUP BY key, level3, CASE WHEN flow = 'receita' THEN level4 END
), forecasts AS (
    SELECT struct_pack(snapshot_name, year_num, flow, group_name, month_num) AS key,
           amount AS forecast
    FROM (SELECT *, 2026 AS year_num FROM forecast_months) JOIN editions USING (year_num)
), resolved AS (
    SELECT key.*,
           CASE WHEN forecast > 0 THEN greatest(forecast, actual)
                WHEN coalesce(forecast, 0) = 0 AND actual <> 0 THEN actual
                ELSE planned
           END AS final_value
    FROM (SELECT * FROM planned FULL JOIN actuals USING (key) FULL JOIN forecasts USING (key))
)
SELECT snapshot_name, year_num, CAST(month_end AS INTEGER) AS month_end,
       coalesce(sum(final_value) FILTER (flow = 'receita' AND month_num <= month_end), 0)
           AS revenue_total,
       coalesce(sum(final_value) FILTER (flow = 'despesa' AND month_num <= month_end), 0)
           AS expense_total,
       revenue_total - expense_total AS net_result
FROM (SELECT *, unnest(range(1, 13)) AS month_end FROM editions)
LEFT JOIN resolved USING (snapshot_name, year_num)
GROUP BY snapshot_name, year_num, month_end
