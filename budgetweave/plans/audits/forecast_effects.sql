-- uses: forecast_months, reconcile, plan_beside_actuals
WITH entered AS (
    SELECT struct_pack(flow, group_name, month_num) AS key, count(*) AS forecast_rows,
           coalesce(sum(amount), 0) AS forecast
    FROM forecast_months
    GROUP BY key
), reported AS (
    SELECT struct_pack(flow, group_name, month_num) AS key, sum(final_value) AS with_forecast,
           list(DISTINCT CASE WHEN forecast > 0 AND forecast >= actual THEN 'applied'
                              WHEN forecast > 0 THEN 'overtaken_by_actual'
                              WHEN forecast < 0 THEN 'forces_plan'
                              ELSE 'ignored_as_zero'
                         END) AS effects
    FROM reconcile
    GROUP BY key
), unforecast AS (
    SELECT struct_pack(flow, group_name, month_num) AS key,
           sum(coalesce(nullif(actual, 0), planned)) AS without_forecast
    FROM plan_beside_actuals
    WHERE month_num <= 12
    GROUP BY key
)
SELECT key.flow, key.group_name, key.month_num, forecast_rows, forecast,
       if(len(effects) > 1, 'mixed', coalesce(effects[1], 'not_reported')) AS effect,
       coalesce(with_forecast, 0) - coalesce(without_forecast, 0) AS impact
FROM entered LEFT JOIN reported USING (key) LEFT JOIN unforecast USING (key)
