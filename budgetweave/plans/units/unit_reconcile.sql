-- uses: unit_months, forecast_upsert
SELECT *,
       CASE WHEN forecast > 0 THEN greatest(forecast, actual)
            WHEN forecast = 0 AND actual <> 0 THEN actual
            ELSE planned
       END AS final_value
FROM (
    SELECT org_unit, group_name, month_num, coalesce(planned, 0) AS planned,
           coalesce(actual, 0) AS actual, CAST(coalesce(amount, 0) AS DECIMAL(38, 4)) AS forecast
    FROM unit_months
    FULL JOIN (SELECT * FROM forecast_upsert WHERE flow = 'despesa')
        USING (org_unit, group_name, month_num)
)
