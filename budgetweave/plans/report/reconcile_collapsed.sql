-- uses: report_sources
SELECT flow, group_name, month_num,
       coalesce(sum(amount) FILTER (source = 'planned'), 0) AS planned,
       coalesce(sum(amount) FILTER (source = 'actual'), 0) AS actual,
       coalesce(sum(amount) FILTER (source = 'forecast'), 0) AS forecast,
       CASE WHEN forecast > 0 THEN greatest(forecast, actual)
            WHEN forecast = 0 AND actual <> 0 THEN actual
            ELSE planned
       END AS final_value
FROM report_sources
WHERE month_num <= 12
GROUP BY flow, group_name, month_num
