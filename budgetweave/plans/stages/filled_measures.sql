-- uses: sources_lined_up
SELECT flow, group_name, month_num, coalesce(planned, 0) AS planned, coalesce(actual, 0) AS actual,
       coalesce(forecast, 0) AS forecast
FROM sources_lined_up
