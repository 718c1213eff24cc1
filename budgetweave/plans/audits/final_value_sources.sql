-- uses: reconcile
SELECT flow, month_num,
       CASE WHEN forecast > 0 THEN if(forecast >= actual, 'forecast', 'actual_over_forecast')
            WHEN forecast = 0 THEN if(actual <> 0, 'actual', 'plan')
            ELSE 'plan_over_negative_forecast'
       END AS value_source,
       count(*) AS row_count, sum(actual) AS actual, sum(final_value) AS final_value
FROM reconcile
GROUP BY ALL
