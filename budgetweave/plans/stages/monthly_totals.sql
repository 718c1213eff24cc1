-- uses: reconcile
SELECT flow, month_num, sum(planned) AS planned, sum(actual) AS actual, sum(forecast) AS forecast,
       sum(final_value) AS final_value
FROM reconcile
GROUP BY ALL
