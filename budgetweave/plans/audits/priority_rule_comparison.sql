-- uses: reconcile_collapsed
SELECT flow, group_name, month_num, final_value,
       coalesce(nullif(actual, 0), nullif(forecast, 0), planned) AS documented_value,
       CASE WHEN actual <> 0 AND forecast = 0 THEN planned - actual END AS projection,
       final_value - documented_value AS difference
FROM reconcile_collapsed
