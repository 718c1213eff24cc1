-- uses: filled_measures
SELECT *,
       CASE WHEN forecast > 0 THEN greatest(forecast, actual)
            WHEN forecast = 0 AND actual <> 0 THEN actual
            ELSE planned
       END AS final_value
FROM filled_measures
