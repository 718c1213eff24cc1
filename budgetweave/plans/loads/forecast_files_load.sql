-- uses: forecast_records
SELECT * EXCLUDE (month_name) FROM forecast_records
