-- uses: forecast_files_load
SELECT org_unit, flow, group_name, month_num,
       first(amount ORDER BY saved_at, file_id, line_no) AS first_amount,
       last(amount ORDER BY saved_at, file_id, line_no) AS current_amount,
       max(saved_at) AS last_saved_at, count(DISTINCT file_id) AS file_count
FROM forecast_files_load
WHERE org_unit IS NOT NULL AND group_name IS NOT NULL AND month_num BETWEEN 1 AND 12
GROUP BY ALL
