-- uses: forecast_files_load
SELECT org_unit, flow, group_name, month_num, amount, file_id, saved_at
FROM forecast_files_load
WHERE org_unit IS NOT NULL AND group_name IS NOT NULL AND month_num BETWEEN 1 AND 12
QUALIFY row_number() OVER (
    PARTITION BY org_unit, flow, group_name, month_num
    ORDER BY saved_at DESC, file_id DESC, line_no DESC
) = 1 AND amount IS NOT NULL
