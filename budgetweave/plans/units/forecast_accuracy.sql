-- uses: forecast_files_load, ledger_load
SELECT flow, group_name,
       CAST(date_diff('month', saved_at, make_date(2026, month_num, 1)) AS INTEGER) AS lead_months,
       count(*) AS forecast_count,
       sum(amount - coalesce(actual, 0)) AS bias,
       sum(abs(amount - coalesce(actual, 0))) AS absolute_error,
       absolute_error / nullif(sum(abs(actual)), 0) AS error_rate
FROM forecast_files_load
LEFT JOIN (
    SELECT org_unit, flow, group_name, month_num, sum(amount) AS actual
    FROM ledger_load
    WHERE year_num = 2026
    GROUP BY ALL
) USING (org_unit, flow, group_name, month_num)
WHERE org_unit IS NOT NULL AND group_name IS NOT NULL AND amount IS NOT NULL
  AND month_num BETWEEN 1 AND 9
GROUP BY flow, group_name, lead_months
