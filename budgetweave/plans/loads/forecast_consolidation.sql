-- uses: forecast_upsert, forecast_months, report_sources, reconcile
WITH sent AS (
    SELECT flow, group_name, month_num, count(*) AS unit_count, sum(amount) AS submitted
    FROM forecast_upsert
    WHERE group_name <> ''
    GROUP BY ALL
), standing AS (
    SELECT flow, group_name, month_num, sum(amount) AS in_force FROM forecast_months GROUP BY ALL
), reported AS (
    SELECT flow, group_name, month_num, sum(final_value) AS total FROM reconcile GROUP BY ALL
)
SELECT flow, group_name, month_num, unit_count, submitted, in_force,
       coalesce(total, 0) AS final_before,
       sum(CASE WHEN submitted > 0 THEN greatest(submitted, coalesce(actual.amount, 0))
                WHEN submitted = 0 AND actual.amount <> 0 THEN actual.amount
                ELSE coalesce(planned.amount, 0)
           END) AS final_after
FROM sent
LEFT JOIN standing USING (flow, group_name, month_num)
LEFT JOIN reported USING (flow, group_name, month_num)
LEFT JOIN (FROM report_sources WHERE source = 'planned') planned USING (flow, group_name, month_num)
LEFT JOIN (FROM report_sources WHERE source = 'actual') actual USING (flow, group_name, month_num)
GROUP BY ALL
