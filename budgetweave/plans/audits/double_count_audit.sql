-- uses: report_sources, reconcile, reconcile_collapsed
SELECT key.flow, key.group_name, key.month_num, plan_rows, actual_rows, forecast_rows,
       reported_value, collapsed_value, reported_value - collapsed_value AS excess
FROM (
    SELECT struct_pack(flow, group_name, month_num) AS key, sum(final_value) AS reported_value
    FROM reconcile
    GROUP BY key
    HAVING count(*) > 1
)
JOIN (
    SELECT struct_pack(flow, group_name, month_num) AS key,
           count(*) FILTER (source = 'planned') AS plan_rows,
           count(*) FILTER (source = 'actual') AS actual_rows,
           count(*) FILTER (source = 'forecast') AS forecast_rows
    FROM report_sources
    GROUP BY key
) USING (key)
JOIN (
    SELECT struct_pack(flow, group_name, month_num) AS key, final_value AS collapsed_value
    FROM reconcile_collapsed
) USING (key)
