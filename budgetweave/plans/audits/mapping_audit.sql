-- uses: keyed_plan, keyed_mapping
SELECT m.nature_key AS nature, map_rows, target_count, count(table_flow) AS plan_rows,
       coalesce(sum(amount), 0) AS plan_amount,
       CASE WHEN target_count > 1 THEN 'conflict'
            WHEN map_rows > 1 THEN 'repeated'
            WHEN plan_rows = 0 THEN 'unused'
            ELSE 'single'
       END AS status
FROM (
    SELECT nature_key, count(*) AS map_rows, count(DISTINCT (group_name, flow)) AS target_count
    FROM keyed_mapping
    GROUP BY ALL
) m
LEFT JOIN (
    SELECT * FROM keyed_plan WHERE snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
) p
    ON p.nature_key IS NOT DISTINCT FROM m.nature_key
GROUP BY m.nature_key, map_rows, target_count
