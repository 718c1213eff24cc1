-- uses: keyed_plan, keyed_mapping
SELECT snapshot_name, year_num, p.nature_key AS nature,
       CASE WHEN groups IS NULL THEN 'unmapped' WHEN groups = 0 THEN 'no_group' ELSE 'bad_flow' END
           AS reason,
       count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM keyed_plan p
LEFT JOIN (
    SELECT nature_key, bool_or(usable) AS usable, count(group_name) AS groups
    FROM keyed_mapping
    GROUP BY ALL
) m ON p.nature_key IS NOT DISTINCT FROM m.nature_key
WHERE usable IS NOT TRUE
GROUP BY ALL
