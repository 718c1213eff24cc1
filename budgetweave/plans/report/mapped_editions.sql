-- The mapped plan of every snapshot and year.
-- uses: keyed_plan, keyed_mapping
SELECT snapshot_name, year_num, written_group, written_flow, month_text, group_name, flow,
       month_num, coalesce(sum(amount), 0) AS planned
FROM keyed_plan p
JOIN keyed_mapping m ON p.nature_key IS NOT DISTINCT FROM m.nature_key
WHERE written_group IS NOT NULL AND written_flow IS NOT NULL AND month_text IS NOT NULL
GROUP BY ALL
