-- uses: keyed_plan, keyed_mapping
SELECT snapshot_name, year_num, month_num, flow, group_name, org_unit, initiative, action_name,
       nature_code, p.nature_key AS nature, amount
FROM keyed_plan p
JOIN keyed_mapping m ON p.nature_key IS NOT DISTINCT FROM m.nature_key
WHERE usable AND month_num BETWEEN 1 AND 12
  AND snapshot_name IS NOT NULL AND year_num IS NOT NULL AND amount IS NOT NULL
