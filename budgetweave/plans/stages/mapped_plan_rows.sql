-- uses: keyed_plan, keyed_mapping
SELECT snapshot_name, org_unit, initiative, action_name, nature_code, p.nature_key AS nature,
       year_num, month_text, amount, written_group AS group_name, written_flow AS flow
FROM keyed_plan p
JOIN keyed_mapping m ON p.nature_key IS NOT DISTINCT FROM m.nature_key
WHERE snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
