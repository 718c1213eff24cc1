SELECT snapshot_caption AS snapshot_name, unit_caption AS org_unit,
       initiative_caption AS initiative,
       action_caption AS action_name, code_caption AS nature_code, nature_caption AS nature,
       2026 AS year_num, month_caption AS month_text, adjusted_value AS amount
FROM cube_export
WHERE snapshot_caption = 'PPA 2026 - 2026/Jan'
  AND TRY_CAST(regexp_replace(year_caption, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS DOUBLE) = 2026
