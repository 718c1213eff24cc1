SELECT snapshot_name, NULL::VARCHAR AS org_unit, NULL::VARCHAR AS initiative,
       NULL::VARCHAR AS action_name, nature_code, nature, year_num, month_text, amount
FROM plan_revenue
WHERE snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
