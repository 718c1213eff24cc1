SELECT * FROM plan_expense WHERE snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
