-- uses: whole_plan
SELECT * FROM whole_plan WHERE snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
