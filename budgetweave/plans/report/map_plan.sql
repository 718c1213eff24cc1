-- uses: mapped_editions
SELECT written_group AS group_name, written_flow AS flow, month_num, planned
FROM mapped_editions
WHERE snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
