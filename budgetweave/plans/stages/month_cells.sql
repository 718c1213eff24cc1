-- uses: group_rows
SELECT * EXCLUDE (period_total) FROM group_rows
