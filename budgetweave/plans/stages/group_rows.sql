-- uses: flow_tables
SELECT * EXCLUDE (row_no, is_total) FROM flow_tables WHERE NOT is_total
