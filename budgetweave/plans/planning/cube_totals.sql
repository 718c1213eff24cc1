SELECT snapshot_name, CAST(grouping(entity_code, year_num, nature_code) AS INTEGER) AS total_mask,
       entity_code, year_num, nature_code, sum(amount) AS amount,
       count(DISTINCT action_name) AS action_count
FROM plan_cube
WHERE amount IS NOT NULL
GROUP BY snapshot_name, CUBE (entity_code, year_num, nature_code)
