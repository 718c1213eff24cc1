SELECT snapshot_name, org_unit, initiative, action_name, nature_code, nature, year_num, month_num,
       sum(amount) AS amount
FROM plan_cube
WHERE entity_code = 26 AND year_month BETWEEN 202601 AND 202612
GROUP BY ALL
HAVING count(amount) > 0
