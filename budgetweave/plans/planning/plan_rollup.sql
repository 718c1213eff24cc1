SELECT snapshot_name, year_num, depth,
       CASE WHEN depth >= 1 THEN org_unit END AS org_unit,
       CASE WHEN depth >= 2 THEN initiative END AS initiative,
       CASE WHEN depth >= 3 THEN action_name END AS action_name,
       coalesce(sum(amount), 0) AS amount, count(DISTINCT nature_code) AS nature_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM plan_expense)
GROUP BY ALL
