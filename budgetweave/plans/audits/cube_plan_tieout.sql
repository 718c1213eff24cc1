-- uses: keyed_plan
SELECT cell.*, cube_amount, plan_amount,
       coalesce(cube_amount, 0) - coalesce(plan_amount, 0) AS difference,
       CASE WHEN cube_amount IS NULL THEN 'plan_only'
            WHEN plan_amount IS NULL THEN 'cube_only'
            ELSE 'differs'
       END AS status
FROM (
    SELECT *
    FROM (
        SELECT struct_pack(org_unit, action_name, nature_code, month_num) AS cell,
               sum(amount) AS cube_amount
        FROM plan_cube
        WHERE entity_code = 26 AND snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
        GROUP BY cell
    )
    FULL JOIN (
        SELECT struct_pack(org_unit, action_name, nature_code, month_num) AS cell,
               sum(amount) AS plan_amount
        FROM keyed_plan
        WHERE table_flow = 'despesa' AND snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026
        GROUP BY cell
    ) USING (cell)
)
WHERE difference <> 0
