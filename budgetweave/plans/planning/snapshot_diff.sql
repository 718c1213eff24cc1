-- uses: keyed_plan
WITH cells AS (
    SELECT snapshot_name,
           struct_pack(org_unit, initiative, action_name, nature_code, month_num) AS cell,
           coalesce(sum(amount), 0) AS amount
    FROM keyed_plan
    WHERE table_flow = 'despesa' AND year_num = 2026
    GROUP BY ALL
), compared AS (
    SELECT *
    FROM (SELECT cell, amount AS old_amount FROM cells WHERE snapshot_name = 'PPA 2026 - 2026/Jan')
    FULL JOIN (
        SELECT cell, amount AS new_amount FROM cells WHERE snapshot_name = 'PPA 2026 - 2026/Jul'
    )
        USING (cell)
)
SELECT cell.*,
       CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL
           THEN 'removed' ELSE 'changed' END
           AS status,
       old_amount, new_amount, coalesce(new_amount, 0) - coalesce(old_amount, 0) AS difference
FROM compared
WHERE old_amount IS DISTINCT FROM new_amount
