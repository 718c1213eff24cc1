-- The year's expense budget and spending of each unit, group and month that has either.
-- uses: plan_load, ledger_load
SELECT org_unit, group_name, month_num, coalesce(planned, 0) AS planned,
       coalesce(actual, 0) AS actual
FROM (
    SELECT org_unit, group_name, month_num, sum(amount) AS planned
    FROM plan_load
    WHERE flow = 'despesa' AND year_num = 2026 AND snapshot_name = 'PPA 2026 - 2026/Jan'
    GROUP BY ALL
)
FULL JOIN (
    SELECT org_unit, group_name, month_num, sum(amount) AS actual
    FROM ledger_load
    WHERE flow = 'despesa' AND year_num = 2026
    GROUP BY ALL
) USING (org_unit, group_name, month_num)
WHERE org_unit IS NOT NULL AND group_name IS NOT NULL
