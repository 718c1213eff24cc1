-- uses: unit_months, ledger_load
WITH budgets AS (
    SELECT *, unnest([80, 100]) AS threshold_pct
    FROM (SELECT org_unit, group_name, sum(planned) AS budget FROM unit_months GROUP BY ALL)
    WHERE budget > 0
), timeline AS (
    SELECT org_unit, group_name, loaded_at,
           sum(amount) OVER (PARTITION BY org_unit, group_name ORDER BY loaded_at) AS spent
    FROM ledger_load
    WHERE flow = 'despesa' AND year_num = 2026
)
SELECT org_unit, group_name, threshold_pct, min(loaded_at) AS alerted_at, budget,
       first(spent ORDER BY loaded_at) AS spent
FROM timeline JOIN budgets USING (org_unit, group_name)
WHERE spent * 100 >= budget * threshold_pct
GROUP BY ALL
