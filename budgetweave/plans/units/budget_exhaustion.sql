-- uses: unit_variance, ledger_load
SELECT org_unit, group_name, planned_ytd AS budget, coalesce(sum(amount), 0) AS spent,
       planned_ytd - spent AS remaining,
       min(posting_date) FILTER (spent_by_then > planned_ytd) AS exhausted_on
FROM unit_variance
LEFT JOIN (
    SELECT org_unit, group_name, posting_date, amount,
           sum(amount) OVER (PARTITION BY org_unit, group_name ORDER BY posting_date)
               AS spent_by_then
    FROM ledger_load
    WHERE flow = 'despesa' AND year_num = 2026
) USING (org_unit, group_name)
WHERE month_num = 12 AND planned_ytd > 0
GROUP BY org_unit, group_name, planned_ytd
