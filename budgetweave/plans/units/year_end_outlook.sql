-- uses: unit_reconcile
SELECT org_unit, group_name, sum(planned) AS budget,
       coalesce(sum(actual) FILTER (month_num <= 9), 0) AS closed_actual,
       coalesce(sum(final_value) FILTER (month_num > 9), 0) AS open_estimate,
       closed_actual + open_estimate AS outlook,
       budget - outlook AS headroom
FROM unit_reconcile
GROUP BY org_unit, group_name
