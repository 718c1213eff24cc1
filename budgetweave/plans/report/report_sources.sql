-- The rows of the three sources of a reconciliation, on normalised keys.
-- uses: mapped_editions, labelled_ledger, forecast_months
SELECT 'planned' AS source, flow, group_name, month_num, planned AS amount
FROM mapped_editions
WHERE snapshot_name = 'PPA 2026 - 2026/Jan' AND year_num = 2026 AND flow IN ('receita', 'despesa')
UNION ALL
SELECT 'actual', flow, group_name, month_num, sum(amount)
FROM labelled_ledger
WHERE flow IS NOT NULL AND year_num = 2026
GROUP BY flow, group_name, month_num, level3, CASE WHEN flow = 'receita' THEN level4 END
UNION ALL
SELECT 'forecast', flow, group_name, month_num, amount FROM forecast_months
