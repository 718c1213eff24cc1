-- uses: pivot_report, kpi_totals
SELECT section, period_total, kpi, kpi - period_total AS unlabelled
FROM pivot_report
JOIN (
    SELECT unnest(['receita', 'despesa', 'resumo']) AS section,
           unnest([revenue_total, expense_total, net_result]) AS kpi
    FROM kpi_totals
) USING (section)
WHERE is_total
