-- uses: revenue_actuals, expense_actuals
SELECT 'receita' AS flow, * FROM revenue_actuals
UNION ALL
SELECT 'despesa', * FROM expense_actuals
