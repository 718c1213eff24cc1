-- uses: monthly_totals
SELECT month_num,
       coalesce(r.planned, 0) AS revenue_planned, coalesce(r.actual, 0) AS revenue_actual,
       coalesce(r.forecast, 0) AS revenue_forecast,
       coalesce(r.final_value, 0) AS revenue_final_value,
       coalesce(e.planned, 0) AS expense_planned, coalesce(e.actual, 0) AS expense_actual,
       coalesce(e.forecast, 0) AS expense_forecast,
       coalesce(e.final_value, 0) AS expense_final_value
FROM (SELECT * FROM monthly_totals WHERE flow = 'receita') r
FULL JOIN (SELECT * FROM monthly_totals WHERE flow = 'despesa') e USING (month_num)
