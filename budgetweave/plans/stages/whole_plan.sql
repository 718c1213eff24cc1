SELECT * FROM plan_expense
UNION ALL BY NAME
SELECT * FROM plan_revenue
