"""Jobs for the budget report, its KPIs and KPI history."""
