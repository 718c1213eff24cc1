"""Budget reconciliation and reporting on Spark.

Joins ledger actuals, a budget plan and manual forecasts by report group and month, resolves a final
value for each combination, and builds revenue, expense and surplus/deficit reports.
"""

from budgetweave.scope import EXPENSE, REVENUE, Chart, Scope

__all__ = ["EXPENSE", "REVENUE", "Chart", "Scope"]
