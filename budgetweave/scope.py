"""Run parameters: the budget year, plan snapshot and chart of accounts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

REVENUE = "receita"
EXPENSE = "despesa"
FLOWS = (REVENUE, EXPENSE)

# Ledger account classes for each flow, and label overrides for revenue accounts that are reported
# separately from their account group.
REVENUE_CLASSES = ("RECEITAS", "RECEITAS EXCLUSIVAS DO ORÇAMENTO")
EXPENSE_CLASSES = ("DESPESAS", "DESPESAS EXCLUSIVAS DO ORÇAMENTO")
REVENUE_LABELS = {
    "CONTRIBUIÇÃO SOCIAL DO NACIONAL(CSN)": "CONTRIBUIÇÃO SOCIAL DO NACIONAL (CSN)"
}


def check_month(name: str, month: int) -> None:
    """Raise ``ValueError`` unless ``month`` is an integer from 1 to 12."""
    if isinstance(month, bool) or not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"{name} must be a whole number from 1 to 12, not {month!r}")


@dataclass(frozen=True)
class Chart:
    """Chart of accounts that maps ledger accounts to flows and report groups.

    Account classes are matched exactly. ``revenue_labels`` maps a revenue account, matched
    case-insensitively, to its report label.
    """

    revenue_classes: tuple[str, ...] = REVENUE_CLASSES
    expense_classes: tuple[str, ...] = EXPENSE_CLASSES
    revenue_labels: Mapping[str, str] = field(default_factory=REVENUE_LABELS.copy)

    def classes(self, *flows: str) -> list[str]:
        """Return the account classes for the given flows."""
        classes_by_flow = {REVENUE: self.revenue_classes, EXPENSE: self.expense_classes}
        return [name for flow in flows for name in classes_by_flow[flow]]


@dataclass(frozen=True)
class Scope:
    """Shared job parameters. Months are validated on construction, before any data is read.

    Attributes:
        year: The budget year.
        snapshot: The plan version used as the budget.
        month_end: The last month included in the report.
        last_closed_month: The last month of ``year`` whose actuals are complete.
        entity: The organisation's code in the planning cube.
        chart: The chart of accounts.
    """

    year: int = 2026
    snapshot: str = "PPA 2026 - 2026/Jan"
    month_end: int = 12
    last_closed_month: int = 9
    entity: int = 26
    chart: Chart = field(default_factory=Chart)

    def __post_init__(self) -> None:
        check_month("month_end", self.month_end)
        check_month("last_closed_month", self.last_closed_month)


DEFAULT_SCOPE = Scope()
DEFAULT_CHART = DEFAULT_SCOPE.chart
