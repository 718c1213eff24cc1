"""Registry of all runnable jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from budgetweave.plans.audits import jobs as audits
from budgetweave.plans.extracts import jobs as extracts
from budgetweave.plans.learning import jobs as learning
from budgetweave.plans.ledger import jobs as ledger
from budgetweave.plans.loads import jobs as loads
from budgetweave.plans.planning import jobs as planning
from budgetweave.plans.report import jobs as report
from budgetweave.plans.stages import jobs as stages
from budgetweave.plans.units import jobs as units
from budgetweave.streaming import jobs as streaming

_JOB_MODULES = (
    report,
    loads,
    extracts,
    units,
    audits,
    ledger,
    planning,
    learning,
    streaming,
    stages,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
