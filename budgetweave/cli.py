"""Command-line interface. Each job is a subcommand with options derived from its signature."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from budgetweave.plans.catalog import JOBS
from budgetweave.scope import Chart, Scope
from budgetweave.session import build_session
from budgetweave.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish the result if an output path is set, and print the first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("data")
    num_rows = options.pop("show")
    parameters = inspect.signature(JOBS[job_name]).parameters
    if "scope" in parameters:
        scope_kwargs = {
            field.name: options.pop(field.name) for field in dataclasses.fields(Scope)
        }
        try:
            options["scope"] = Scope(**scope_kwargs)
        except ValueError as error:
            parser.error(str(error))
    output_path = None if "output" in parameters else options.pop("output")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("budgetweave").setLevel(logging.INFO)
    spark = build_session(f"budgetweave {job_name}")
    result_df = JOBS[job_name](spark, source, **options)
    if output_path:
        result_df = TableStore(spark, output_path).publish(job_name, result_df)
    if num_rows:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "budgetweave", description="Budget reconciliation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), job
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("--data", required=True, help="where the input tables are")
    parser.add_argument("--output", help="the store in which to publish the result")
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "scope":
            for field in dataclasses.fields(Scope):
                _add_option(
                    parser,
                    field.name,
                    field.type,
                    getattr(parameter.default, field.name),
                )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if annotation is bool:
        arg_kwargs = {"action": argparse.BooleanOptionalAction}
    elif annotation in (int, int | None):
        arg_kwargs = {"type": int}
    elif annotation in (str, str | None):
        arg_kwargs = {"type": str}
    elif annotation is Chart:
        arg_kwargs = {"type": lambda text: Chart(**json.loads(text)), "metavar": "JSON"}
    else:
        arg_kwargs = {"type": json.loads, "metavar": "JSON"}
    is_required = default is inspect.Parameter.empty
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, required=is_required, **arg_kwargs)
