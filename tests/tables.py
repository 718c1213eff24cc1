"""Row factories and helpers for building small input tables in tests."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from budgetweave.schemas import TABLE_SCHEMAS
from budgetweave.scope import DEFAULT_SCOPE


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def entry(
    entry_id, day="2026-01-15", amount=100, loaded="2026-01-16", **columns
) -> dict:
    """Build a ledger row with defaults for any unspecified columns."""
    return {
        "entry_id": entry_id,
        "posting_date": day and date.fromisoformat(day),
        "level1": "DESPESAS",
        "level3": "Staff",
        "level4": "Pay",
        "amount": money(amount),
        "org_unit": "North",
        "loaded_at": datetime.fromisoformat(loaded),
        **columns,
    }


def plan_row(nature="Salaries", month="1", amount=100, **columns) -> dict:
    """Build a plan row for the default snapshot and year."""
    return {
        "snapshot_name": DEFAULT_SCOPE.snapshot,
        "org_unit": "North",
        "nature": nature,
        "year_num": DEFAULT_SCOPE.year,
        "month_text": month,
        "amount": money(amount),
        **columns,
    }


def mapping_row(nature="Salaries", group_name="Staff", flow="Despesa") -> dict:
    return {"nature": nature, "group_name": group_name, "flow": flow}


def forecast_row(group_name, month_name, amount) -> dict:
    return {"group_name": group_name, "month_name": month_name, "amount": money(amount)}


def submitted_file(
    file_id, text, kind="despesa", saved="2026-01-01", org_unit="North"
) -> dict:
    return {
        "file_id": file_id,
        "org_unit": org_unit,
        "file_kind": kind,
        "saved_at": datetime.fromisoformat(saved),
        "file_text": text,
    }


def make_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **rows) -> str:
    """Write every input table to ``output_dir`` as Parquet, leaving unspecified tables empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
