"""Tests for conforming sources with custom column names to the canonical schemas."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from budgetweave.plans.loads.jobs import source_conform
from budgetweave.plans.report.jobs import expense_actuals
from budgetweave.schemas import SchemaError
from budgetweave.sources.store import TableStore
from budgetweave.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import make_arrow_table, entry, make_df, plan_row, write_tables

ENTRIES = [entry(1, "2026-12-31"), entry(1, "2026-12-31"), entry(2, None, None)]
COLUMN_MAPPING = {
    "posting_date": "Data `lanç.`",
    "amount": "Vl. R$",
    "level3": "level4",
    "level4": "level3",
}


@pytest.fixture
def sources(tmp_path):
    """Return the plan directory and a location override for a ledger stored outside it."""
    year_end_timestamp = datetime(2026, 12, 31, 23, 59, 59, 999_999)
    posting_timestamps = pa.array([year_end_timestamp, year_end_timestamp, None])
    ledger = make_arrow_table("ledger_entries", ENTRIES).set_column(
        1, "posting_date", posting_timestamps
    )
    ledger = ledger.rename_columns(
        [COLUMN_MAPPING.get(name, name) for name in ledger.column_names]
    )
    ledger = ledger.append_column("amount", pa.array(["unrelated"] * 3))
    pq.write_table(
        ledger.select(ledger.column_names[::-1]), tmp_path / "journal.parquet"
    )
    data_dir = write_tables(
        tmp_path / "plans", plan_expense=[plan_row(), plan_row(amount=-30)]
    )
    return data_dir, {"ledger_entries": str(tmp_path / "journal.parquet")}


def test_conformed_tables_preserve_rows_for_downstream_jobs(spark, sources, tmp_path):
    (data_dir, locations), output_dir = sources, str(tmp_path / "store")
    columns = {"ledger_entries": COLUMN_MAPPING}
    totals_df = source_conform(
        spark, data_dir, output_dir, locations=locations, columns=columns
    )
    expected = [
        ("ledger_entries", 2026, date(2026, 12, 31), 2, 200),
        ("ledger_entries", None, None, 1, None),
        ("plan_expense", 2026, None, 2, 70),
    ]
    assert_same_rows(totals_df, expected)
    stored_df = read_table(spark, output_dir, "ledger_entries")
    assert_same_rows(stored_df, make_df(spark, "ledger_entries", ENTRIES).collect())
    assert_same_rows(expense_actuals(spark, output_dir), [("STAFF", 12, 200)])


def test_reports_missing_column_and_publishes_nothing(spark, sources, tmp_path):
    (data_dir, locations), output_dir = sources, str(tmp_path / "store")
    columns = {"ledger_entries": COLUMN_MAPPING, "plan_revenue": {"amount": "Orçado"}}
    with pytest.raises(SchemaError, match="plan_revenue: Orçado is missing"):
        source_conform(
            spark, data_dir, output_dir, locations=locations, columns=columns
        )
    assert not TableStore(spark, output_dir).has("ledger_entries")


@pytest.mark.parametrize(
    "columns", [{"ledger": {}}, {"ledger_entries": {"amuont": "memo"}}]
)
def test_rejects_unknown_table_or_column_in_mapping(spark, empty_dir, columns):
    with pytest.raises(ValueError, match="unknown"):
        source_conform(spark, empty_dir, columns=columns)
