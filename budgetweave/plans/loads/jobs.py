"""Jobs that validate source data, load it into stored tables and apply incremental updates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from budgetweave.functions.months import first_day_of_month
from budgetweave.operators import forecast, mapping, submissions
from budgetweave.operators.deliveries import batch_number, loaded_between
from budgetweave.operators.reconcile import Sources
from budgetweave.plans.books import BudgetDataset
from budgetweave.plans.loads import storing
from budgetweave.schemas import TABLE_SCHEMAS
from budgetweave.scope import DEFAULT_SCOPE, EXPENSE, REVENUE, Scope
from budgetweave.sources.csv_files import write_forecast_csv, write_mapping_csv
from budgetweave.sources.store import TableStore
from budgetweave.sources.tables import conform_to_schema, read_table
from budgetweave.sources.workspace import materialize, scratch_scope


def source_conform(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    locations: Mapping[str, str] | None = None,
    columns: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Conform the source ledger and plans to the standard schemas and return control totals.

    ``locations`` overrides a table's default Parquet path, ``<data_dir>/<table>.parquet``.
    ``columns`` maps standard to source column names, e.g. ``{"plan_revenue": {"amount": "Valor"}}``.
    Posting timestamps are truncated to dates; other values are unchanged. The three tables are
    published atomically, and downstream jobs read them by using ``output`` as their ``data_dir``.
    """
    locations = locations or {}
    columns = columns or {}
    if unknown_tables := sorted({*locations, *columns} - set(storing.SOURCE_TABLES)):
        raise ValueError(
            f"unknown tables {unknown_tables}, expected some of {storing.SOURCE_TABLES}"
        )
    tables = {}
    for name in storing.SOURCE_TABLES:
        source_df = spark.read.parquet(
            locations.get(name, f"{data_dir}/{name}.parquet")
        )
        tables[name] = conform_to_schema(
            name, source_df, TABLE_SCHEMAS[name], columns.get(name, {})
        )
    return storing.store_sources(TableStore(spark, output), tables)


def mapping_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records from the submitted mapping files and quarantine malformed lines."""
    lines = submissions.parse_mapping_files(read_table(spark, data_dir, "csv_files"))
    return storing.store_parsed_lines(TableStore(spark, output), "mapping", lines)


def forecast_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records from the submitted forecast files and quarantine malformed lines."""
    lines = submissions.parse_forecast_files(read_table(spark, data_dir, "csv_files"))
    return storing.store_parsed_lines(TableStore(spark, output), "forecast", lines)


def ledger_load(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Load all years' revenue and expense rows with flow and group, and quarantine the rest."""
    raw_entries = read_table(spark, data_dir, "ledger_entries")
    return storing.store_postings(TableStore(spark, output), raw_entries, scope.chart)


def plan_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    only_snapshot: str | None = None,
) -> DataFrame:
    """Load plan lines with their group, flow and month, and quarantine rejected rows.

    Loads all snapshots, or just ``only_snapshot``. Only their partitions are overwritten.
    """
    dataset = BudgetDataset(spark, data_dir)
    plan_df = dataset.whole_plan()
    if only_snapshot is not None:
        plan_df = plan_df.filter(col("snapshot_name") == only_snapshot)
    return storing.store_snapshots(
        TableStore(spark, output), plan_df, dataset.table("nature_map")
    )


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Upsert ledger rows into ``entries``: first those loaded in prior years, then the rest."""
    store = TableStore(spark, output)
    raw_entries = read_table(spark, data_dir, "ledger_entries")
    year_start = first_day_of_month(scope.year)
    storing.merge_entries(store, raw_entries.filter(loaded_between(None, year_start)))
    storing.merge_entries(store, raw_entries.filter(loaded_between(year_start, None)))
    return store.read("entries")


def actuals_refresh(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Build monthly actuals as of July 1, then refresh them to October 1 and to the latest load."""
    store = TableStore(spark, output)
    raw_entries = read_table(spark, data_dir, "ledger_entries")
    for cutoff in (
        first_day_of_month(scope.year, 7),
        first_day_of_month(scope.year, 10),
        None,
    ):
        storing.refresh_actuals(store, raw_entries, cutoff, scope.chart)
    return store.read("monthly_actuals")


def forecast_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Upsert the unit forecast files in ingestion order and return the active forecasts."""
    store = TableStore(spark, output)
    files = read_table(spark, data_dir, "csv_files")
    batch_col = batch_number(files, col("file_id"), batches)
    for batch_id in range(batches):
        storing.merge_forecast_files(store, files.filter(batch_col == batch_id))
    return forecast.filter_active_forecasts(store.read("unit_forecasts"))


def forecast_consolidation(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Roll up unit forecasts into new forecast CSVs and return the impact on final values.

    Each total replaces all forecast rows for its group and month. The inputs are not modified.
    """
    dataset = BudgetDataset(spark, data_dir, scope)
    with scratch_scope(), TableStore(spark, output).publishing() as txn:
        active_forecasts = forecast.filter_active_forecasts(
            forecast.last_word(dataset.forecast_records())
        )
        totals = materialize(forecast.roll_up_unit_forecasts(active_forecasts))
        revenue = forecast.consolidate_forecast(
            dataset.table("forecast_revenue"), REVENUE, totals
        )
        expense = forecast.consolidate_forecast(
            dataset.table("forecast_expense"), EXPENSE, totals
        )
        write_forecast_csv(revenue, txn.export_folder("revenue_forecast_csv"))
        write_forecast_csv(expense, txn.export_folder("expense_forecast_csv"))
        # Materialize so that both reconciliations share a single scan of the ledger and the plan.
        planned = materialize(dataset.mapped_plan())
        actuals = materialize(dataset.actuals())
        sources = Sources.of(planned, actuals, dataset.forecast())
        new_forecast = forecast.union_forecasts(revenue, expense)
        effects = forecast.compute_consolidation_effects(
            totals, sources, new_forecast, scope.month_end
        )
        return txn.replace("consolidation_effects", effects)


def mapping_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the proposed rows into the mapping and export it as a new CSV for the report."""
    dataset = BudgetDataset(spark, data_dir)
    merged_mapping = mapping.upsert_proposals(
        dataset.table("nature_map"), dataset.mapping_proposals()
    )
    with TableStore(spark, output).publishing() as txn:
        stored_mapping = txn.replace("merged_mapping", merged_mapping)
        write_mapping_csv(stored_mapping, txn.export_folder("mapping_csv"))
    return stored_mapping
