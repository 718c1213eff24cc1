"""Tests for input sources: CSV files, databases, SQL statements and cube exports."""

from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from budgetweave.operators import cube, ledger
from budgetweave.plans.report.jobs import budget_kpis
from budgetweave.schemas import SchemaError
from budgetweave.sources import csv_files
from budgetweave.sources.statements import run_statement
from budgetweave.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import entry, make_df, mapping_row, write_tables


@pytest.fixture
def csv_file(tmp_path):
    def write(text):
        path = tmp_path / f"{uuid4()}.csv"
        path.write_bytes(text.encode())
        return str(path)

    return write


def test_mapping_resolves_columns_by_position(spark, csv_file):
    lines = [
        '"De, a",Para,Tipo',
        'Água,"A, ""B""",Despesa',
        "",
        "NA,,Receita",
        " x",
        "",
    ]
    text = "\N{BYTE ORDER MARK}" + "\r\n".join(lines)
    expected = [
        ("Água", 'A, "B"', "Despesa"),
        ("NA", None, "Receita"),
        (" x", None, None),
    ]
    assert_same_rows(csv_files.read_mapping_csv(spark, csv_file(text)), expected)


def test_mapping_round_trips_through_csv(spark, tmp_path):
    rows = [(" a\t", 'b,"c"', "x\\"), ("two\nlines", None, "#"), (None, None, None)]
    rows += [("nature", "group_name", "flow"), ("#first", "\N{NO-BREAK SPACE}", " ")]
    path = str(tmp_path / "mapping")
    csv_files.write_mapping_csv(
        make_df(spark, "nature_map", [mapping_row(*r) for r in rows]), path
    )
    assert_same_rows(csv_files.read_mapping_csv(spark, path), rows)


def test_mapping_is_required_and_has_three_columns(spark, tmp_path, csv_file):
    with pytest.raises(FileNotFoundError):
        csv_files.read_mapping_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(SchemaError):
        csv_files.read_mapping_csv(spark, csv_file("a;b;c\nx;y;z\n"))


def test_forecast_resolves_columns_by_name(spark, csv_file):
    text = "\N{BYTE ORDER MARK}Valor,Obs,Mes,Grupo\n10.5,x,jan,Staff\n,,fev,Staff\n\n"
    expected = [("Staff", "jan", Decimal("10.5")), ("Staff", "fev", None)]
    assert_same_rows(csv_files.read_forecast_csv(spark, csv_file(text)), expected)


def test_forecast_prefers_month_number(spark, csv_file):
    forecast = csv_files.read_forecast_csv(
        spark, csv_file("Grupo,Mes,MesNum,Valor\nA,jan,3,1\n")
    )
    assert_same_rows(forecast.select("month_num"), [(3,)])


def test_forecast_is_optional(spark, tmp_path, csv_file):
    for path in (
        None,
        str(tmp_path / "absent.csv"),
        csv_file(""),
        csv_file("Grupo,Mes,Valor\n"),
    ):
        forecast = csv_files.read_forecast_csv(spark, path)
        assert (forecast.columns, forecast.count()) == (
            ["group_name", "month_name", "amount"],
            0,
        )


def test_invalid_forecast_raises(spark, csv_file):
    with pytest.raises(SchemaError, match="Valor"):
        csv_files.read_forecast_csv(spark, csv_file("Grupo,Mes\nA,jan\n"))
    for line, message in {
        "A,jan,ten": "not an amount",
        "A,jan,12,50": "more fields",
    }.items():
        with pytest.raises(SparkRuntimeException, match=message):
            csv_files.read_forecast_csv(
                spark, csv_file(f"Grupo,Mes,Valor\n{line}\n")
            ).collect()


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        (b'"A,jan,1\nB,fev,2\n', "bad quoting"),
        (b'"A,jan,1\n"B",fev,2\n', "bad quoting"),
        (b"A,jan,12,,50\n", "more fields"),
        ("Serviços,jan,1\n".encode("cp1252"), "not UTF-8"),
    ],
)
def test_malformed_csv_raises_even_when_rows_are_filtered_out(
    spark, tmp_path, body, complaint
):
    (tmp_path / "edited.csv").write_bytes(b"Grupo,Mes,Valor\n" + body)
    for read in (csv_files.read_forecast_csv, csv_files.read_mapping_csv):
        with pytest.raises(SparkRuntimeException, match=complaint):
            read(spark, str(tmp_path / "edited.csv")).filter(
                "group_name = 'other'"
            ).count()


def test_csv_accepts_mixed_line_endings(spark, csv_file):
    mapping = csv_files.read_mapping_csv(
        spark, csv_file("a,b,c\nx,y,Despesa\r\nz,y,Receita,\r")
    )
    assert_same_rows(mapping, [("x", "y", "Despesa"), ("z", "y", "Receita")])


def test_directory_read_resolves_headers_per_file(spark, tmp_path, csv_file):
    csv_file("Grupo,Mes,Valor\nA,jan,1\n")
    csv_file("Mes,Grupo,Valor\nfev,B,2\n")
    csv_file("Valor,MesNum,Grupo\n3,3,C\n")
    forecast = csv_files.read_forecast_csv(spark, str(tmp_path))
    assert_same_rows(forecast, [("A", 1, 1), ("B", 2, 2), ("C", 3, 3)])


def test_read_table_requires_columns_applies_renames_and_casts_dates(spark, tmp_path):
    ledger = make_df(spark, "ledger_entries", [entry(1)])
    timestamp_df = ledger.withColumn(
        "posting_date", ledger.posting_date.cast("timestamp_ntz")
    )
    data_dir = write_tables(tmp_path)
    source_df = timestamp_df.withColumnRenamed("amount", "VALOR")
    pq.write_table(source_df.toArrow(), tmp_path / "ledger_entries.parquet")
    with pytest.raises(SchemaError, match="amount is missing"):
        budget_kpis(spark, data_dir)
    renamed = read_table(spark, data_dir, "ledger_entries", renames={"VALOR": "amount"})
    assert_same_rows(renamed, ledger.collect())


def test_sql_parameters_are_bound_as_literals(spark):
    # Synthetic SQL injection payload for this test.
    payload = "x' OR '1'='1"
    statement = "SELECT :a, ':b {c}', :a /* :d */, :n + 1 -- :e"
    result = run_statement(spark, statement, {"unused": 0, "n": 1, "a": payload})
    assert_same_rows(result, [(payload, ":b {c}", payload, 2)])


def test_missing_sql_parameter_raises(spark):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_statement(spark, "SELECT :a, :b", {"a": 1})


def test_run_statement_leaves_temp_views_unchanged(spark):
    spark.range(7).createTempView("numbers")
    tables = {"numbers": spark.range(2), "others": spark.range(3)}
    result = run_statement(spark, "TABLE numbers UNION ALL TABLE others", tables=tables)
    assert (result.count(), spark.table("numbers").count()) == (5, 7)
    assert not spark.catalog.tableExists("others")
    spark.catalog.dropTempView("numbers")


def test_cube_export_accepts_special_characters_in_column_names(spark, awkward_dir):
    export = read_table(spark, awkward_dir, "cube_export")
    column_mapping = {
        column: f"[Dimensão].[`{column}` 4.0]" for column in cube.EXPORT_COLUMNS
    }
    renamed = cube.convert_export_to_plan(
        export.toDF(*column_mapping.values()), column_mapping
    )
    assert_same_rows(renamed, cube.convert_export_to_plan(export).collect())
