"""Declared schemas of the input tables.

Monetary amounts are always decimals: the final-value rule branches on a sum being exactly zero, and
floating-point rounding error would depend on how the rows were partitioned.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
TOTAL = DecimalType(38, 4)
_TEXT = StringType()
_INT = IntegerType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEDGER_SCHEMA = _schema(
    entry_id=LongType(),
    posting_date=DateType(),
    level1=_TEXT,
    level3=_TEXT,
    level4=_TEXT,
    amount=MONEY,
    org_unit=_TEXT,
    memo=_TEXT,
    loaded_at=TimestampNTZType(),
)

PLAN_SCHEMA = _schema(
    snapshot_name=_TEXT,
    org_unit=_TEXT,
    initiative=_TEXT,
    action_name=_TEXT,
    nature_code=_TEXT,
    nature=_TEXT,
    year_num=_INT,
    month_text=_TEXT,
    amount=MONEY,
)

REVENUE_PLAN_SCHEMA = _schema(
    snapshot_name=_TEXT,
    nature_code=_TEXT,
    nature=_TEXT,
    year_num=_INT,
    month_text=_TEXT,
    amount=MONEY,
)

MAPPING_SCHEMA = _schema(nature=_TEXT, group_name=_TEXT, flow=_TEXT)

FORECAST_SCHEMA = _schema(group_name=_TEXT, month_name=_TEXT, amount=MONEY)

CUBE_SCHEMA = _schema(
    entity_code=_INT,
    year_month=_INT,
    snapshot_name=_TEXT,
    org_unit=_TEXT,
    initiative=_TEXT,
    action_name=_TEXT,
    nature_code=_TEXT,
    nature=_TEXT,
    year_num=_INT,
    month_num=_INT,
    amount=MONEY,
)

CUBE_EXPORT_SCHEMA = _schema(
    snapshot_caption=_TEXT,
    unit_caption=_TEXT,
    initiative_caption=_TEXT,
    action_caption=_TEXT,
    code_caption=_TEXT,
    nature_caption=_TEXT,
    year_caption=_TEXT,
    month_caption=_TEXT,
    adjusted_value=MONEY,
)

SUBMITTED_FILES_SCHEMA = _schema(
    file_id=LongType(),
    org_unit=_TEXT,
    file_kind=_TEXT,
    saved_at=TimestampNTZType(),
    file_text=_TEXT,
)

ORG_UNITS_SCHEMA = _schema(org_unit=_TEXT, parent_unit=_TEXT)

TABLE_SCHEMAS = {
    "ledger_entries": LEDGER_SCHEMA,
    "plan_expense": PLAN_SCHEMA,
    "plan_revenue": REVENUE_PLAN_SCHEMA,
    "nature_map": MAPPING_SCHEMA,
    "forecast_expense": FORECAST_SCHEMA,
    "forecast_revenue": FORECAST_SCHEMA,
    "plan_cube": CUBE_SCHEMA,
    "cube_export": CUBE_EXPORT_SCHEMA,
    "csv_files": SUBMITTED_FILES_SCHEMA,
    "org_units": ORG_UNITS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when an input does not match the schema that a job requires."""


def check_schema(
    source: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
        and not (
            expected_type == "date"
            and actual_types.get(field.name, "").startswith("timestamp")
        )
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
