"""Schemas for the input and working tables, plus shared constants and type aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of financial_type. Only securities have reference prices.
EQUITIES = "Equities"
BONDS = "Government Bond"
CASH = "CASH"
SECURITY_TYPES = [EQUITIES, BONDS]

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to match ``target_schema``, filling missing columns with null."""
    existing = set(df.columns)
    columns = [
        F.col(name) if name in existing else lit(None) for name in target_schema.names
    ]
    column_fields = zip(columns, target_schema)
    return df.select(
        [col.cast(field.dataType).alias(field.name) for col, field in column_fields]
    )


REPORT_LINE = schema(
    financial_type=TEXT,
    symbol=TEXT,
    security_name=TEXT,
    sedol=TEXT,
    isin=TEXT,
    price=DOUBLE,
    quantity=DOUBLE,
    realised_pl=DOUBLE,
    market_value=DOUBLE,
)
POSITION_VALUES = schema(schema(fund=TEXT), REPORT_LINE, datetime=DATE)
POSITIONS = schema(schema(id=LONG), POSITION_VALUES)
POSITION_EDITS = schema(
    edit_id=LONG,
    edited_at=TIMESTAMP,
    edit_kind=TEXT,
    position_id=LONG,
    new_values=POSITION_VALUES,
)
STEP_NAMES = schema(id=LONG, unit_nbr=LONG, step_seq_id=LONG, step_prog_name=TEXT)
DEPENDENCY_RULES = schema(
    id=LONG, unit_nbr=LONG, rule_id=LONG, step_seq_id=LONG, step_dep_id=LONG
)

INPUT_TABLES = {
    "fund_list": schema(fund_name=TEXT),
    "report_files": schema(file_path=TEXT, modified_at=TIMESTAMP, file_text=TEXT),
    "funds_report": POSITIONS,
    "equity_prices": schema(
        datetime=TEXT, symbol=TEXT, price=DOUBLE, received_at=TIMESTAMP
    ),
    "bond_prices": schema(
        datetime=TEXT, isin=TEXT, price=DOUBLE, received_at=TIMESTAMP
    ),
    "position_edits": POSITION_EDITS,
    "prog_name": STEP_NAMES,
    "dependency_rule": DEPENDENCY_RULES,
    "step_runs": schema(
        attempt_id=LONG,
        unit_nbr=LONG,
        step_seq_id=LONG,
        outcome=TEXT,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
    ),
}

DELIVERIES = schema(
    file_path=TEXT,
    modified_at=TIMESTAMP,
    funds=ArrayType(TEXT),
    report_date=DATE,
    record_count=LONG,
    status=TEXT,
    records=ArrayType(REPORT_LINE),
)
FEED_ROWS = schema(
    security_type=TEXT,
    instrument_id=TEXT,
    date_text=TEXT,
    ref_date=DATE,
    ref_price=DOUBLE,
    received_at=TIMESTAMP,
)
DAILY_PRICES = schema(
    security_type=TEXT,
    instrument_id=TEXT,
    ref_date=DATE,
    ref_price=DOUBLE,
    quote_count=LONG,
)
MONTH_END_PRICES = schema(
    security_type=TEXT,
    instrument_id=TEXT,
    month_start=DATE,
    ref_date=DATE,
    ref_price=DOUBLE,
)
PRICE_DIFFERENCES = schema(
    fund=TEXT,
    security_type=TEXT,
    security_name=TEXT,
    instrument_id=TEXT,
    ref_price=DOUBLE,
    ref_datetime=TEXT,
    price=DOUBLE,
    datetime=TEXT,
    price_diff=DOUBLE,
    last_updated=TEXT,
)
