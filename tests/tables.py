"""Builders for small test input tables. All funds, names and file contents are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fundtally.operators.prices import combine_feeds
from fundtally.schemas import INPUT_TABLES

START = datetime(2024, 10, 1, tzinfo=timezone.utc)

FUNDS = [
    "ORROWMERE",
    "ASH",
    "ASH INCOME",
    "B & C",
    "DUNE+",
    "\u00c9LAN",
    "ALL",
    "",
    "A/B",
]
FUNDS += ["K", "L", "M", "N", "P"]
TICKERS = [
    "QUVANZ",
    "quvanz",
    "QUVANZ ",
    "AA",
    "BB",
    "C:C",
    "DD",
    "EE",
    "",
    "OLD",
    "OLDER",
]
ISINS = ["XA01", "XA02", " xa02", "XA03", "XA04", "AA"]
NAMES = [
    "Acme Motors Inc.",
    "POS-ACME\u00a0 MOTORS, INC",
    "Z_Z_Acme Motors Inc Class B",
    'The "Best" Co ',
    "Two\r\nLines\nOr Three",
    "Gro\u00dfbank \u65e5\u672c \U0001f600",
    "back\\slash",
    " ",
    "",
]
DAYS = [date(2024, month, 28) for month in range(4, 13)] + [
    date(2024, 12, 31),
    date(2025, 1, 25),
    date(2025, 1, 31),
    date(2025, 2, 28),
]
PRICES = [10.0, 10.0, 10.0, 10.5, 12.25, 1000.0, 0.0, -1.0]


def make_arrow_table(table_name, records):
    """Build an Arrow input table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(spark, table_name, columns, rows):
    """Build an input DataFrame from row tuples and space-separated column names."""
    records = [dict(zip(columns.split(), row)) for row in rows]
    return spark.createDataFrame(
        make_arrow_table(table_name, records), INPUT_TABLES[table_name]
    )


def positions(spark, columns, rows):
    """Build a positions DataFrame with sequential IDs starting at 1."""
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    return make_input_df(spark, "funds_report", f"id {columns}", rows_with_ids)


def feed(spark, equities=(), bonds=()):
    return combine_feeds(
        make_input_df(spark, "equity_prices", "datetime symbol price", equities),
        make_input_df(spark, "bond_prices", "datetime isin price", bonds),
    )


def write_tables(data_dir, tables):
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def _with_ids(records):
    return [{**record, "id": row_id} for row_id, record in enumerate(records, start=1)]
