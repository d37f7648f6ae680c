"""Shared query helpers: input table readers, store setup and the default run time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators.prices import combine_feeds
from fundtally.operators.reconciliation import match_prices
from fundtally.sources.store import Store
from fundtally.sources.tables import read_table, stream_table
from fundtally.workspace import new_scratch_folder

# A fixed default keeps query results reproducible.
RUN_TIME = datetime(2025, 6, 1, 8, 0, 0)


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funds_report")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_feeds(
        read_table(spark, data_dir, "equity_prices"),
        read_table(spark, data_dir, "bond_prices"),
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_feeds(
        stream_table(spark, data_dir, "equity_prices"),
        stream_table(spark, data_dir, "bond_prices"),
    )


def read_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_prices(read_positions(spark, data_dir), read_feed(spark, data_dir))


def read_report_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the pending report files and the fund list."""
    return read_table(spark, data_dir, "report_files"), read_table(
        spark, data_dir, "fund_list"
    )


def open_store(spark: SparkSession, store_dir: str | None) -> Store:
    """Open the store at ``store_dir``, or a new one on shared storage if no path is given."""
    return Store(spark, store_dir or new_scratch_folder(spark, "store").path)


def open_seeded_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Store:
    """Open a store, seeding its positions table from the input positions on first use."""
    store = open_store(spark, store_dir)
    if not store.positions.labels():
        store.positions.append("opening", read_positions(spark, data_dir))
    return store
