"""Queries on price breaks: reported prices that differ from the reference price."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import breaks
from fundtally.queries.inputs import read_feed, read_matched, read_positions


def largest_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 breaks by absolute value impact per month and asset class."""
    return breaks.largest(read_matched(spark, data_dir))


def break_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up breaks by fund, asset class and month, with subtotals and a grand total."""
    return breaks.summary(read_matched(spark, data_dir))


def persistent_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with price breaks in three or more consecutive months."""
    return breaks.persistent(read_matched(spark, data_dir))


def trace_stale_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each break by whether its price matches a quote in a 60-day lookback window."""
    return breaks.trace_stale(read_matched(spark, data_dir), read_feed(spark, data_dir))


def cross_fund_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion of reported prices across funds per instrument and date."""
    return breaks.across_funds(read_positions(spark, data_dir))
