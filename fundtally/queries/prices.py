"""Queries on the reference price feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from fundtally.operators import prices, reconciliation
from fundtally.plans import loading
from fundtally.queries.inputs import open_store, read_feed, read_positions
from fundtally.sources.tables import read_table


def load_reference_prices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load both feeds into one typed table of daily prices, quarantining invalid rows."""
    return loading.load_reference_prices(
        open_store(spark, store_dir), read_feed(spark, data_dir)
    )


def quarantined_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected feed rows, with reasons, for reporting to the price vendor."""
    return prices.get_rejected_rows(read_feed(spark, data_dir))


def month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reference price per instrument and calendar month."""
    return prices.month_end_prices(read_feed(spark, data_dir)).select(
        "security_type",
        "instrument_id",
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        "ref_date",
        "ref_price",
    )


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates and prices, conflicting corrections and missing months per instrument."""
    return prices.compute_feed_quality(read_feed(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive quoted days with an unchanged reference price."""
    return prices.find_stale_runs(read_feed(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reference prices that moved over 25% from the previous quote (likely feed errors)."""
    return prices.find_price_jumps(read_feed(spark, data_dir))


def instrument_history(
    spark: SparkSession, data_dir: str, symbol: str = "QUVANZ"
) -> DataFrame:
    """Combine one equity's quotes and all funds' reported prices into a date-ordered series."""
    feed = prices.normalize_equity_feed(read_table(spark, data_dir, "equity_prices"))
    return reconciliation.get_instrument_history(
        read_positions(spark, data_dir), feed, symbol
    )
