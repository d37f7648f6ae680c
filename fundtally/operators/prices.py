"""Reference prices: feed normalization, month-end prices and data quality checks.

A *feed* is the output of ``combine_feeds``. A *quote* is a feed row with a key and a parseable
date, regardless of its price. Windows run over one row per instrument and day, so partition size
is bounded by the number of days rather than the number of quotes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from fundtally.functions import dates
from fundtally.functions.columns import all_not_null, prevent_pushdown
from fundtally.schemas import BONDS, EQUITIES

# The high-cardinality column comes first so that sorts can resolve comparisons on the key prefix.
INSTRUMENT_KEYS = ["instrument_id", "security_type"]
INSTRUMENT_MONTH_KEYS = [*INSTRUMENT_KEYS, "month_start"]


def normalize_equity_feed(equity_prices: DataFrame) -> DataFrame:
    """Convert equity prices (keyed by ticker, month/day/year dates) to the feed schema."""
    return _normalize_feed(
        equity_prices, EQUITIES, "symbol", dates.parse_month_first("datetime")
    )


def normalize_bond_feed(bond_prices: DataFrame) -> DataFrame:
    """Convert bond prices (keyed by ISIN, year-month-day dates) to the feed schema."""
    return _normalize_feed(
        bond_prices, BONDS, "isin", dates.parse_year_first("datetime")
    )


def combine_feeds(equity_prices: DataFrame, bond_prices: DataFrame) -> DataFrame:
    """Normalize and union all rows of both feeds. ``ref_date`` is null for unparseable dates."""
    return normalize_equity_feed(equity_prices).unionByName(
        normalize_bond_feed(bond_prices)
    )


def is_quote() -> Column:
    return all_not_null("instrument_id", "ref_date")


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return feed rows with a missing key or unparseable date, along with the ``reason``."""
    reason = when(col("instrument_id").isNull(), "missing_key").otherwise(
        "unreadable_date"
    )
    return feed.filter(~is_quote()).withColumn("reason", reason)


def get_daily_prices(feed: DataFrame) -> DataFrame:
    """Return the highest price and the quote count per instrument and day."""
    return (
        feed.filter(is_quote())
        .groupBy(*INSTRUMENT_KEYS, "ref_date")
        .agg(F.max("ref_price").alias("ref_price"), count("*").alias("quote_count"))
    )


def month_end_prices(feed: DataFrame) -> DataFrame:
    """Return the latest quote and the quote count per instrument and month.

    The latest date is used even if its price is null, with ties broken by highest price. For
    incremental updates, the result can be passed back in together with later quotes.
    """
    return (
        feed.filter(is_quote())
        .groupBy(*INSTRUMENT_KEYS, dates.month_start("ref_date").alias("month_start"))
        .agg(
            F.max(struct("ref_date", "ref_price")).alias("last"),
            count("*").alias("quote_count"),
        )
        .select(
            "security_type", "instrument_id", "month_start", "last.*", "quote_count"
        )
    )


def get_quoted_months(feed: DataFrame) -> DataFrame:
    """Return each instrument in the feed with a possibly empty array of its quoted ``months``."""
    months = collect_set(dates.month_start("ref_date")).alias("months")
    return (
        feed.filter(all_not_null("instrument_id")).groupBy(INSTRUMENT_KEYS).agg(months)
    )


def compute_feed_quality(feed: DataFrame) -> DataFrame:
    """Count invalid dates and prices, days with conflicting prices and missing months per instrument."""
    daily_stats = (
        feed.filter(all_not_null("instrument_id"))
        .groupBy(*INSTRUMENT_KEYS, "ref_date")
        .agg(
            count("*").alias("rows"),
            count_if(col("ref_price") > 0).alias("well_priced"),
            (F.min("ref_price") < F.max("ref_price")).alias("conflict"),
        )
    )
    has_null_date = col("ref_date").isNull()
    month_index = dates.month_index("ref_date")
    missing_months = (
        F.max(month_index) - F.min(month_index) + 1 - count_distinct(month_index)
    )
    return daily_stats.groupBy("security_type", "instrument_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(has_null_date, col("rows")).otherwise(0)).alias("bad_dates"),
        F.sum(col("rows") - col("well_priced")).alias("bad_prices"),
        count_if(col("conflict") & ~has_null_date).alias("conflict_days"),
        F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
        coalesce(missing_months, lit(0)).cast("long").alias("missing_months"),
    )


def find_stale_runs(feed: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive priced days with exactly the same price."""
    daily_prices = get_daily_prices(feed.filter(all_not_null("ref_price")))
    price_changed = ~col("ref_price").eqNullSafe(
        lag("ref_price").over(_instrument_date_window())
    )
    return (
        daily_prices.withColumn("moved", price_changed)
        .withColumn("run", count_if("moved").over(_instrument_date_window()))
        .groupBy("security_type", "instrument_id", "run")
        .agg(
            F.min("ref_date").alias("start_date"),
            F.max("ref_date").alias("end_date"),
            F.max("ref_price").alias("price"),
            count("*").alias("quoted_days"),
        )
        .filter(col("quoted_days") >= min_days)
        .drop("run")
    )


def find_price_jumps(feed: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Find relative changes larger than ``threshold`` between consecutive positive daily prices."""
    lagged_prices = get_daily_prices(feed.filter(col("ref_price") > 0)).select(
        "security_type",
        "instrument_id",
        "ref_date",
        col("ref_price").alias("price"),
        lag("ref_date").over(_instrument_date_window()).alias("previous_date"),
        lag("ref_price").over(_instrument_date_window()).alias("previous_price"),
    )
    relative_change = col("price") / col("previous_price") - 1
    return lagged_prices.withColumn("change", relative_change).filter(
        F.abs("change") > threshold
    )


def _instrument_date_window() -> Window:
    return Window.partitionBy(*INSTRUMENT_KEYS).orderBy("ref_date")


def _normalize_feed(
    prices: DataFrame, security_type: str, key_col: str, parsed_date: Column
) -> DataFrame:
    has_received_at = "received_at" in map(str.lower, prices.columns)
    return prices.select(
        lit(security_type).alias("security_type"),
        col(key_col).alias("instrument_id"),
        col("datetime").alias("date_text"),
        prevent_pushdown(parsed_date).alias("ref_date"),
        col("price").cast("double").alias("ref_price"),
        (col("received_at") if has_received_at else lit(None))
        .cast("timestamp")
        .alias("received_at"),
    )
