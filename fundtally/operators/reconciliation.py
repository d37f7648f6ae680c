"""Reconciliation of reported prices against reference prices.

Prices are always reduced to one row per join key first to prevent join fan-out. All funds and
instruments are processed in a single query plan.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    last,
    lit,
    when,
)

from fundtally.functions import dates
from fundtally.functions.columns import all_not_null
from fundtally.functions.money import sum_or_zero
from fundtally.operators import prices
from fundtally.operators.positions import REPORT_KEYS, is_security
from fundtally.operators.prices import INSTRUMENT_KEYS, INSTRUMENT_MONTH_KEYS
from fundtally.operators.skew import (
    join_lookup,
    with_row_number_allowing_duplicates,
    with_row_number,
)
from fundtally.schemas import SECURITY_TYPES
from fundtally.workspace import checkpoint


def with_price_keys(positions: DataFrame) -> DataFrame:
    """Rename position columns for joining with prices, and add ``month_start``."""
    return positions.withColumnsRenamed(
        {
            "id": "position_id",
            "financial_type": "security_type",
            "symbol": "instrument_id",
        }
    ).withColumn("month_start", dates.month_start("datetime"))


def filter_reconcilable(positions: DataFrame) -> DataFrame:
    """Keep equity and bond positions with a fund, symbol and date, and add the price join keys."""
    return with_price_keys(
        positions.filter(is_security() & all_not_null(*REPORT_KEYS, "symbol"))
    )


def join_month_prices(securities: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Inner join the output of ``filter_reconcilable`` to monthly prices and add ``price_diff``."""
    matched = join_lookup(securities, month_prices, INSTRUMENT_MONTH_KEYS)
    return matched.withColumn("price_diff", col("price") - col("ref_price"))


def match_prices(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Match each equity and bond position with the last quote of its calendar month.

    The quote may be dated after the position. Positions with no quote in their month are dropped;
    use ``find_unmatched_positions`` to list them.
    """
    return join_month_prices(
        filter_reconcilable(positions), prices.month_end_prices(feed)
    )


def price_differences(matched: DataFrame, run_time: datetime) -> DataFrame:
    """Project matched positions onto the schema of the price difference table."""
    return matched.select(
        "position_id",
        "fund",
        "security_type",
        "security_name",
        "instrument_id",
        "ref_price",
        dates.format_report_day("ref_date").alias("ref_datetime"),
        "price",
        dates.format_report_day("datetime").alias("datetime"),
        "price_diff",
        lit(dates.format_run_time(run_time)).alias("last_updated"),
    )


def reconcile_fund(positions: DataFrame, feed: DataFrame, fund: str) -> DataFrame:
    """Return one fund's matched positions, numbered by date within each instrument."""
    matched = match_prices(positions.filter(col("fund") == fund), feed)
    value_cols = ["datetime", "price", "ref_date", "ref_price", "price_diff"]
    checkpointed = checkpoint(
        matched.select("position_id", *INSTRUMENT_KEYS, *value_cols)
    )
    numbered = with_row_number(
        checkpointed, "seq", INSTRUMENT_KEYS, ["datetime", "position_id"]
    )
    return numbered.select(
        "position_id", "security_type", "instrument_id", "seq", *value_cols
    )


def match_as_of(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Match each position with the latest non-null price on or before its date, regardless of age.

    Prices are forward-filled over an instrument's distinct holding dates rather than its positions,
    so window partitions stay small even for an instrument that every fund holds.
    """
    securities = filter_reconcilable(positions)
    daily_prices = prices.get_daily_prices(
        feed.filter(all_not_null("ref_price"))
    ).select(
        *INSTRUMENT_KEYS, col("ref_date").alias("datetime"), "ref_date", "ref_price"
    )
    holding_dates = securities.select(
        *INSTRUMENT_KEYS, "datetime", lit(True).alias("held")
    ).distinct()
    instrument_window = Window.partitionBy(*INSTRUMENT_KEYS).orderBy("datetime")
    forward_fills = {
        name: last(name, True).over(instrument_window)
        for name in ("ref_date", "ref_price")
    }
    as_of_prices = daily_prices.unionByName(
        holding_dates, allowMissingColumns=True
    ).withColumns(forward_fills)
    return join_lookup(
        securities, as_of_prices.filter("held"), [*INSTRUMENT_KEYS, "datetime"]
    ).select(
        "position_id",
        "ref_date",
        "ref_price",
        datediff("datetime", "ref_date").alias("age_days"),
        (col("price") - col("ref_price")).alias("price_diff"),
    )


def find_unmatched_positions(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the equity and bond positions that ``match_prices`` drops, each with a ``reason``."""
    reason = (
        when(~all_not_null(*REPORT_KEYS, "instrument_id"), "missing_key")
        .when(col("months").isNull(), "not_in_feed")
        .when(~_month_is_quoted(), "no_quote_in_month")
    )
    return (
        _with_quoted_months(positions.filter(is_security()), feed)
        .select(
            "position_id",
            "fund",
            col("security_type").alias("financial_type"),
            col("instrument_id").alias("symbol"),
            "datetime",
            reason.alias("reason"),
        )
        .filter(all_not_null("reason"))
    )


def compute_coverage(
    positions: DataFrame, feed: DataFrame, matched: DataFrame | None = None
) -> DataFrame:
    """Compute price coverage for each fund and for the run as a whole.

    The status is ``Complete`` if every instrument held appears in its feed. A month without a quote
    only lowers ``reconciled_rows``. That count comes from ``matched``, the output of ``match_prices``
    or ``price_differences`` for the same positions and feed, which is computed here if omitted.
    """
    matched = match_prices(positions, feed) if matched is None else matched
    holding_keys = with_price_keys(positions.filter(all_not_null("fund"))).select(
        "fund", *INSTRUMENT_KEYS
    )
    feed_keys = feed.select(*INSTRUMENT_KEYS).distinct().withColumn("quoted", lit(True))
    holdings = join_lookup(holding_keys.distinct(), feed_keys, INSTRUMENT_KEYS, "left")
    is_security_type = col("security_type").isin(SECURITY_TYPES)
    instrument_counts = holdings.groupBy("fund").agg(
        count_if(is_security_type).alias("instruments"),
        count_if(is_security_type & col("quoted").isNull()).alias("unpriced"),
    )
    reconciled_counts = matched.groupBy("fund").agg(count("*").alias("reconciled_rows"))
    fund_coverage = instrument_counts.join(reconciled_counts, "fund", "left").fillna(
        {"reconciled_rows": 0}
    )
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in fund_coverage.columns[1:]
    ]
    run_coverage = fund_coverage.select(
        lit("run").alias("scope"), lit("ALL").alias("fund"), *sum_exprs
    )
    status = when(col("unpriced") == 0, "Complete").otherwise("Incomplete")
    return run_coverage.unionByName(
        fund_coverage.withColumn("scope", lit("fund"))
    ).withColumn("status", status)


def compare_runs(old_run: DataFrame, new_run: DataFrame) -> DataFrame:
    """Return positions that are newly matched, or matched to a different quote, in ``new_run``.

    Both inputs use the schema of the price difference table.
    """

    def select_quotes(run: DataFrame, side: str) -> DataFrame:
        return run.select(
            "position_id",
            col("ref_datetime").alias(f"{side}_ref_date"),
            col("ref_price").alias(f"{side}_ref_price"),
        )

    joined = select_quotes(old_run, "old").join(
        select_quotes(new_run, "new"), "position_id", "right"
    )
    same_date = col("old_ref_date").eqNullSafe(col("new_ref_date"))
    same_price = col("old_ref_price").eqNullSafe(col("new_ref_price"))
    return joined.filter(~(same_date & same_price)).select(
        "position_id",
        when(col("old_ref_date").isNull(), "new").otherwise("revised").alias("change"),
        dates.parse_report_day("old_ref_date").alias("old_ref_date"),
        "old_ref_price",
        dates.parse_report_day("new_ref_date").alias("new_ref_date"),
        "new_ref_price",
    )


def revalue(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each report's total value, both as reported and at reference prices.

    Rows without a reference price or a quantity, including cash, keep their reported value.
    """
    reported = with_price_keys(positions.filter(all_not_null(*REPORT_KEYS)))
    priced = join_lookup(
        reported, prices.month_end_prices(feed), INSTRUMENT_MONTH_KEYS, "left"
    )
    ref_value = col("quantity") * col("ref_price")
    return priced.groupBy(REPORT_KEYS).agg(
        count("*").alias("positions"),
        count(ref_value).alias("revalued"),
        sum_or_zero("market_value").alias("reported_value"),
        sum_or_zero(coalesce(ref_value, "market_value")).alias("reference_value"),
    )


def get_instrument_history(
    positions: DataFrame, feed: DataFrame, symbol: str
) -> DataFrame:
    """Return a symbol's quotes and reported prices as a single numbered time series.

    Within a day, quotes sort first by ascending price, followed by positions by id.
    """
    reported_prices = positions.filter(
        (col("symbol") == symbol) & all_not_null("datetime")
    ).select(
        col("datetime").alias("price_date"),
        lit("position").alias("source"),
        col("id").alias("position_id"),
        "fund",
        "price",
    )
    quotes = feed.filter((col("instrument_id") == symbol) & prices.is_quote()).select(
        col("ref_date").alias("price_date"),
        lit("quote").alias("source"),
        col("ref_price").alias("price"),
    )
    history = reported_prices.unionByName(quotes, allowMissingColumns=True)
    return with_row_number_allowing_duplicates(
        history, "seq", ["price_date", "position_id", "price"]
    )


def _with_quoted_months(positions: DataFrame, feed: DataFrame) -> DataFrame:
    return join_lookup(
        with_price_keys(positions),
        prices.get_quoted_months(feed),
        INSTRUMENT_KEYS,
        "left",
    )


def _month_is_quoted() -> Column:
    return array_contains("months", col("month_start"))
