"""Estimate month-end prices from fund reports when quotes are not yet available."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    last_day,
    lit,
    log,
    max_by,
    median,
    struct,
    when,
)

from fundtally.operators import prices, reconciliation
from fundtally.operators.prices import INSTRUMENT_KEYS
from fundtally.operators.skew import join_lookup
from fundtally.workspace import checkpoint

# Smoothing pseudo-counts of accurate and total prices. A fund with no history gets this ratio.
_PRIOR_HITS, _PRIOR_ROWS = 4, 5
# Scale factor for prices reported in cents.
_CENTS = 100


def compute_fund_reliability(matched: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute the smoothed fraction of each fund's prices within ``tolerance`` of the quote."""
    valid_prices = matched.filter((col("price") > 0) & (col("ref_price") > 0))
    hits = count_if(F.abs("price_diff") <= tolerance * col("ref_price"))
    hit_rate = (hits + _PRIOR_HITS) / (count("*") + _PRIOR_ROWS)
    return valid_prices.groupBy("fund").agg(hit_rate.alias("reliability"))


def estimate_prices(positions: DataFrame, feed: DataFrame, month: date) -> DataFrame:
    """Estimate the month-end price of every security with a positive reported price in ``month``.

    Only quotes from before the month are used. The estimate is chosen by a weighted vote over the
    reported prices, with weights based on each fund's reliability. Prices around 100 times the
    instrument's historical median are treated as cents and rescaled first.
    """
    start = month.replace(day=1)
    securities = reconciliation.filter_reconcilable(positions)
    history = checkpoint(prices.month_end_prices(feed.filter(col("ref_date") < start)))
    past_positions = securities.filter(col("datetime") < start)
    reliability = compute_fund_reliability(
        reconciliation.join_month_prices(past_positions, history)
    )
    # An exact median is safe here: each group has only one price per month.
    valid_prices = history.filter(col("ref_price") > 0)
    median_prices = valid_prices.groupBy(INSTRUMENT_KEYS).agg(
        median("ref_price").alias("usual")
    )

    in_month = col("datetime").between(start, last_day(lit(start)))
    reported = securities.filter(in_month & (col("price") > 0))
    votes = reported.select("fund", *INSTRUMENT_KEYS, "price").distinct()
    votes = join_lookup(votes, reliability, ["fund"], "left")
    votes = join_lookup(votes, median_prices, INSTRUMENT_KEYS, "left")

    in_cents = (col("price") / col("usual")).between(_CENTS / 3, _CENTS * 3)
    price = when(in_cents, F.round(col("price") / _CENTS, 10)).otherwise(col("price"))
    weight = -log(1 - coalesce("reliability", lit(_PRIOR_HITS / _PRIOR_ROWS)))
    return (
        votes.groupBy(*INSTRUMENT_KEYS, price.alias("price"))
        .agg(F.round(F.sum(weight), 9).alias("weight"))
        .groupBy(
            col("security_type").alias("financial_type"),
            col("instrument_id").alias("symbol"),
        )
        .agg(max_by("price", struct("weight", -col("price"))).alias("estimate"))
    )
