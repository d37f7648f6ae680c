"""Estimate each instrument's market beta so that stale prices can be rolled forward."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    lag,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from fundtally.functions.columns import all_not_null
from fundtally.operators.prices import INSTRUMENT_KEYS
from fundtally.operators.skew import compute_median_stats
from fundtally.workspace import checkpoint


def fit_betas(month_prices: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit an OLS regression of each instrument's monthly log returns on its market's returns.

    Each feed is one market, whose return is the median of its instruments' returns. ``beta`` and
    ``alpha`` are null if the market return is constant across the instrument's months.
    """
    window = Window.partitionBy(*INSTRUMENT_KEYS).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    log_return = log(col("ref_price") / lag("ref_price").over(window))
    returns = checkpoint(
        month_prices.filter(col("ref_price") > 0)
        .select(
            *INSTRUMENT_KEYS,
            "month_start",
            when(is_consecutive, log_return).alias("own")
        )
        .filter(all_not_null("own"))
    )
    market_month_keys = ["security_type", "month_start"]
    market_returns = compute_median_stats(returns, market_month_keys, "own").select(
        *market_month_keys, ((col("lower") + col("upper")) / 2).alias("market")
    )
    has_variance = F.min("market") < F.max("market")
    return (
        # Safe to broadcast: there are only two rows per month.
        returns.join(broadcast(market_returns), market_month_keys)
        .groupBy("security_type", "instrument_id")
        .agg(
            count("*").alias("months"),
            when(has_variance, regr_slope("own", "market")).alias("beta"),
            when(has_variance, regr_intercept("own", "market")).alias("alpha"),
        )
        .filter(col("months") >= min_months)
    )
