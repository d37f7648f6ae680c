"""Detect reports that are outliers relative to the same fund's other reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    greatest,
    lit,
    log,
    log1p,
    median,
    struct,
    try_divide,
    when,
)

from fundtally.functions.columns import all_not_null
from fundtally.functions.money import sum_or_zero
from fundtally.operators import prices, reconciliation
from fundtally.operators.breaks import is_break
from fundtally.operators.positions import REPORT_KEYS
from fundtally.operators.skew import join_lookup
from fundtally.schemas import CASH, EQUITIES

# Standard deviation floor per metric, so low-variance funds are not flagged for minor changes.
_MIN_SPREAD = {
    "log_positions": 0.1,
    "log_value": 0.15,
    "equity_share": 0.05,
    "cash_share": 0.04,
    "profit_rate": 0.01,
    "break_rate": 0.12,
}
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_TO_SIGMA = 1.4826


def compute_report_metrics(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each report's size, asset mix, P&L relative to gross value, and price break rate."""
    keyed_positions = reconciliation.with_price_keys(
        positions.filter(all_not_null(*REPORT_KEYS))
    )
    priced_positions = join_lookup(
        keyed_positions,
        prices.month_end_prices(feed),
        prices.INSTRUMENT_MONTH_KEYS,
        "left",
    )
    exposure = F.abs("market_value")
    gross_value = sum_or_zero(exposure)

    def compute_share(asset_class: str) -> Column:
        return try_divide(
            sum_or_zero(when(col("security_type") == asset_class, exposure)),
            gross_value,
        )

    return priced_positions.groupBy(REPORT_KEYS).agg(
        log(count("*")).alias("log_positions"),
        log1p(gross_value).alias("log_value"),
        compute_share(EQUITIES).alias("equity_share"),
        compute_share(CASH).alias("cash_share"),
        try_divide(F.sum("realised_pl"), gross_value).alias("profit_rate"),
        avg(is_break().cast("int")).alias("break_rate"),
    )


def score_reports(
    positions: DataFrame, feed: DataFrame, threshold: float = 5.0, min_reports: int = 4
) -> DataFrame:
    """Score each report by the absolute robust z-score of its most anomalous metric.

    The baseline is the median across the fund's reports, which is robust to a few outliers. A
    report is ``unusual`` if it scores above ``threshold`` and the fund has at least ``min_reports``
    reports with that metric. Each window partition holds one value per report date for one fund.
    """
    metrics = compute_report_metrics(positions, feed).unpivot(
        REPORT_KEYS, list(_MIN_SPREAD), "measure", "observed"
    )
    window = Window.partitionBy("fund", "measure")
    floors = create_map(*[lit(item) for pair in _MIN_SPREAD.items() for item in pair])
    sigma = greatest(_MAD_TO_SIGMA * median("gap").over(window), floors[col("measure")])
    scored = (
        metrics.filter(all_not_null("observed"))
        .repartition("fund")
        .withColumn("usual", median("observed").over(window))
        .withColumn("gap", F.abs(col("observed") - col("usual")))
        .withColumns({"score": col("gap") / sigma, "reports": count("*").over(window)})
    )
    is_outlier = (col("score") > threshold) & (col("reports") >= min_reports)
    score_struct = struct(
        is_outlier.alias("unusual"), "score", "measure", "observed", "usual", "reports"
    )
    return (
        scored.groupBy(REPORT_KEYS)
        .agg(F.max(score_struct).alias("oddest"))
        .select(*REPORT_KEYS, "oddest.*")
    )
