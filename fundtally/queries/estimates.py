"""Approximate queries based on sketches or trained models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtally.models import break_risk, fund_styles, market_betas, price_estimates
from fundtally.models.unusual_reports import score_reports
from fundtally.operators import portfolios, prices, sketches
from fundtally.queries.inputs import open_store, read_feed, read_matched, read_positions
from fundtally.workspace import checkpoint, new_scratch_folder


def approx_break_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of relative break size per month and asset class, to set tolerances."""
    return sketches.estimate_break_quantiles(read_matched(spark, data_dir))


def approx_distinct_holdings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct instrument and holding counts per month, per year and overall.

    Monthly summaries are upserted into the store, and the estimates are computed from that table.
    """
    summaries = sketches.monthly_summaries(read_positions(spark, data_dir))
    store = open_store(spark, store_dir)
    table = store.table("monthly_summaries", summaries.schema, key=["month_start"])
    table.merge(table.next_label("months"), summaries)
    return sketches.estimate_distinct_holdings(table.read())


def approx_most_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent instruments across all reports, with approximate counts."""
    return sketches.find_most_held_securities(read_positions(spark, data_dir))


def approx_nearest_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's approximate nearest neighbour by portfolio, where a close match exists."""
    return portfolios.find_nearest_fund(read_positions(spark, data_dir))


def predict_price_breaks(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Train and save a model on positions before ``cutoff``, then score those on or after it."""
    positions = read_positions(spark, data_dir)
    feed = read_feed(spark, data_dir)
    examples = checkpoint(break_risk.build_examples(positions, feed))
    model_dir = new_scratch_folder(spark, "break-model")
    break_risk.train(examples, cutoff).save(model_dir)
    predictions = break_risk.BreakModel.load(model_dir).score(
        examples.filter(col("datetime") >= cutoff)
    )
    return predictions.select("position_id", "label", "probability")


def estimate_missing_prices(
    spark: SparkSession, data_dir: str, month: date = date(2025, 1, 1)
) -> DataFrame:
    """Estimate closing prices for ``month`` from fund reports, without that month's quotes."""
    positions = read_positions(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return price_estimates.estimate_prices(positions, feed, month)


def fit_market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each instrument's market beta from monthly returns."""
    return market_betas.fit_betas(prices.month_end_prices(read_feed(spark, data_dir)))


def cluster_fund_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into four peer groups by their allocation to equities, bonds and cash."""
    return fund_styles.cluster_funds(read_positions(spark, data_dir))


def score_report_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each report's deviation from its fund's baseline in size, asset mix, P&L or breaks."""
    return score_reports(read_positions(spark, data_dir), read_feed(spark, data_dir))
