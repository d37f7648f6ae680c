"""Queries that rank funds by realised profit and loss (P&L)."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import performance
from fundtally.plans import rankings
from fundtally.queries.inputs import read_positions


def top_fund_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranking views and return the top fund by realised equity P&L per report date."""
    rankings.publish_views(read_positions(spark, data_dir))
    return spark.table(rankings.MONTHLY_VIEW)


def top_fund_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranking views and return the fund that was top on the most report dates."""
    rankings.publish_views(read_positions(spark, data_dir))
    return spark.table(rankings.ALL_TIME_VIEW)


def fund_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each fund was the top performer, with its first and last win dates."""
    return performance.count_wins(
        performance.get_monthly_winners(_read_equity_totals(spark, data_dir))
    )


def fund_monthly_pl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equity P&L totals used for ranking, numbered by fund name within each date."""
    return performance.number_funds(_read_equity_totals(spark, data_dir))


def rank_funds_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funds by ascending equity P&L on each report date."""
    return performance.rank_funds(_read_equity_totals(spark, data_dir))


def fund_at_rank(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """Return the fund at ``rank`` by ascending P&L per date. With ten funds, rank 10 is best."""
    return performance.get_fund_at_rank(_read_equity_totals(spark, data_dir), rank)


def number_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equity positions with a month label and a row number per fund and month."""
    return performance.number_holdings(read_positions(spark, data_dir))


def cumulative_fund_pl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly equity P&L, running total, drawdown and top performer flag."""
    return performance.cumulative_pl(read_positions(spark, data_dir))


def fund_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly realised return and growth relative to its opening value."""
    return performance.compute_monthly_returns(read_positions(spark, data_dir))


def pl_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equities with the three largest gains and three largest losses in each report."""
    return performance.get_top_contributors(read_positions(spark, data_dir))


def _read_equity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.equity_totals(read_positions(spark, data_dir))
