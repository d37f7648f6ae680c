"""Queries on funds and their holdings."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import portfolios, positions, valuation
from fundtally.queries.inputs import read_feed, read_positions
from fundtally.sources.tables import read_table


def fund_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List funds with positions, numbered in name order, with report counts and date ranges."""
    fund_list = read_table(spark, data_dir, "fund_list")
    return positions.build_fund_directory(read_positions(spark, data_dir), fund_list)


def fund_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instruments to reconcile: all equities and bonds each fund has ever held."""
    return positions.get_fund_instruments(read_positions(spark, data_dir))


def asset_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's market value in equities, bonds and cash, and its concentration."""
    return portfolios.asset_allocation(read_positions(spark, data_dir))


def holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings each fund opened, closed, increased or reduced between reports."""
    return portfolios.holding_changes(read_positions(spark, data_dir))


def instrument_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure across all funds by instrument and month."""
    return portfolios.instrument_exposure(read_positions(spark, data_dir))


def fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund pairs whose latest portfolios have a Jaccard similarity of at least 0.5."""
    return portfolios.compute_fund_overlap(read_positions(spark, data_dir))


def daily_fund_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each fund to market on every weekday between reports, at the latest reference prices."""
    return valuation.daily_values(
        read_positions(spark, data_dir), read_feed(spark, data_dir)
    )


def explain_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each fund's change in value between reports to price moves, trading and cash."""
    return valuation.value_changes(read_positions(spark, data_dir))
