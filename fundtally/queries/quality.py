"""Queries for data quality checks on stored positions and entity resolution of securities."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import quality, securities
from fundtally.queries.inputs import read_positions
from fundtally.sources.tables import read_table


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions with null keys or numeric fields, unknown types, or inconsistent values."""
    return quality.find_position_issues(read_positions(spark, data_dir))


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months for which a fund in the fund list has no stored report."""
    fund_list = read_table(spark, data_dir, "fund_list")
    return quality.missing_reports(read_positions(spark, data_dir), fund_list)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of up to three security positions per fund-month."""
    return quality.draw_audit_sample(read_positions(spark, data_dir))


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per instrument with its most frequently reported name and identifiers."""
    return securities.security_master(read_positions(spark, data_dir))


def link_bond_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the reported ISINs and SEDOLs that identify the same bond."""
    return securities.link_bond_identifiers(read_positions(spark, data_dir))


def match_unpriced_equities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest priced tickers for equities missing from the feed, using fuzzy name matching."""
    equity_prices = read_table(spark, data_dir, "equity_prices")
    return securities.match_unpriced_equities(
        read_positions(spark, data_dir), equity_prices
    )
