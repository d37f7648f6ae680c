"""Shared position filters, and listings of funds and their holdings.

A *position* is one row of the positions table. A *report* is all rows for one fund and date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    lag,
    lead,
    lit,
    size,
    upper,
)

from fundtally.functions.columns import all_not_null
from fundtally.functions.dates import month_start
from fundtally.operators.skew import join_lookup, with_row_number
from fundtally.schemas import EQUITIES, SECURITY_TYPES
from fundtally.workspace import checkpoint

REPORT_KEYS = ["fund", "datetime"]
SECURITY_KEYS = ["financial_type", "symbol"]


def is_equity() -> Column:
    return col("financial_type") == EQUITIES


def is_security() -> Column:
    """Return a predicate for equities and government bonds, matching the type name exactly."""
    return col("financial_type").isin(SECURITY_TYPES)


def is_known_security() -> Column:
    """Return a predicate for equities and government bonds with a non-null symbol."""
    return is_security() & all_not_null("symbol")


def filter_reported_positions(positions: DataFrame) -> DataFrame:
    """Keep positions with a non-null fund and date, and add ``month_start``."""
    return positions.filter(all_not_null(*REPORT_KEYS)).withColumn(
        "month_start", month_start("datetime")
    )


def build_report_calendar(positions: DataFrame) -> DataFrame:
    """Count positions per report and add the fund's previous (``before``) and next (``after``) dates."""
    fund_window = Window.partitionBy("fund").orderBy("datetime")
    reports = (
        filter_reported_positions(positions)
        .groupBy(REPORT_KEYS)
        .agg(count("*").alias("positions"))
    )
    return reports.withColumns(
        {
            "before": lag("datetime").over(fund_window),
            "after": lead("datetime").over(fund_window),
        }
    )


def get_latest_reports(positions: DataFrame, per_month: bool = False) -> DataFrame:
    """Return the positions in each fund's latest report, either overall or per month."""
    reported = filter_reported_positions(positions)
    period_keys = ["month_start"] if per_month else []
    latest_dates = reported.groupBy("fund", *period_keys).agg(
        F.max("datetime").alias("datetime")
    )
    return join_lookup(
        reported, latest_dates.select(REPORT_KEYS), REPORT_KEYS, "left_semi"
    )


def get_listed_funds(fund_list: DataFrame) -> DataFrame:
    """Return the distinct listed names as ``fund``, uppercased to match the positions table."""
    return fund_list.select(upper("fund_name").alias("fund")).distinct()


def build_fund_directory(positions: DataFrame, fund_list: DataFrame) -> DataFrame:
    """List the funds that have positions, numbered by name, with their counts and date ranges."""
    fund_stats = (
        positions.filter(all_not_null("fund"))
        .groupBy("fund")
        .agg(count("*").alias("positions"), collect_set("datetime").alias("dates"))
    )
    listed_funds = get_listed_funds(fund_list).withColumn("listed", lit(True))
    directory = fund_stats.join(listed_funds, "fund", "left").select(
        "fund",
        "positions",
        size("dates").cast("long").alias("reports"),
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
        col("listed").isNotNull().alias("listed"),
    )
    numbered = with_row_number(checkpoint(directory), "fund_no", [], ["fund"])
    return numbered.select("fund", "fund_no", *directory.columns[1:])


def get_fund_instruments(positions: DataFrame) -> DataFrame:
    """Return every security each fund has held, numbered by symbol within each fund and type."""
    holdings = (
        positions.filter(is_known_security() & all_not_null("fund"))
        .groupBy("fund", *SECURITY_KEYS)
        .agg(
            F.min("datetime").alias("first_date"), F.max("datetime").alias("last_date")
        )
    )
    numbered = with_row_number(
        checkpoint(holdings), "instrument_no", ["fund", "financial_type"], ["symbol"]
    )
    return numbered.select(
        "fund", *SECURITY_KEYS, "instrument_no", "first_date", "last_date"
    )
