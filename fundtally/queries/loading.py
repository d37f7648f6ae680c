"""Queries for loading and validating report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from fundtally.operators import report_files
from fundtally.plans import loading
from fundtally.queries.inputs import (
    open_store,
    read_report_inputs,
    read_positions,
    open_seeded_store,
)
from fundtally.schemas import POSITION_VALUES
from fundtally.sources.tables import read_table
from fundtally.workspace import checkpoint


def load_fund_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the report files into an empty positions table and return its rows."""
    positions = loading.load_reports(
        open_store(spark, store_dir), *read_report_inputs(spark, data_dir)
    )
    return positions.select(POSITION_VALUES.names)


def set_up_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create and populate the four working tables, and return their row, ID and null counts."""
    step_names = read_table(spark, data_dir, "prog_name")
    rules = read_table(spark, data_dir, "dependency_rule")
    store = open_store(spark, store_dir)
    return loading.set_up(
        store, step_names, rules, *read_report_inputs(spark, data_dir)
    )


def merge_restated_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace each report with the latest file for its fund and date, and return the positions."""
    store = open_seeded_store(spark, data_dir, store_dir)
    return loading.restate_reports(store, *read_report_inputs(spark, data_dir)).drop(
        "id"
    )


def audit_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status and the funds and date parsed from its name."""
    inspected_files = report_files.inspect_files(*read_report_inputs(spark, data_dir))
    funds_col = array_join("funds", "|").alias("funds")
    return inspected_files.select(
        "file_path", funds_col, "report_date", "record_count", "status"
    )


def bad_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records and fields that a fund must correct before its file can load."""
    return report_files.bad_records(read_table(spark, data_dir, "report_files"))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff between each restated report and its stored version."""
    inspected_files = checkpoint(
        report_files.inspect_files(*read_report_inputs(spark, data_dir))
    )
    latest_files = report_files.latest_versions(inspected_files, inspected_files)
    return report_files.restatement_changes(
        latest_files, read_positions(spark, data_dir)
    )


def report_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from each report date to the arrival of the fund's first valid file.

    Used to follow up with funds that report late.
    """
    return report_files.delivery_delays(
        report_files.inspect_files(*read_report_inputs(spark, data_dir))
    )
