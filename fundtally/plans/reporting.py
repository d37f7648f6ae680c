"""Reconciliation runs, keyed by run time. Restarting a run skips its completed steps."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from fundtally.functions.dates import parse_report_day, format_run_stamp
from fundtally.operators import reconciliation
from fundtally.operators.positions import filter_reported_positions
from fundtally.plans import loading, rankings
from fundtally.sources.file_system import Folder
from fundtally.sources.report_export import ReportExport
from fundtally.sources.store import Store
from fundtally.workspace import save


def reconcile(
    store: Store,
    positions: DataFrame,
    feed: DataFrame,
    run_time: datetime,
    write: bool = False,
) -> DataFrame:
    """Return a run's price differences, appending to ``price_difference`` if ``write`` is set."""
    matched = reconciliation.match_prices(positions, feed)
    differences = reconciliation.price_differences(matched, run_time)
    if not write:
        return differences
    store.price_differences.append(format_run_stamp(run_time), differences)
    return read_recorded_run(store, run_time)


def read_recorded_run(store: Store, run_time: datetime) -> DataFrame:
    """Read one run's rows from ``price_difference`` without scanning other runs' files."""
    table = store.price_differences
    label = format_run_stamp(run_time)
    if not table.has(label):
        raise LookupError(f"no run at {run_time} is recorded in {table.folder.path}")
    return table.written(label).drop("id")


def compare_recorded_runs(
    store: Store, old_run_time: datetime, new_run_time: datetime
) -> DataFrame:
    """Return the positions whose results differ between two recorded runs."""
    return reconciliation.compare_runs(
        read_recorded_run(store, old_run_time), read_recorded_run(store, new_run_time)
    )


def run_reconciliation(
    store: Store,
    positions: DataFrame,
    feed: DataFrame,
    run_time: datetime,
    output_dir: str,
    write: bool = False,
) -> DataFrame:
    """Reconcile all funds, export their reports and publish the rankings.

    Returns the status of each fund and of the run. An instrument missing from the price feeds
    marks its fund and the run ``Incomplete`` but does not fail the job.
    """
    # Rows recorded by a previous attempt may have been computed from different positions or prices.
    is_resumed = write and store.price_differences.has(format_run_stamp(run_time))
    differences = _reconcile_and_publish(
        store, positions, feed, run_time, output_dir, write
    )
    return reconciliation.compute_coverage(
        positions, feed, None if is_resumed else differences
    )


def month_end_close(
    store: Store,
    report_files: DataFrame,
    fund_list: DataFrame,
    feed: DataFrame,
    run_time: datetime,
    output_dir: str,
) -> DataFrame:
    """Load new report files, then reconcile, record, export and rank all stored positions.

    Returns one row of control totals per report date. Once the run is recorded, a restart skips
    the load step, leaving any new files for the next run.
    """
    label = format_run_stamp(run_time)
    if not store.price_differences.has(label):
        loading.load_reports(store, report_files, fund_list)
    positions = store.positions.read()
    _reconcile_and_publish(store, positions, feed, run_time, output_dir, write=True)
    winners = rankings.monthly_table(store).written(label)
    return _compute_control_totals(
        positions, read_recorded_run(store, run_time), winners
    )


def _reconcile_and_publish(
    store: Store,
    positions: DataFrame,
    feed: DataFrame,
    run_time: datetime,
    output_dir: str,
    write: bool,
) -> DataFrame:
    """Reconcile prices, export reports, persist rankings and return the price differences."""
    differences = reconcile(store, positions, feed, run_time, write)
    export = ReportExport(Folder(store.spark, output_dir), run_time)
    if not export.exists():
        differences = differences if write else save(differences)
        export.write(differences)
    rankings.persist_rankings(store, format_run_stamp(run_time), positions)
    return differences


def _compute_control_totals(
    positions: DataFrame, differences: DataFrame, winners: DataFrame
) -> DataFrame:
    position_counts = (
        filter_reported_positions(positions)
        .groupBy("datetime")
        .agg(
            count_distinct("fund").alias("funds"),
            count("*").alias("positions"),
            count("source_file").alias("loaded"),
        )
    )
    reconciled_counts = (
        differences.groupBy("datetime")
        .agg(
            count("*").alias("reconciled"),
            count_if(col("price_diff") != 0).alias("breaks"),
        )
        .withColumn("datetime", parse_report_day("datetime"))
    )
    top_funds = winners.select("datetime", col("fund").alias("top_fund"), "total_pl")
    totals = position_counts.join(reconciled_counts, "datetime", "left").join(
        top_funds, "datetime", "left"
    )
    return totals.fillna({"reconciled": 0, "breaks": 0})
