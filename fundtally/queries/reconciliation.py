"""Queries that reconcile reported prices with reference prices."""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundtally.operators import reconciliation
from fundtally.plans import reporting
from fundtally.plans.incremental import IncrementalReconciliation
from fundtally.queries.inputs import (
    RUN_TIME,
    open_store,
    read_feed,
    read_report_inputs,
    read_positions,
    open_seeded_store,
)
from fundtally.sources.file_system import Folder
from fundtally.sources.report_export import ReportExport
from fundtally.workspace import new_scratch_folder, save


def reconcile_prices(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    write: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the difference between reported equity and bond prices and month-end quotes."""
    positions = read_positions(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return reporting.reconcile(
        open_store(spark, store_dir), positions, feed, run_time, write
    )


def export_reconciliation_reports(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Export one titled report per fund, asset class and instrument, and return the manifest."""
    return _export_run(spark, data_dir, run_time, output_dir).manifest().drop("parts")


def read_exported_reports(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
    fund: str | None = None,
    asset_class: str | None = None,
    instrument: str | None = None,
) -> DataFrame:
    """Export a run and read its complete reports back via the manifest, preserving row order."""
    export = _export_run(spark, data_dir, run_time, output_dir)
    return export.read_reports(fund, asset_class, instrument)


def run_reconciliation(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    write: bool = True,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile, export and rank, then return the completeness status of each fund and the run."""
    positions = read_positions(spark, data_dir)
    feed = read_feed(spark, data_dir)
    store = open_store(spark, store_dir)
    output_path = _resolve_output_dir(spark, output_dir)
    return reporting.run_reconciliation(
        store, positions, feed, run_time, output_path, write
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline from report files to rankings and return control totals per report date."""
    store = open_seeded_store(spark, data_dir, store_dir)
    output_path = _resolve_output_dir(spark, output_dir)
    files, fund_list = read_report_inputs(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return reporting.month_end_close(
        store, files, fund_list, feed, run_time, output_path
    )


def compare_reconciliation_runs(
    spark: SparkSession,
    data_dir: str,
    old_run: datetime = datetime(2025, 2, 1),
    new_run: datetime = RUN_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the results changed by prices received since ``old_run`` (interpreted as UTC)."""
    store = open_store(spark, store_dir)
    positions = read_positions(spark, data_dir)
    feed = read_feed(spark, data_dir)
    old_feed = feed.filter(col("received_at") < old_run.replace(tzinfo=timezone.utc))
    reporting.reconcile(store, positions, old_feed, old_run, write=True)
    reporting.reconcile(store, positions, feed, new_run, write=True)
    return reporting.compare_recorded_runs(store, old_run, new_run)


def reconcile_incrementally(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = (date(2024, 12, 1), date(2025, 2, 1)),
    store_dir: str | None = None,
) -> DataFrame:
    """Compute price differences incrementally, starting a new batch at each date in ``cuts``."""

    def build_batch_filters(time_col: str, boundaries: Sequence[date]) -> list[Column]:
        start_filters = [
            lit(True),
            *[col(time_col) >= start for start in boundaries],
            lit(False),
        ]
        return [
            current_filter & ~next_filter
            for current_filter, next_filter in pairwise(start_filters)
        ]

    positions = read_positions(spark, data_dir)
    feed = read_feed(spark, data_dir)
    cutoff_times = [datetime.combine(cutoff, time.min, timezone.utc) for cutoff in cuts]
    batch_filters = zip(
        build_batch_filters("datetime", cuts),
        build_batch_filters("received_at", cutoff_times),
    )
    job = IncrementalReconciliation(open_store(spark, store_dir))
    for batch_id, (position_filter, feed_filter) in enumerate(batch_filters, start=1):
        job.apply(batch_id, positions.filter(position_filter), feed.filter(feed_filter))
    return job.results.read()


def reconcile_one_fund(
    spark: SparkSession, data_dir: str, fund: str = "ORROWMERE"
) -> DataFrame:
    """Reconcile one fund, numbering each instrument's rows in date order."""
    positions = read_positions(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return reconciliation.reconcile_fund(positions, feed, fund)


def reconcile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each position to the latest price on or before its date (as-of join)."""
    return reconciliation.match_as_of(
        read_positions(spark, data_dir), read_feed(spark, data_dir)
    )


def unmatched_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equity and bond positions excluded from the reconciliation, with reasons."""
    return reconciliation.find_unmatched_positions(
        read_positions(spark, data_dir), read_feed(spark, data_dir)
    )


def revalue_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's market value at reference prices alongside its reported value."""
    return reconciliation.revalue(
        read_positions(spark, data_dir), read_feed(spark, data_dir)
    )


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_folder(spark, "reports").path


def _export_run(
    spark: SparkSession, data_dir: str, run_time: datetime, output_dir: str | None
) -> ReportExport:
    export = ReportExport(
        Folder(spark, _resolve_output_dir(spark, output_dir)), run_time
    )
    export.write(save(reconcile_prices(spark, data_dir, run_time)))
    return export
