"""Queries that run a streaming job over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fundtally.functions.money import sum_or_zero
from fundtally.queries.inputs import open_store, open_seeded_store, stream_feed
from fundtally.sources.tables import read_table, stream_table
from fundtally.streaming import prices, reports, steps
from fundtally.streaming.batches import await_queries


def stream_load_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load report files as they arrive and aggregate their positions by file, fund and date."""
    store = open_store(spark, store_dir)
    files = stream_table(spark, data_dir, "report_files")
    await_queries(
        reports.load_reports(store, files, read_table(spark, data_dir, "fund_list"))
    )
    positions = store.positions.read().withColumnRenamed("source_file", "file_path")
    return positions.groupBy("file_path", "fund", "datetime").agg(
        count("*").alias("positions"),
        count("sedol").alias("with_sedol"),
        count("isin").alias("with_isin"),
        sum_or_zero("market_value").alias("market_value"),
    )


def stream_top_funds(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top three funds by equity P&L for each report date."""
    store = open_store(spark, store_dir)
    await_queries(
        reports.rank_funds(store, stream_table(spark, data_dir, "funds_report"))
    )
    return reports.leaderboard(store).read()


def stream_position_edits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each edited position's current state, handling duplicate and out-of-order edits."""
    store = open_seeded_store(spark, data_dir, store_dir)
    await_queries(
        reports.apply_edits(store, stream_table(spark, data_dir, "position_edits"))
    )
    return reports.edited_positions(store)


def stream_month_end_prices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update month-end prices as quotes, corrections and backfills arrive."""
    store = open_store(spark, store_dir)
    feed = stream_feed(spark, data_dir)
    await_queries(
        prices.track_month_ends(store, feed), prices.quarantine_quotes(store, feed)
    )
    return prices.month_end_prices(store).read()


def stream_price_breaks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile the position and price streams and return the open price breaks."""
    store = open_store(spark, store_dir)
    positions = stream_table(spark, data_dir, "funds_report")
    await_queries(prices.track_breaks(store, positions, stream_feed(spark, data_dir)))
    return prices.open_breaks(store).read()


def stream_feed_arrivals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each feed's distinct, invalid and late rows by arrival date."""
    store = open_store(spark, store_dir)
    await_queries(prices.monitor_arrivals(store, stream_feed(spark, data_dir)))
    return prices.feed_arrivals(store).read()


def stream_step_release(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream logged step attempts and emit each step once all its dependencies have completed."""
    store = open_store(spark, store_dir)
    attempts = stream_table(spark, data_dir, "step_runs")
    await_queries(
        steps.release_steps(
            store, attempts, read_table(spark, data_dir, "dependency_rule")
        )
    )
    return steps.step_releases(store).read()
