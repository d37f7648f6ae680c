"""Streaming jobs for report files, positions and position edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fundtally.functions.money import EXACT_AMOUNT
from fundtally.operators import edits as edit_rules
from fundtally.operators import performance
from fundtally.operators.skew import fetch_by_key
from fundtally.plans import loading, maintenance
from fundtally.schemas import DATE, DOUBLE, LONG, POSITION_VALUES, TEXT, schema
from fundtally.sources.pruning import touched_by
from fundtally.sources.store import Store
from fundtally.sources.stored_table import StoredTable
from fundtally.streaming import batches
from fundtally.workspace import new_scratch_folder


def load_reports(
    store: Store, files: DataFrame, fund_list: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append rows from incoming files to the positions table and quarantine invalid files.

    The loader tracks files by path, so files already loaded by a batch job are skipped.
    """

    def process_batch(_batch_label: str, batch_df: DataFrame) -> None:
        loading.load_reports(store, batch_df, fund_list)

    return batches.start(store, "report-files", files, process_batch, every)


def watch_folder(
    store: Store, folder: str, fund_list: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Poll ``folder`` and load or quarantine each new CSV file using the batch loader.

    Spark's file source would skip empty and hidden files. The rate source only triggers polling
    and needs no checkpoint for recovery, because the store tracks which files were processed.
    """

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        loading.load_report_folder(store, folder, fund_list)

    ticks = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = ticks.writeStream.foreachBatch(process_batch).trigger(
        **batches.trigger(every)
    )
    return writer.start(
        checkpointLocation=new_scratch_folder(store.spark, "watch").path
    )


def rank_funds(
    store: Store, positions: DataFrame, top_n: int = 3, every: str | None = None
) -> StreamingQuery:
    """Update ``leaderboard`` incrementally as positions arrive.

    A late-arriving loss can lower a top fund's rank, so totals are stored for every fund and the
    dates affected by each micro-batch are re-ranked.
    """
    table_schema = schema(datetime=DATE, fund=TEXT, total_pl=EXACT_AMOUNT)
    totals = store.table(
        "equity_totals", table_schema, ["datetime", "fund"], partition_by=["datetime"]
    )

    def process_batch(batch_label: str, batch_df: DataFrame) -> None:
        batches.merge_aggregates(totals, batch_label, batch_df)
        candidates = totals.read().filter(
            touched_by(totals.written(batch_label), "datetime")
        )
        leaderboard(store).merge(
            batch_label, performance.get_top_funds_by_date(candidates, top_n)
        )

    return batches.start(
        store, "top-funds", performance.equity_totals(positions), process_batch, every
    )


def leaderboard(store: Store) -> StoredTable:
    """Return the table of top-performing equity funds per report date."""
    table_schema = schema(datetime=DATE, place=LONG, fund=TEXT, total_pl=DOUBLE)
    return store.table("leaderboard", table_schema, key=["datetime", "place"])


def apply_edits(
    store: Store, edits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge edits into the positions table, tolerating duplicate and out-of-order delivery.

    Edits are deduplicated by ID, so this stream can alternate with ``maintenance.merge_edits``.
    """

    def process_batch(_batch_label: str, batch_df: DataFrame) -> None:
        maintenance.merge_edits(store, batch_df)

    return batches.start(store, "position-edits", edits, process_batch, every)


def edited_positions(store: Store) -> DataFrame:
    """Return a ``present`` flag and current values for each position with a well-formed edit."""
    edits = maintenance.received_edits(store).read().filter(edit_rules.is_well_formed())
    ids = edits.select(col("position_id").alias("id")).distinct()
    edited = fetch_by_key(
        ids, store.positions.read().withColumn("present", lit(True)), ["id"]
    )
    return edited.fillna({"present": False}).select(
        "id", "present", *POSITION_VALUES.names
    )
