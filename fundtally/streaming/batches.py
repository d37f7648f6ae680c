"""Exactly-once streaming writes to stored tables.

Spark replays a micro-batch with the same batch id and rows. Each table commit is labelled with
that id, so commits that already exist are skipped on replay.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundtally.sources.store import Store
from fundtally.sources.stored_table import StoredTable


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[str, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(label, df)`` on each batch's new or updated rows.

    If ``every`` is an interval such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and exits. Its checkpoint is kept in the store with its tables.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder.path}/_checkpoints/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(f"{name}-{batch_id}", batch_df)
        )
        .trigger(**trigger(every))
        .start()
    )


def trigger(every: str | None) -> dict[str, object]:
    """Return the keyword arguments for ``DataStreamWriter.trigger``; see ``start``."""
    return {"processingTime": every} if every else {"availableNow": True}


def merge_aggregates(table: StoredTable, label: str, updated: DataFrame) -> None:
    """Upsert a streaming aggregation's updated rows, evaluating the batch exactly once.

    Spark commits aggregation state as the batch is consumed, so replays must be consumed too.
    """
    if table.has(label):
        updated.write.format("noop").mode("append").save()
    else:
        table.merge(label, updated)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
