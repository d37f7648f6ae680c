"""Streaming jobs for reference prices. Late quotes are always accepted, so there is no watermark."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from fundtally.functions.columns import all_not_null
from fundtally.functions.dates import utc_day
from fundtally.operators import prices
from fundtally.operators.breaks import is_break
from fundtally.plans.incremental import IncrementalPriceMatcher
from fundtally.schemas import (
    DATE,
    DOUBLE,
    FEED_ROWS,
    LONG,
    MONTH_END_PRICES,
    TEXT,
    schema,
)
from fundtally.sources.pruning import touched_by
from fundtally.sources.store import Store
from fundtally.sources.stored_table import StoredTable
from fundtally.streaming import batches
from fundtally.workspace import checkpoint


def track_month_ends(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into ``month_end_prices``, writing only the months quoted in each micro-batch."""
    process_batch = partial(batches.merge_aggregates, month_end_prices(store))
    return batches.start(
        store, "month-ends", prices.month_end_prices(feed), process_batch, every
    )


def month_end_prices(store: Store) -> StoredTable:
    """Return the table holding the latest quote per instrument and month."""
    table_schema = schema(MONTH_END_PRICES, quote_count=LONG)
    return store.table(
        "month_end_prices", table_schema, key=prices.INSTRUMENT_MONTH_KEYS
    )


def quarantine_quotes(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append feed rows that lack a key or a parseable date to the quarantine table."""
    rejected = prices.get_rejected_rows(feed)
    return batches.start(
        store, "bad-quotes", rejected, store.rejected_quotes.append, every
    )


def track_breaks(
    store: Store, positions: DataFrame, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``open_breaks`` incrementally as positions and quotes arrive in any order.

    A stream-stream join cannot retract results, so the streams are unioned and matched against
    stored tables. This lets a later quote open, update or retract breaks.
    """
    matcher = IncrementalPriceMatcher(store, "open_breaks")
    breaks_table = open_breaks(store)

    def process_batch(batch_label: str, batch_df: DataFrame) -> None:
        def unpack_struct(column: str) -> DataFrame:
            return batch_df.filter(all_not_null(column)).select(f"{column}.*")

        changed = checkpoint(
            matcher.advance(
                batch_label, unpack_struct("position"), unpack_struct("quote")
            )
        )
        resolved = changed.filter(col("earlier") & ~is_break().eqNullSafe(True))
        existing_breaks = breaks_table.read().filter(
            touched_by(resolved, "position_id")
        )
        retracted = existing_breaks.join(resolved, "position_id", "left_semi")
        breaks_table.merge(batch_label, changed.filter(is_break()), retracted)

    position_columns = ["id", "fund", "financial_type", "symbol", "price", "datetime"]
    unioned = positions.select(struct(*position_columns).alias("position")).unionByName(
        feed.select(struct(*feed.columns).alias("quote")), allowMissingColumns=True
    )
    return batches.start(store, "price-breaks", unioned, process_batch, every)


def open_breaks(store: Store) -> StoredTable:
    """Return the table of positions whose price differs from the latest quote for their month."""
    table_schema = schema(
        position_id=LONG,
        fund=TEXT,
        instrument_id=TEXT,
        ref_date=DATE,
        ref_price=DOUBLE,
        price_diff=DOUBLE,
    )
    return store.table("open_breaks", table_schema, key=["position_id"])


def monitor_arrivals(
    store: Store, feed: DataFrame, late_after_days: int = 3, every: str | None = None
) -> StreamingQuery:
    """Update the ``feed_arrivals`` metrics, deduplicating rows within and across micro-batches.

    Previously seen rows are stored in a table because streaming state could never be evicted.
    """
    seen_table = store.table(
        "distinct_feed_rows", schema(FEED_ROWS, received_date=DATE)
    )
    metrics_table = feed_arrivals(store)

    def process_batch(batch_label: str, batch_df: DataFrame) -> None:
        seen_table.append(batch_label, _filter_new_rows(batch_df, seen_table.read()))
        deltas = _aggregate_daily_arrivals(
            seen_table.written(batch_label), late_after_days
        )
        combined = deltas.unionByName(
            metrics_table.read().join(deltas, metrics_table.key, "left_semi")
        )
        updated = combined.groupBy(metrics_table.key).agg(
            *[F.sum(name).alias(name) for name in ("row_count", "unusable", "late")],
            F.max("max_delay_days").alias("max_delay_days"),
        )
        metrics_table.merge(batch_label, updated)

    dated_feed = feed.withColumn("received_date", utc_day("received_at"))
    return batches.start(store, "feed-arrivals", dated_feed, process_batch, every)


def feed_arrivals(store: Store) -> StoredTable:
    """Return the table of distinct, unusable and late row counts per feed and UTC arrival date."""
    table_schema = schema(
        security_type=TEXT,
        received_date=DATE,
        row_count=LONG,
        unusable=LONG,
        late=LONG,
        max_delay_days=IntegerType(),
    )
    return store.table(
        "feed_arrivals", table_schema, key=["security_type", "received_date"]
    )


def _filter_new_rows(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return distinct unseen rows, pruning ``seen_df`` to the batch's arrival dates."""
    row_struct = struct(*seen_df.columns).alias("row")
    existing = seen_df.filter(touched_by(batch_df, "received_date")).select(row_struct)
    return (
        batch_df.distinct()
        .select(row_struct)
        .join(existing, "row", "left_anti")
        .select("row.*")
    )


def _aggregate_daily_arrivals(feed: DataFrame, late_after_days: int) -> DataFrame:
    delay_days = when(prices.is_quote(), datediff("received_date", "ref_date"))
    return feed.groupBy("security_type", "received_date").agg(
        count("*").alias("row_count"),
        count_if(~prices.is_quote()).alias("unusable"),
        count_if(delay_days > late_after_days).alias("late"),
        F.max(delay_days).alias("max_delay_days"),
    )
