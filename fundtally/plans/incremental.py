"""Incremental reconciliation that applies each batch without reprocessing unaffected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import IntegerType

from fundtally.operators import prices, reconciliation
from fundtally.operators.prices import INSTRUMENT_MONTH_KEYS
from fundtally.operators.skew import fetch_by_key
from fundtally.schemas import DATE, DOUBLE, LONG, MONTH_END_PRICES, TEXT, schema
from fundtally.sources.pruning import touched_by
from fundtally.sources.store import Store
from fundtally.workspace import checkpoint

_SECURITIES = schema(
    position_id=LONG,
    fund=TEXT,
    security_type=TEXT,
    instrument_id=TEXT,
    price=DOUBLE,
    month_start=DATE,
)
_RESULTS = schema(
    position_id=LONG,
    ref_date=DATE,
    ref_price=DOUBLE,
    price_diff=DOUBLE,
    changed_in=IntegerType(),
)


class IncrementalPriceMatcher:
    """Persists positions and month-end prices, and reports the matches changed by each batch.

    Both tables are partitioned by month, so a batch reads only the partitions it affects.
    """

    def __init__(self, store: Store, name: str):
        self._held = store.table(
            f"{name}_positions", _SECURITIES, partition_by=["month_start"]
        )
        self._prices = store.table(
            f"{name}_prices",
            MONTH_END_PRICES,
            key=INSTRUMENT_MONTH_KEYS,
            partition_by=["month_start"],
        )

    def advance(self, label: str, positions: DataFrame, feed: DataFrame) -> DataFrame:
        """Ingest a batch of new positions and feed rows, and return the changed matches.

        These are the new positions that have a price, and the existing positions whose month-end
        price was inserted or updated. The latter are flagged as ``earlier``.
        """
        self._held.append(label, reconciliation.filter_reconcilable(positions))
        self._prices.merge(label, self._better_prices(feed))
        changed_prices = self._prices.written(label)
        new_positions = self._held.written(label)
        prior_positions = self._held.read(before=label).filter(
            touched_by(changed_prices, "month_start")
        )
        repriced = reconciliation.join_month_prices(prior_positions, changed_prices)
        new_matches = reconciliation.join_month_prices(
            new_positions, self._prices_for(new_positions)
        )
        return new_matches.withColumn("earlier", lit(False)).unionByName(
            repriced.withColumn("earlier", lit(True))
        )

    def _prices_for(self, batch: DataFrame) -> DataFrame:
        return self._prices.read().filter(touched_by(batch, "month_start"))

    def _better_prices(self, feed: DataFrame) -> DataFrame:
        quote = struct("ref_date", "ref_price")
        incoming = checkpoint(prices.month_end_prices(feed))
        existing = self._prices_for(incoming).select(
            *INSTRUMENT_MONTH_KEYS, quote.alias("known")
        )
        incoming = fetch_by_key(incoming, existing, INSTRUMENT_MONTH_KEYS)
        return incoming.filter(col("known").isNull() | (quote > col("known")))


class IncrementalReconciliation:
    """Maintains a ``results`` table equivalent to a full reconciliation of all applied batches."""

    def __init__(self, store: Store):
        self.results = store.table("current_differences", _RESULTS, key=["position_id"])
        self._tracker = IncrementalPriceMatcher(store, "current_differences")

    def apply(self, batch_id: int, positions: DataFrame, feed: DataFrame) -> None:
        """Apply a batch, skipping it if ``batch_id`` has already been applied."""
        label = f"batch-{batch_id}"
        if not self.results.has(label):
            changed_matches = self._tracker.advance(label, positions, feed)
            self.results.merge(
                label, changed_matches.withColumn("changed_in", lit(batch_id))
            )
