"""Mix data sources to target weights using balanced sampling of whole documents.

A word budget is allocated across sources by weight. Every document in a source has the same
expected number of copies: the source's target divided by its size. The integer part is guaranteed,
and the ``cube`` method rounds the fractional part so that the source's word and document counts
both match their expected values.

A large source is split into cells that run the flight phase in parallel. The few undecided units
are merged into progressively fewer cells, and the final cell runs the landing phase. All randomness
derives from the documents and ``seed``, so results are reproducible.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fundtally.llm import cube
from fundtally.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    doc_id,
    tiebreak_key,
    text_or_empty,
)
from fundtally.operators.skew import join_lookup, repeat_rows, with_row_number
from fundtally.workspace import save

WeightFunction = Callable[[DataFrame], DataFrame]


def weight_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
        return sources.withColumn("weight", coalesce(*cases, lit(default_weight)))

    return add_weights


def weight_round_robin(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by name (code point order, nulls last)."""
    if min(weights) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(
            sources, "place", [], [col("source").isNull(), "source"]
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, weights)))[index]).drop(
            "place"
        )

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """A data mixture sized at ``share`` times the corpus word count. Requires a ``source`` column.

    ``weigh`` adds a ``weight`` column to a DataFrame of sources. No document is sampled more than
    ``max_repeats`` times; a source's shortfall is redistributed to the others by weight. Null is
    treated as a regular source, and sources with no words are never sampled.
    ``cell_size`` is the number of documents per flight-phase task.
    """

    weigh: WeightFunction
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    cell_size: int = 5_000

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or self.max_repeats < 1
            or self.cell_size < 2 * cube.LANDING_UNITS
        ):
            raise ValueError("share, max_repeats or cell_size is too small")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
        ``copies``. Sizes and the source's target are word counts. Copies are distributed evenly
        across duplicate rows.
        """
        rows = repeat_rows(self._draw(docs), "rows", "repeat")
        return rows.select(
            "document.doc_id",
            "document.source",
            "size",
            "source_size",
            "target",
            expr("(copies + repeat) div rows").alias("copies"),
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each document unchanged and repeated according to ``plan``.

        Rows with the same id, source and text are represented by the one that sorts first on the
        remaining columns.
        """
        sampled = (
            self._draw(docs).filter(col("copies") > 0).select("document", "copies")
        )
        rows = docs.select(
            _document_key(),
            struct("*").alias("row"),
            tiebreak_key(docs).alias("standing"),
        )
        deduped = rows.groupBy("document").agg(min_by("row", "standing").alias("row"))
        return repeat_rows(
            deduped.join(sampled, "document"), "copies", "repeat"
        ).select("row.*")

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add ``weight`` and ``target`` columns to a DataFrame of ``source`` and ``source_size``.

        Uses water-filling: raise the words per unit of weight until the sources still below
        capacity absorb the remaining budget.
        """
        weighted = save(self.weigh(sources))
        weight = col("weight")
        capacity = self.max_repeats * col("source_size")
        level = 0.0
        while True:
            is_capped = weight * level >= capacity
            total_words, capped_words, uncapped_weight = weighted.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, capacity).otherwise(0)),
                F.sum(when(~is_capped, weight.cast("decimal(28,12)"))),
            ).first()
            next_level = (
                (self.share * total_words - capped_words) / float(uncapped_weight)
                if uncapped_weight
                else level
            )
            if next_level <= level:
                return weighted.withColumn("target", least(weight * level, capacity))
            level = next_level

    def _draw(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``document`` with its count of ``rows`` and total ``copies``."""
        doc_sizes = docs.select(
            _document_key(), count_matches(text_or_empty(), WORD_PATTERN).alias("size")
        )
        units = save(
            doc_sizes.groupBy("document", "size").agg(count("*").alias("rows"))
        )
        sources = save(
            units.groupBy("document.source").agg(
                F.sum(col("size") * col("rows")).alias("source_size"),
                ceil(count("*") / self.cell_size).alias("cells"),
            )
        )
        # Wrap the join key in a struct to make the join null-safe.
        targets = self.targets(sources).withColumn("stratum", struct("source"))
        units = units.withColumn("stratum", struct("document.source"))
        units = join_lookup(units, targets, ["stratum"]).drop("stratum", "weight")

        expected_copies = coalesce(try_divide("target", "source_size"), lit(0)) * col(
            "rows"
        )
        doc_hash = xxhash64("document", lit(self.seed))
        bucketed = units.withColumns(
            {
                "sure": floor(expected_copies),
                "chance": expected_copies - floor(expected_copies),
                "draw": doc_hash,
                "cell": pmod(doc_hash, col("cells")),
            }
        )
        decided = self._decide(bucketed, sources.agg(F.max("cells")).first()[0] or 1)
        return decided.withColumn("copies", col("sure") + col("chance").cast("long"))

    def _decide(self, units: DataFrame, max_cells: int) -> DataFrame:
        """Round every inclusion probability (``chance``) to 0 or 1 with the cube method."""
        merge_factor = self.cell_size // cube.LANDING_UNITS
        decided_dfs = []
        is_decided = (col("chance") <= 0) | (col("chance") >= 1)
        while True:
            units = save(
                units.groupBy("source", "cell").applyInArrow(
                    _run_cell_flight_phase, units.schema
                )
            )
            decided_dfs.append(units.filter(is_decided))
            if max_cells == 1:
                return reduce(DataFrame.union, decided_dfs)
            max_cells = -(-max_cells // merge_factor)
            units = units.filter(~is_decided).withColumns(
                {
                    "cell": floor(col("cell") / merge_factor),
                    "cells": ceil(col("cells") / merge_factor),
                }
            )


def _document_key() -> Column:
    source = col("source").cast("string").alias("source")
    return struct(doc_id(), source, xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def _run_cell_flight_phase(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("draw")
    num_cells = cell["cells"][0].as_py()
    sizes = cell["size"].to_numpy()
    rng = np.random.default_rng([cell["draw"][0].as_py() % 2**64, num_cells])
    probs = cube.run_flight_phase(cell["chance"].to_numpy(), sizes, rng)
    if num_cells == 1:
        probs = cube.run_landing_phase(probs, sizes, rng)
    return cell.set_column(cell.column_names.index("chance"), "chance", pa.array(probs))
