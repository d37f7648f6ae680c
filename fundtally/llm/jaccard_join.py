"""An exact Jaccard self-join on word shingles, using count-vector R-trees.

Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased.
A shorter text yields one shingle, and a text with no words yields an empty set, which matches
nothing. Shingles are compared by 64-bit hashes.

A single tree over the corpus would neither fit in a task nor prune well in so many dimensions. Sets
are therefore first grouped into candidate blocks (the ``hood`` column), such that every similar
pair shares a block:

1. Shingle frequencies are counted across the corpus. Identical sets are deduplicated, and sets with
   too many unique shingles to match any other are pruned.
2. Two similar sets must share one of their rarest shingles (the prefix filter). Sets that share a
   prefix shingle are assigned to the block keyed by their smallest node id.
3. Each block is indexed, searched and verified within a task; see ``count_tree``. A large block is
   first searched in small sub-blocks (``pieces``). Only the sets left outside its largest component
   are then compared with the rest of the block, tile by tile.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fundtally.graphs.components import connected_components
from fundtally.llm import count_tree
from fundtally.llm.expressions import doc_id
from fundtally.llm.shards import (
    SHARD_BYTES,
    Columns,
    Shard,
    Shards,
    concat_buffers,
    expand_duplicate_rows,
    read_frequencies,
)
from fundtally.llm.word_arrays import Words, distinct, hash_bytes, window_hashes
from fundtally.operators.skew import broadcast_if_small, join_lookup
from fundtally.workspace import save

# Fixed overhead added to a set's shingle count to get its weight. Also bounds the sets per tile.
_SET_WEIGHT = 200
# Target sets per sub-block for the first pass over an oversized block. Sub-blocks connect a
# near-duplicate cluster as well as full tiles do, with more parallelism and fewer bound checks.
_PIECE_SETS = 64

_PROFILE_SCHEMA = (
    "doc_id long, rows long, node long, set_key binary, n_shingles long, "
    "n_shared long, shared binary, prefix array<long>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """A configured join. ``tile_weight`` and ``shard_bytes`` bound task memory and never affect results."""

    width: int = 5
    threshold: float = 0.75
    tile_weight: int = 500_000
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per row.

        ``component_id`` is the smallest id in the row's connected component, and is null only if
        all of its ids are null. ``component_size`` is the component's row count. Edges depend only
        on the text, so two texts with the same id may belong to different components.
        """
        profiles, sets, members = self._neighbourhoods(docs)
        edges = self._search(_build_self_join_cells(members), profiles, spanning=True)
        labels = save(connected_components(edges))
        flagged_members = _flag_outside_largest_component(
            members.filter(col("tiles") > 1), labels
        )
        if not flagged_members.filter("stray").isEmpty():
            new_edges = self._search(
                self._tile_pairs(flagged_members), profiles, spanning=True
            )
            labels = _merge_labels(labels, new_edges)

        labelled = save(_with_component(sets, labels))
        component_stats = labelled.groupBy("component").agg(
            F.min("first_id").alias("component_id"),
            F.sum("set_rows").alias("component_size"),
        )
        set_components = join_lookup(labelled, component_stats, ["component"])
        rows = profiles.select("doc_id", "rows", "n_shingles", "set_key")
        results = join_lookup(rows, set_components, ["set_key"], "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
            "rows",
        )
        return expand_duplicate_rows(results)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and a mapping from each row to its set.

        The first DataFrame has ``set_id``, a larger ``other_set_id`` and their ``similarity``. The
        second has ``doc_id`` and ``set_id``, which is null for an empty set. Rows with the same set
        implicitly match each other. Unlike ``components``, this is quadratic in the size of a
        near-duplicate cluster.
        """
        profiles, sets, members = self._neighbourhoods(docs)
        untiled_cells = _build_self_join_cells(members.filter(col("tiles") == 1))
        tiled_cells = self._tile_pairs(
            members.filter(col("tiles") > 1).withColumn("stray", lit(True))
        )
        edges = self._search(
            untiled_cells.unionByName(tiled_cells), profiles, spanning=False
        ).select(
            least("node", "other").alias("set_id"),
            greatest("node", "other").alias("other_set_id"),
            "similarity",
        )
        rows = join_lookup(
            profiles.select("doc_id", "rows", "set_key"), sets, ["set_key"], "left"
        )
        return edges.distinct(), expand_duplicate_rows(rows).select(
            "doc_id", col("node").alias("set_id")
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the documents with a component's smallest id unchanged.

        Filtering is by id: all rows with such an id are kept, as are rows with a null id.
        """
        is_canonical = bool_or(col("doc_id") == col("component_id"))
        canonical_flags = (
            self.components(docs).groupBy("doc_id").agg(is_canonical.alias("leads"))
        )
        duplicate_ids = broadcast_if_small(
            save(canonical_flags.filter(~col("leads")).select("doc_id"))
        )
        rows = docs.select(doc_id(), struct("*").alias("row"))
        return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _neighbourhoods(
        self, docs: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return document profiles, the ``node`` of each distinct set, and block memberships."""
        shards = Shards.of(docs, self.shard_bytes)
        frequencies = shards.frequencies(partial(_concat_shingles, self.width))
        build_profiles = partial(_build_profiles, self.width, self._ratio)
        profiles = save(shards.map_with(frequencies, build_profiles, _PROFILE_SCHEMA))
        sets = save(
            profiles.filter(col("n_shingles") > 0)
            .groupBy("set_key")
            .agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("first_id"),
                F.sum("rows").alias("set_rows"),
            )
        )

        # The smaller set of a similar pair shares at least 2t / (1 + t) of its shingles.
        numerator, denominator = self._ratio.as_integer_ratio()
        may_be_smaller = (numerator + denominator) * col(
            "n_shared"
        ) >= 2 * numerator * col("n_shingles")
        postings = (
            profiles.filter(col("n_shared") > 0)
            .join(sets, "node", "left_semi")
            .select(
                "node",
                (col("n_shared") + _SET_WEIGHT).alias("weight"),
                may_be_smaller.alias("may_be_smaller"),
                explode("prefix").alias("shingle"),
            )
        )
        shingle_blocks = postings.groupBy("shingle").agg(
            F.min("node").alias("hood"), count("*").alias("holders")
        )
        assignments = join_lookup(
            postings, shingle_blocks.filter(col("holders") > 1), ["shingle"]
        )
        members = save(assignments.drop("shingle", "holders").distinct())
        num_tiles = self._tile_count(col("weight"))
        num_sub_blocks = greatest(
            num_tiles, when(num_tiles > 1, ceil(count("*") / _PIECE_SETS))
        )
        block_sizes = members.groupBy("hood").agg(
            num_tiles.alias("tiles"), num_sub_blocks.alias("pieces")
        )
        return profiles, sets, save(join_lookup(members, block_sizes, ["hood"]))

    def _tile_count(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self.tile_weight)

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Build grid cells that pair each set flagged ``stray`` with every candidate in its block.

        At least one set in a pair must satisfy ``may_be_smaller``: the indexed set in part 0, and
        the probe set in part 1.
        """
        needs_probe = col("stray")
        may_be_smaller = col("may_be_smaller")
        roles = [
            when(
                has_role, struct(lit(part).alias("part"), lit(is_probe).alias("probe"))
            )
            for part, is_probe, has_role in [
                (0, True, needs_probe),
                (0, False, may_be_smaller),
                (1, True, needs_probe & may_be_smaller),
                (1, False, ~needs_probe & ~may_be_smaller),
            ]
        ]
        member_roles = members.select(
            "hood", "node", "weight", inline(array_compact(array(*roles)))
        )
        is_probe, weight = col("probe"), col("weight")
        grids = member_roles.groupBy("hood", "part").agg(
            self._tile_count(when(is_probe, weight)).alias("rows"),
            self._tile_count(when(~is_probe, weight)).alias("columns"),
        )

        def assign_tiles(is_partitioned: Column, count_col: str) -> Column:
            hashed_tile = array(pmod(xxhash64("node"), col(count_col)))
            return explode(
                when(is_partitioned, hashed_tile).otherwise(
                    sequence(lit(0), col(count_col) - 1)
                )
            )

        return (
            join_lookup(member_roles, grids.dropna(), ["hood", "part"])
            .withColumn("row", assign_tiles(is_probe, "rows"))
            .withColumn("column", assign_tiles(~is_probe, "columns"))
            .select(
                "node",
                xxhash64("hood", "part", "row", "column").alias("cell"),
                "probe",
                (~is_probe).alias("indexed"),
            )
        )

    def _search(
        self, cells: DataFrame, profiles: DataFrame, spanning: bool
    ) -> DataFrame:
        """Search each cell with an R-tree and return edges as ``node``, ``other``, ``similarity``."""
        candidates = profiles.filter(col("n_shared") > 0)
        cell_sets = cells.join(
            candidates.select("node", "n_shingles", "n_shared", "shared"), "node"
        )
        threshold = self._ratio
        edges = cell_sets.groupBy("cell").applyInArrow(
            lambda cell: _search_cell(cell, threshold, spanning),
            "node long, other long, similarity double",
        )
        return save(edges)


def _build_self_join_cells(members: DataFrame) -> DataFrame:
    """Build one self-join cell per sub-block. Split blocks are hashed twice to connect sub-blocks."""
    hash_round = explode(sequence(lit(1), least(col("pieces"), lit(2))))
    sub_block = pmod(xxhash64("node", "cut"), col("pieces"))
    return members.withColumn("cut", hash_round).select(
        "node",
        xxhash64("hood", "cut", sub_block).alias("cell"),
        lit(True).alias("probe"),
        lit(True).alias("indexed"),
    )


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _flag_outside_largest_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``stray`` flag that is true for members outside their block's largest component."""
    labelled = _with_component(members, labels)
    sizes = labelled.groupBy("hood", "component").count()
    largest = sizes.groupBy("hood").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    is_outside_largest = col("component") != col("largest.component")
    return save(
        join_lookup(labelled, largest, ["hood"]).withColumn("stray", is_outside_largest)
    )


def _merge_labels(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Recompute the connected component labels after adding ``new_edges``."""
    if new_edges.isEmpty():
        return labels
    existing_edges = labels.select("node", col("component").alias("other"))
    return connected_components(existing_edges.union(new_edges.select("node", "other")))


def _shingle_sets(width: int, shard: Shard) -> list[np.ndarray]:
    """Return each document's sorted, distinct shingle hashes."""
    words = Words(pc.ascii_lower(shard.texts))
    _, hashes = words.encode()
    shingles = window_hashes(hashes, width)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return distinct(shingles[start : end - width + 1])
        return hash_bytes([hashes[start:end].tobytes()] if end > start else [])

    return list(
        map(build_shingle_set, words.offsets[:-1].tolist(), words.offsets[1:].tolist())
    )


def _concat_shingles(width: int, shard: Shard) -> np.ndarray:
    return np.concatenate(_shingle_sets(width, shard))


def _build_profiles(
    width: int, threshold: Fraction, shard: Shard, messages: pa.Table
) -> Columns:
    """Build each document's set profile. Shingles are stored only for sets that could match another."""
    sets = _shingle_sets(width, shard)
    sizes = [len(shingles) for shingles in sets]
    all_frequencies = read_frequencies(messages, np.concatenate(sets))
    shared, prefixes = [], []
    for shingles, frequencies in zip(sets, np.split(all_frequencies, np.cumsum(sizes))):
        num_unshared = len(shingles) - np.count_nonzero(frequencies)
        max_unshared = (
            len(shingles)
            + len(shingles) * -threshold.numerator // threshold.denominator
        )
        if num_unshared > max_unshared:
            sorted_shingles = shingles[:0]
        else:
            sorted_shingles = shingles[
                np.argsort(frequencies, kind="stable")[num_unshared:]
            ]
        shared.append(sorted_shingles)
        prefixes.append(
            sorted_shingles[: max_unshared - num_unshared + 1].view(np.int64)
        )
    return {
        "doc_id": shard.doc_ids,
        "rows": shard.rows,
        "node": (shard.number << 32) + np.arange(len(shard)),
        "set_key": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "n_shingles": sizes,
        "n_shared": [len(shingles) for shingles in shared],
        "shared": [shingles.astype("<u8").tobytes() for shingles in shared],
        "prefix": prefixes,
    }


def _search_cell(cell: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    cell = cell.sort_by([("node", "ascending"), ("probe", "ascending")])
    nodes, sizes, shared_counts, is_probe, is_indexed = (
        cell[name].to_numpy()
        for name in ("node", "n_shingles", "n_shared", "probe", "indexed")
    )
    sets = count_tree.TokenSets(
        concat_buffers(cell["shared"], "<u8"), shared_counts, sizes
    )
    pairs = count_tree.find_similar_pairs(
        sets, is_probe, is_indexed, threshold, spanning
    )
    matches = np.fromiter(pairs, (np.int64, 3))
    left, right, overlap = matches[nodes[matches[:, 0]] != nodes[matches[:, 1]]].T
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {"node": nodes[left], "other": nodes[right], "similarity": similarity}
    )
