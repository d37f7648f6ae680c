"""Skew-resistant joins, top-k and ordered windows for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fundtally.functions.columns import ColumnOrName, as_column
from fundtally.workspace import checkpoint

# One row in DRAW_EVERY is sampled as a candidate split point. HOT_DRAWS samples make a group hot.
DRAW_EVERY = 8192
HOT_DRAWS = 4
# Maximum split points across all groups. Bounds both broadcasts in with_running_total.
MAX_CUTS = 65_535
# Maximum number of fixed-width rows that broadcast_if_small will broadcast.
MAX_BROADCAST_ROWS = 500_000
_COPIES_PER_PIECE = 10_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table aggregated by ``keys``, keeping skew join optimization available.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no downstream operator relies on its partitioning. An aggregation on the join keys, before
    or after, prevents that. Adding a hash of the keys as an extra join key gives the join its own
    partitioning. Spark still broadcasts the lookup if it is small enough.
    """
    # Equal numbers of different types hash differently, so cast both sides to their common type.
    common_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(
        *[col(field.name).cast(field.dataType) for field in common_schema]
    )
    left = rows.withColumn("_spread", key_hash)
    right = lookup.withColumn("_spread", key_hash)
    return left.join(right, ["_spread", *keys], how).drop("_spread")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width keys if its row count allows."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def repeat_rows(rows: DataFrame, num_copies: ColumnOrName, name: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, indexed from 0 in ``name``, avoiding large arrays."""
    last_index = as_column(num_copies) - 1
    chunk_starts = when(
        last_index >= 0, sequence(lit(0), last_index, lit(_COPIES_PER_PIECE))
    )
    indices = sequence(name, least(col(name) + _COPIES_PER_PIECE - 1, last_index))
    return rows.withColumn(name, explode(chunk_starts)).withColumn(
        name, explode(indices)
    )


def fetch_by_key(
    requested: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``requested`` to a much larger ``table``. Keys must be unique on both sides.

    Spark cannot broadcast the preserved side of an outer join and would shuffle the whole table.
    Pre-filtering the table with a semi join lets it avoid that. ``requested`` is read twice.
    """
    matched = table.join(requested.select(*keys), list(keys), "left_semi")
    return requested.join(matched, list(keys), "left")


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark pushes a row number limit below the shuffle, so each task emits at most ``n`` rows per
    group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = rows.withColumn("place", row_number).filter(col("place") <= n)
    return top_rows.withColumn("place", col("place").cast("long"))


def with_row_number(
    rows: DataFrame,
    name: str,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Number each group's rows from 1. See ``with_running_total`` for ordering requirements."""
    counted = with_running_total(rows, name, lit(1), group_by, order_by)
    return counted.withColumn(name, coalesce(name, lit(0)) + 1)


def with_running_total(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[ColumnOrName], Column] = F.sum,
) -> DataFrame:
    """Add ``agg_func`` (``F.sum`` or ``F.max``) of ``value`` over the group's preceding rows.

    ``order_by`` is ascending with nulls first and must be unique within a group. A group's first
    row gets null. A plain window would sort a whole group in one task, so hot groups are range
    partitioned into slices: each slice has its own window, whose result is combined with the total
    of the preceding slices. ``rows`` is read more than once; checkpoint it if it is expensive.
    """
    keyed = rows.withColumns(
        {"_group": _composite_key(group_by), "_order": _composite_key(order_by)}
    )
    split_points = _cuts(keyed)
    if split_points is None:
        return rows.withColumn(
            name,
            agg_func(value).over(
                _preceding_rows_window(group_by or [lit(0)], order_by)
            ),
        )

    sliced = _with_slice(keyed, split_points)
    offsets = (
        sliced.filter("_hot")
        .groupBy("_group", "_slice")
        .agg(agg_func(value).alias("_total"))
        .withColumn(
            "_carried",
            agg_func("_total").over(_preceding_rows_window(["_group"], ["_slice"])),
        )
        .drop("_total")
    )
    local_total = agg_func(value).over(
        _preceding_rows_window([*group_by, "_slice"], order_by)
    )
    joined = sliced.withColumn(name, local_total).join(
        broadcast(offsets), ["_group", "_slice"], "left"
    )
    combined_total = {
        F.sum: col(name) + col("_carried"),
        F.max: greatest(name, "_carried"),
    }[agg_func]
    return joined.select(
        *rows.columns, coalesce(combined_total, name, "_carried").alias(name)
    )


def with_row_number_allowing_duplicates(
    rows: DataFrame, name: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Number all rows from 1 by ``order_by``. Only exact duplicates may tie.

    Duplicates are counted, assigned a range of row numbers and then exploded again in chunks.
    """
    counted = checkpoint(rows.groupBy(rows.columns).agg(count("*").alias("_copies")))
    offsets = with_running_total(counted, "_before", "_copies", [], order_by).fillna(
        {"_before": 0}
    )
    range_end = col("_before") + col("_copies")
    chunk_starts = sequence(col("_before") + 1, range_end, lit(_COPIES_PER_PIECE))
    chunks = offsets.withColumn("_start", explode(chunk_starts)).repartition("_start")
    row_numbers = sequence(
        "_start", least(col("_start") + _COPIES_PER_PIECE - 1, range_end)
    )
    return chunks.select(explode(row_numbers).alias(name), *rows.columns)


def compute_median_stats(
    rows: DataFrame, group_by: Sequence[str], value: str
) -> DataFrame:
    """Compute exact median statistics of each group's non-null values without collecting them.

    Returns ``size``, ``least``, ``greatest``, the two middle values ``lower`` and ``upper`` (equal
    for an odd size), and ``at_lower``, the number of values equal to ``lower``.
    """
    value_counts = checkpoint(
        rows.groupBy(*group_by, value).agg(count("*").alias("_copies"))
    )
    group_sizes = value_counts.groupBy(*group_by).agg(F.sum("_copies").alias("size"))
    ranked = with_running_total(value_counts, "_before", "_copies", group_by, [value])
    cumulative_count = coalesce("_before", lit(0)) + col("_copies")
    lower_candidate = when(2 * cumulative_count >= col("size"), col(value))
    upper_candidate = when(2 * cumulative_count > col("size"), col(value))
    return (
        join_lookup(ranked, group_sizes, group_by)
        .groupBy(*group_by, "size")
        .agg(
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.min(lower_candidate).alias("lower"),
            F.min(upper_candidate).alias("upper"),
            min_by("_copies", lower_candidate).alias("at_lower"),
        )
    )


def _preceding_rows_window(
    group_by: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> Window:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _composite_key(columns: Sequence[ColumnOrName]) -> Column:
    """Combine columns into a struct that compares field by field, null-safe with nulls first."""
    fields = [as_column(column) for column in columns] or [lit(0)]
    return struct(*[field.alias(f"_{i}") for i, field in enumerate(fields)])


def _cuts(keyed: DataFrame) -> DataFrame | None:
    """Return the sorted split points of each hot group, or None if no group is hot.

    Sampling is hash-based rather than random, so a recomputed task produces the same split points.
    """
    samples = keyed.select(
        "_group", "_order", xxhash64("_group", "_order").alias("_draw")
    )
    samples = checkpoint(samples.filter(pmod("_draw", lit(DRAW_EVERY)) == 0))
    hot_groups = samples.groupBy("_group").count().filter(col("count") >= HOT_DRAWS)
    if hot_groups.isEmpty():
        return None
    return checkpoint(
        join_lookup(samples, hot_groups, ["_group"], "left_semi")
        .groupBy(pmod(xxhash64("_draw"), lit(MAX_CUTS)))
        .agg(min_by(struct("_group", "_order"), "_draw").alias("cut"))
        .groupBy("cut._group")
        .agg(sort_array(collect_list("cut._order")).alias("_cuts"))
    )


def _with_slice(keyed: DataFrame, split_points: DataFrame) -> DataFrame:
    """Add ``_hot`` and ``_slice``, the count of split points at or before a row (binary search)."""
    max_split_points = split_points.agg(F.max(size("_cuts"))).first()[0]
    sliced = keyed.join(broadcast(split_points), "_group", "left")
    sliced = sliced.withColumns({"_hot": col("_cuts").isNotNull(), "_slice": lit(0)})
    for bit in reversed(range(max_split_points.bit_length())):
        candidate = col("_slice") + 2**bit
        can_advance = get("_cuts", candidate - 1) <= col("_order")
        sliced = sliced.withColumn(
            "_slice", when(can_advance, candidate).otherwise(col("_slice"))
        )
    return sliced.drop("_cuts", "_order")
