"""Jaccard similarity search without an all-pairs comparison.

Sets are represented as distinct (``owner``, ``token``) rows throughout, so no set has to fit in a
single task. Candidates are generated by prefix filtering (Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection", 2008): two similar sets must share one of their
rarest tokens, so frequent tokens can be skipped without introducing false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fundtally.operators.skew import join_lookup, with_row_number
from fundtally.session import task_count
from fundtally.workspace import checkpoint

_OWNERS_PER_SALT = 1000
_MAX_SALTS = 1000
# Prevents floating-point error from pruning a pair that lies exactly on the threshold.
_SLACK = 1e-9
# Hashes per MinHash band. Long bands find near duplicates; short bands find looser clusters.
_BANDS = (4,) * 5 + (1,) * 8
_OWNERS_PER_BLOCK = 500


def group_equal_sets(members: DataFrame) -> DataFrame:
    """Return each ``owner`` with its set's ``size``, ``first_owner`` and ``last_owner``.

    Sets are identified by their size and an order-independent 128-bit fingerprint of their tokens.
    """
    hash_halves = [bit_xor(_hash_token(seed)).alias(f"half_{seed}") for seed in (1, 2)]
    fingerprints = members.groupBy("owner").agg(count("*").alias("size"), *hash_halves)
    fingerprint_cols = ["size", "half_1", "half_2"]
    owner_bounds = fingerprints.groupBy(fingerprint_cols).agg(
        F.min("owner").alias("first_owner"), F.max("owner").alias("last_owner")
    )
    return join_lookup(fingerprints, owner_bounds, fingerprint_cols).drop(
        "half_1", "half_2"
    )


def find_similar_pairs(
    members: DataFrame, threshold: float, min_shared: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least the given similarity and number of shared tokens.

    Returns one row per pair with ``left``, ``right``, ``shared`` and ``similarity``. To restrict
    the pairs, give ``members`` a ``side`` column and a ``meets`` array of the sides it may match.
    """
    if "side" not in members.columns:
        members = members.withColumns({"side": lit(True), "meets": lit([True])})
    spec = struct(lit(threshold).alias("threshold"), "side", "meets")
    return _search(members, array(spec), min_shared).filter(
        col("similarity") >= threshold
    )


def find_approx_nearest_pairs(
    members: DataFrame, threshold: float, tolerance: float
) -> DataFrame:
    """Find enough similar pairs to give each set a match within ``tolerance`` of its best.

    The result is a subset of ``find_similar_pairs``, which returns very many pairs for a dense
    cluster. Each set is first compared with the representatives of its MinHash buckets. It then
    searches only for matches that improve on that result by about the tolerance, which lets the
    prefix filter prune the rest of its cluster.
    """
    if tolerance <= 0:
        return find_similar_pairs(members, threshold)
    members = checkpoint(members)
    initial_pairs = _count_shared_tokens(
        _pair_with_bucket_representatives(members), members
    )
    initial_pairs = checkpoint(initial_pairs.filter(col("similarity") >= threshold))
    # One search per level. A set probes at its own level and is also indexed at all lower levels.
    step = tolerance / 2
    level = floor((F.max("similarity") - threshold) / step - _SLACK) + 2
    levels = (
        initial_pairs.withColumn("owner", explode(array("left", "right")))
        .groupBy("owner")
        .agg(level.alias("level"))
    )
    probe_level = coalesce("level", lit(0))
    search_specs = transform(
        sequence(lit(0), probe_level),
        lambda level: struct(
            (threshold + level * step).alias("threshold"),
            (level == probe_level).alias("side"),
            when(level == probe_level, lit([True, False]))
            .otherwise(lit([True]))
            .alias("meets"),
        ),
    )
    refined_pairs = _search(
        join_lookup(members, levels, ["owner"], "left"), search_specs, min_shared=1
    )
    return initial_pairs.unionByName(
        refined_pairs.filter(col("similarity") >= threshold)
    )


def expand_to_owner_pairs(pairs: DataFrame, set_groups: DataFrame) -> DataFrame:
    """Expand set pairs to each owner of ``left`` (as ``one``) and of ``right`` (as ``other``).

    ``set_groups`` is the output of ``group_equal_sets``. Owners are collected into blocks of
    bounded size, and block pairs are repartitioned across all tasks before being exploded.
    """
    owner_counts = set_groups.groupBy("first_owner").count()
    block_id = pmod(xxhash64("owner"), ceil(col("count") / _OWNERS_PER_BLOCK))
    blocks = checkpoint(
        join_lookup(set_groups, owner_counts, ["first_owner"])
        .groupBy("first_owner", block_id)
        .agg(sort_array(collect_list("owner")).alias("owners"))
    )
    num_partitions = task_count(pairs.sparkSession)
    for side, owner_col in (("left", "one"), ("right", "other")):
        owners = blocks.select(
            col("first_owner").alias(side), col("owners").alias(owner_col)
        )
        pairs = join_lookup(pairs, owners, [side])
        pairs = pairs.repartition(
            num_partitions, "right", col("one")[0], col(owner_col)[0]
        )
    return pairs.withColumn("one", explode("one")).withColumn("other", explode("other"))


def _search(members: DataFrame, search_specs: Column, min_shared: int) -> DataFrame:
    """Score the candidates for each set's ``search_specs`` (``threshold``, ``side``, ``meets``)."""
    members = checkpoint(members)
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    frequencies = members.groupBy("token").agg(count("*").alias("frequency"))
    shared_tokens = join_lookup(
        members, frequencies.filter(col("frequency") > 1), ["token"]
    )
    shared_tokens = checkpoint(join_lookup(shared_tokens, sizes, ["owner"]))
    pairs = _count_shared_tokens(
        _generate_candidates(shared_tokens, search_specs, min_shared), shared_tokens
    )
    return pairs.filter(col("shared") >= min_shared)


def _hash_token(seed: int) -> Column:
    return xxhash64(lit(seed), "token")


def _count_shared_tokens(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the overlap and similarity of each pair. ``sizes`` is the sum of both set sizes."""

    def select_tokens(side: str) -> DataFrame:
        return members.select(col("owner").alias(side), "token")

    return (
        join_lookup(candidates, select_tokens("left"), ["left"])
        .transform(join_lookup, select_tokens("right"), ["right", "token"], "left_semi")
        .groupBy("left", "right", "sizes")
        .agg(count("*").alias("shared"))
        .withColumn("similarity", col("shared") / (col("sizes") - col("shared")))
        .drop("sizes")
    )


def _to_candidate_pairs(rows: DataFrame) -> DataFrame:
    """Convert rows of set structs ``a`` and ``b`` to distinct candidate pairs."""
    a, b = col("a"), col("b")
    total_size = (a["size"] + b["size"]).alias("sizes")
    return rows.select(
        a["owner"].alias("left"), b["owner"].alias("right"), total_size
    ).distinct()


def _pair_with_bucket_representatives(members: DataFrame) -> DataFrame:
    """Pair each set with the representative (lowest owner) of each of its MinHash buckets."""
    band_hashes = [
        xxhash64(
            *[F.min(_hash_token(band + len(_BANDS) * i)) for i in range(num_hashes)]
        )
        for band, num_hashes in enumerate(_BANDS)
    ]
    buckets = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), array(*band_hashes).alias("buckets"))
        .select(struct("owner", "size").alias("a"), explode("buckets").alias("bucket"))
    )
    representatives = buckets.groupBy("bucket").agg(F.min("a").alias("b"))
    return _to_candidate_pairs(
        join_lookup(buckets, representatives, ["bucket"]).filter(col("a") != col("b"))
    )


def _generate_candidates(
    shared_tokens: DataFrame, search_specs: Column, min_shared: int
) -> DataFrame:
    """Return the pairs that may reach their threshold, with the smaller set as ``left``."""
    # The overlap is at most the rarest shared token plus all more frequent tokens.
    ranked = with_row_number(
        shared_tokens, "at_most", ["owner"], [-col("frequency"), "token"]
    )
    ranked = ranked.withColumn("search", explode(search_specs))
    threshold = col("threshold")
    ranked = ranked.select("owner", "size", "token", "frequency", "at_most", "search.*")

    def has_min_overlap(overlap: Column, total_size: Column) -> Column:
        return (overlap >= min_shared) & (
            overlap >= total_size * (threshold / (1 + threshold) - _SLACK)
        )

    # Salt the join to avoid skew when a frequent token is in the prefix of many sets.
    num_salts = least(ceil(col("frequency") / _OWNERS_PER_SALT), lit(_MAX_SALTS))
    size = col("size")
    max_overlap = col("at_most")
    entry = struct("size", "owner", "at_most")
    smaller = (
        ranked.filter(has_min_overlap(max_overlap, size * 2))
        .withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        .select(
            "threshold",
            "token",
            "salt",
            explode("meets").alias("side"),
            entry.alias("a"),
        )
    )
    larger = (
        ranked.filter(has_min_overlap(max_overlap, size * (1 + threshold)))
        .withColumn("salt", pmod(xxhash64("owner"), num_salts))
        .select("threshold", "token", "salt", "side", entry.alias("b"))
    )
    a, b = col("a"), col("b")
    is_candidate = (a < b) & has_min_overlap(
        least(a["at_most"], b["at_most"]), a["size"] + b["size"]
    )
    return _to_candidate_pairs(
        smaller.join(larger, ["threshold", "token", "salt", "side"]).filter(
            is_candidate
        )
    )
