"""Exact deduplication with salted aggregation to handle skew, using only DataFrame functions.

Duplicates are aggregated in three stages. Each groups by the full text as well as its digest, so a
hash collision never merges different texts.

1. Each task combines its local duplicates before the shuffle (Spark's partial aggregate).
2. The partial results are grouped by digest and salt, so a text that appears in every partition is
   spread across ``salts`` tasks instead of one.
3. A final aggregation merges the remaining rows, at most ``salts`` per text.

Texts must match exactly, and null is treated as empty. The row with the largest ``doc_id`` is the
canonical one. A null id is canonical only if every id in the group is null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from fundtally.llm.expressions import doc_id, tiebreak_key, text_or_empty
from fundtally.operators.skew import join_lookup
from fundtally.workspace import save

NUM_SALTS = 64

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_duplicate_texts(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` per row.

    ``group_size`` counts rows. Identical rows get the same result, so every copy of the canonical
    row is marked ``kept``; ``drop_duplicate_texts`` returns only one of them.
    """
    rows = docs.select(
        doc_id(), digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    )
    groups = _aggregate_with_salt(rows, salts, [F.max("doc_id").alias("doc_id")])
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups = save(
        groups.select(
            "digest",
            when(has_collision, col("text")).alias("clashing_text"),
            col("doc_id").alias("keep_id"),
            "group_size",
        )
    )
    # A collision-free digest identifies its text, so the texts need not be shuffled again.
    members = join_lookup(rows, groups, ["digest"])
    if not groups.filter(col("clashing_text").isNotNull()).isEmpty():
        members = members.filter(
            coalesce(col("clashing_text") == col("text"), lit(True))
        )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
    )


def drop_duplicate_texts(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return the canonical row for each text, unchanged. Other columns break ties on ``doc_id``."""
    # Shuffle the text only as the grouping key. The row struct just records whether it was null.
    text_placeholder = when(col("text").isNotNull(), lit(""))
    rows = docs.select(
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
        struct("*").withField("text", text_placeholder).alias("row"),
        struct(doc_id(), text_placeholder, tiebreak_key(docs)).alias("standing"),
    )
    agg_exprs = [
        max_by("row", "standing").alias("row"),
        F.max("standing").alias("standing"),
    ]
    text = when(col("row.text").isNotNull(), col("text"))
    deduped = _aggregate_with_salt(rows, salts, agg_exprs).select(
        col("row").withField("text", text).alias("row")
    )
    return deduped.select("row.*")


def _aggregate_with_salt(
    df: DataFrame, salts: int, agg_exprs: list[Column]
) -> DataFrame:
    """Aggregate to one row per ``digest`` and ``text``, with ``group_size`` and ``agg_exprs``."""
    if salts < 1:
        raise ValueError("salts must be at least 1")
    salted = (
        df.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "text")
        .agg(count("*").alias("group_size"), *agg_exprs)
    )
    return (
        salted.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.sum("group_size").alias("group_size"), *agg_exprs)
    )
