"""Size-limited samples of labelled documents for training classifiers."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from fundtally.llm.expressions import doc_id, text_or_empty
from fundtally.workspace import save

NUM_FOLDS = 5
MAX_ROWS = 6_000
MAX_BYTES = 32 << 20


class Sample(NamedTuple):
    texts: list[str]
    labels: np.ndarray


def held_out() -> Column:
    """Return true for the 20% of ids held out for evaluation, and null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> Sample:
    """Sample up to ``max_rows`` full texts with a 0 or 1 ``label``, totalling at most ``max_bytes``.

    Documents are sampled by a hash of their id, so the result does not depend on row order. Other
    label values, ids with conflicting labels and null ids are excluded. Documents are deduplicated
    by id, keeping the text that sorts last by code point.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    sampled_docs = save(
        texts.join(broadcast(save(sampled_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(make_valid_utf8(F.max("text")).alias("text"))
    )
    excluded_ids, remaining_bytes = [], max_bytes
    for _, sampled_id, size in sorted(
        sampled_docs.select(*sort_keys, octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_ids.append(sampled_id)
    sample = (
        sampled_docs.filter(~col("doc_id").isin(excluded_ids))
        .toArrow()
        .sort_by("doc_id")
    )
    return Sample(
        sample["text"].to_pylist(), sample["label"].to_numpy().astype(np.int64)
    )
