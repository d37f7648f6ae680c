"""Partition a corpus into shards of a few megabytes that exchange word statistics.

Shuffling one row per word costs many times the size of the text. Instead, each shard reduces its
words to distinct keys and sends them, packed into one row per bucket, to the task that owns the
bucket. Responses return the same way. A key present in every document is thus shuffled only once
per shard.

With very many shards, those rows would be tiny and a hot key's bucket huge. In that case, keys pass
through relays, each of which pre-aggregates a range of buckets for a group of shards. This limits
each task's fan-in and fan-out to about the square root of the shard count. Results are the same
either way.

Shard assignment depends only on a document's id and text, and each shard sorts its documents.
Tasks are therefore deterministic and safe to retry, regardless of input row order.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally.llm.expressions import doc_id, text_or_empty
from fundtally.llm.word_arrays import counts_to_offsets, find_run_starts
from fundtally.operators.skew import repeat_rows

# Average text size per shard. Processing a shard takes about 25 times as much memory.
SHARD_BYTES = 4 << 20
_LEAST_SHARD_BYTES = 256 << 10
# Maximum shard count for shuffling directly to buckets, without a relay stage.
MAX_DIRECT_SHARDS = 16_384

_ASKED = "shard int, bucket int, size int, keys binary, counts binary"
_ANSWERED = "shard int, bucket int, frequencies binary"

Columns = dict[str, object]


class Shard:
    """One shard's distinct documents and their row counts, sorted by id with nulls last."""

    def __init__(self, rows: pa.Table):
        self.number = rows["shard"][0].as_py()
        merged = rows.group_by(["doc_id", "packed"], use_threads=False).aggregate(
            [("rows", "sum")]
        )
        merged = merged.sort_by([("doc_id", "ascending"), ("packed", "ascending")])
        decompress = zstandard.ZstdDecompressor().decompress
        texts = [decompress(compressed) for compressed in merged["packed"].to_pylist()]
        self.doc_ids = merged["doc_id"].combine_chunks()
        self.texts = pa.array(texts, pa.large_binary()).view(pa.large_string())
        self.rows = merged["rows_sum"].combine_chunks()

    def __len__(self) -> int:
        return len(self.texts)


@dataclass(frozen=True)
class Shards:
    """A sharded corpus. Within one query, all passes over it reuse the same shuffle."""

    packed: DataFrame
    count: int

    @classmethod
    def of(cls, docs_df: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        texts_df = docs_df.select(
            doc_id(), text_or_empty().cast("binary").alias("text")
        )
        # Add a fixed per-row overhead so that empty texts also count toward shard size.
        total_bytes = (
            texts_df.agg(F.sum(octet_length("text").cast("long") + 64)).first()[0] or 1
        )
        cores = docs_df.sparkSession.sparkContext.defaultParallelism
        num_shards = math.ceil(
            max(
                total_bytes / shard_bytes,
                min(2 * cores, total_bytes / _LEAST_SHARD_BYTES),
            )
        )
        schema = "shard int, doc_id long, packed binary, rows long"
        pa_schema = arrow_schema(schema)

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(_pack_documents(batch, num_shards), pa_schema)

        return cls(texts_df.mapInArrow(pack_batches, schema), num_shards)

    @property
    def fan_out(self) -> int:
        """The number of buckets each shard sends to. Relays are used if it is below ``count``."""
        return self.count if self.count <= MAX_DIRECT_SHARDS else math.isqrt(self.count)

    def by_relay(self, bucketed_df: DataFrame) -> GroupedData:
        """Group rows already assigned to ``fan_out`` buckets by their ``relay`` id."""
        first_shard = col("shard") - col("shard") % self.fan_out
        return bucketed_df.withColumn("relay", first_shard + col("bucket")).groupBy(
            "relay"
        )

    def map(self, func: Callable[[Shard], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the resulting rows."""
        pa_schema = arrow_schema(schema)
        groups = self.packed.groupBy("shard")
        return groups.applyInArrow(
            lambda rows: _to_arrow_table(func(Shard(rows)), pa_schema), schema
        )

    def map_with(
        self,
        messages_df: DataFrame,
        func: Callable[[Shard, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the shards with ``messages_df`` on ``shard`` and apply ``func`` to each group."""
        pa_schema = arrow_schema(schema)
        groups = self.packed.groupBy("shard").cogroup(messages_df.groupBy("shard"))
        return groups.applyInArrow(
            lambda rows, messages: _to_arrow_table(
                func(Shard(rows), messages), pa_schema
            ),
            schema,
        )

    def frequencies(self, extract_keys: Callable[[Shard], np.ndarray]) -> DataFrame:
        """Return messages with the corpus-wide frequencies of each shard's 64-bit keys.

        Decode them with ``read_frequencies``. Keys are identified by their bucket plus 32 more
        bits, so collisions inflate a few frequencies, consistently across shards. They never
        cause an underestimate.
        """
        num_buckets, fan_out = self.count, self.fan_out

        def build_requests(shard: Shard) -> Columns:
            keys = np.sort(extract_keys(shard))
            starts = find_run_starts(keys)
            counts = np.diff(starts, append=len(keys))
            return _build_frequency_requests(
                shard.number,
                keys[starts],
                counts,
                fan_out,
                final=fan_out == num_buckets,
            )

        def relay_requests(asked: pa.Table) -> pa.Table:
            keys, inverse = np.unique(
                concat_buffers(asked["keys"], "<u8"), return_inverse=True
            )
            counts = np.bincount(inverse, concat_buffers(asked["counts"], np.uint8))
            return pa.table(
                _build_frequency_requests(
                    asked["relay"][0].as_py(), keys, counts, num_buckets, final=True
                )
            )

        def relay_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_frequency_responses(
                asked, read_frequencies(responses, concat_buffers(asked["keys"], "<u8"))
            )

        def count_by_bucket(asked: DataFrame) -> DataFrame:
            return asked.groupBy("bucket").applyInArrow(_count_bucket, _ANSWERED)

        if fan_out == num_buckets:
            return count_by_bucket(self.map(build_requests, _ASKED))
        relays = self.by_relay(self.map(build_requests, _ASKED))
        responses_df = count_by_bucket(relays.applyInArrow(relay_requests, _ASKED))
        return relays.cogroup(responses_df.groupBy("shard")).applyInArrow(
            relay_responses, _ANSWERED
        )


def read_frequencies(messages: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return a log-scaled frequency byte for each key a shard requested; 0 if it occurs once."""
    frequencies = concat_buffers(messages.sort_by("bucket")["frequencies"], np.uint8)
    return frequencies[np.unique(keys, return_inverse=True)[1]]


def expand_duplicate_rows(results_df: DataFrame) -> DataFrame:
    """Repeat each document's result ``rows`` times to restore duplicate input rows."""
    return repeat_rows(results_df, "rows", "repeat").drop("rows", "repeat")


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into buckets, preserving hash order."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def pack_buckets(
    sender_id: int, bucket_ids: np.ndarray, **arrays: np.ndarray
) -> Columns:
    """Build one row per run of sorted ``bucket_ids``, with its ``size`` and each array's bytes."""
    starts = find_run_starts(bucket_ids)
    sizes = np.diff(starts, append=len(bucket_ids)).astype(np.int32)
    return {
        "shard": np.full(len(starts), sender_id, np.int32),
        "bucket": bucket_ids[starts],
        "size": sizes,
        **{name: cut(values, sizes) for name, values in arrays.items()},
    }


def cut(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array into consecutive binary chunks with the element counts in ``sizes``."""
    offsets = pa.array(
        counts_to_offsets(sizes) * values.itemsize, pa.int32()
    ).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def concat_buffers(chunks: pa.ChunkedArray, dtype: object) -> np.ndarray:
    """Reassemble an array from the binary chunks produced by ``cut``."""
    return np.frombuffer(b"".join(chunks.to_pylist()), dtype)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(columns: Columns, pa_schema: pa.Schema) -> pa.Table:
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    return pa.table(columns, pa_schema)


def _pack_documents(batch: pa.RecordBatch, shards: int) -> Columns:
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = (compress(text.as_buffer()) for text in batch["text"])
    row_counts = Counter(zip(batch["doc_id"].to_pylist(), compressed))
    hashes = (
        xxhash.xxh3_64_intdigest(text, seed=(key or 0) % 2**64)
        for key, text in row_counts
    )
    return {
        "shard": [doc_hash % shards for doc_hash in hashes],
        "doc_id": [key for key, _ in row_counts],
        "packed": [text for _, text in row_counts],
        "rows": list(row_counts.values()),
    }


def _build_frequency_requests(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, num_buckets: int, final: bool
) -> Columns:
    return pack_buckets(
        sender_id,
        assign_buckets(keys, num_buckets),
        keys=keys.astype("<u4" if final else "<u8"),
        counts=np.minimum(counts, 255).astype(np.uint8),
    )


def _count_bucket(asked: pa.Table) -> pa.Table:
    _, inverse = np.unique(concat_buffers(asked["keys"], "<u4"), return_inverse=True)
    totals = np.bincount(inverse, concat_buffers(asked["counts"], np.uint8))
    return _build_frequency_responses(
        asked, np.minimum(np.ceil(8 * np.log2(totals)), 255).astype(np.uint8)[inverse]
    )


def _build_frequency_responses(asked: pa.Table, frequencies: np.ndarray) -> pa.Table:
    responses = cut(frequencies, asked["size"].to_numpy())
    return asked.select(["shard", "bucket"]).append_column("frequencies", responses)
