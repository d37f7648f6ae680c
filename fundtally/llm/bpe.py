"""Byte-level BPE that encodes each distinct word of a corpus once.

Texts are exploded into pre-tokens ("words") with their positions. Positions stay local to each
shard, while its distinct words are hash-partitioned into buckets. Each bucket's task encodes a word
once for all shards. The token ids are then joined back and reassembled by position. Decoding joins
the ids to a lookup table of token bytes.
"""

import base64
import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from fundtally.llm.shards import (
    SHARD_BYTES,
    Columns,
    Shard,
    Shards,
    assign_buckets,
    expand_duplicate_rows,
)
from fundtally.llm.word_arrays import hash_bytes, counts_to_offsets, find_run_starts

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum vocabulary size, which bounds the broadcast size.
MAX_TOKENS = 1 << 20
# Words cached per task. A bucket with more distinct words re-encodes the rarest after eviction.
_WORD_CACHE_SIZE = 250_000
_ROWS_PER_JOIN = 500
# This byte never occurs in valid UTF-8, so it is safe as a word delimiter.
_SEPARATOR = b"\xff"

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a vocabulary from a local rank file with one base64 token and its id per line."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. An end of 0 marks a segment merged into an earlier one.
    ends = [*range(1, size + 1), 0]
    previous = list(range(-1, size))
    pairs = [(get_rank(word[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
    merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(word[previous[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, previous[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each row's full text into ``doc_id`` and ``token_ids`` (empty for null or empty text).

    Each match of ``pattern``, which must have no capturing group, is encoded independently. There
    are no special tokens. Invalid UTF-8 is read as the replacement character. Letter and digit
    classes follow the Unicode version of the installed ``regex`` package.
    """
    _validate_ranks(ranks)
    spark = docs.sparkSession
    id_type = np.dtype("<u2" if max(ranks.values()) < 0xFFFF else "<u4")
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))

    shards = Shards.of(docs, shard_bytes)
    # The number of distinct words grows roughly with the square root of the corpus size.
    buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * math.isqrt(shards.count),
    )
    words = shards.map(
        partial(_build_encode_requests, pattern, buckets),
        "shard int, bucket int, words binary",
    )
    ids = (
        words.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _encode_word_batches(
                batches, broadcast_ranks.value, id_type
            ),
            "shard int, bucket int, ids binary",
        )
    )
    assemble = partial(_assemble_token_ids, pattern, buckets, id_type)
    encoded = shards.map_with(
        ids, assemble, "doc_id long, token_ids array<int>, rows long"
    )
    return expand_duplicate_rows(encoded)


def build_token_table(ranks: Ranks) -> pa.Table:
    """Build a lookup table from ``token_id`` to ``token`` bytes."""
    _validate_ranks(ranks)
    ids = pa.array(ranks.values(), pa.int32())
    tokens = pa.array(list(ranks), pa.large_binary())
    return pa.table({"token_id": ids, "token": tokens})


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if it already exists.

    A null array, a null id or an out-of-vocabulary id yields null. The token table is broadcast
    and joined to the exploded ids within each task to avoid a shuffle.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        build_token_table(ranks)
    )

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        batches = (
            ids.slice(start, _ROWS_PER_JOIN)
            for start in range(0, len(ids), _ROWS_PER_JOIN)
        )
        decoded_batches = [
            _decode_tokens(batch, broadcast_tokens.value) for batch in batches
        ]
        return pa.chunked_array(decoded_batches, pa.binary()).combine_chunks()

    return encoded.withColumn(
        "decoded", decode_udf(col("token_ids").cast("array<int>"))
    )


class _ShardWordIndex:
    """Positional index of a shard's distinct ``words``, sorted within their ``buckets``.

    Texts are first chunked at guaranteed split points so that the pattern runs once per distinct
    chunk. ``chunks`` holds the chunk indices in text order, delimited per text by ``text_offsets``.
    ``chunk_words`` holds the word indices, delimited per distinct chunk by ``chunk_offsets``.
    """

    def __init__(self, shard: Shard, pattern: str, buckets: int):
        chunks, self.text_offsets = _chunk_texts(shard.texts, pattern)
        chunks = chunks.dictionary_encode()
        self.chunks = chunks.indices.to_numpy()
        words, self.chunk_offsets = _pretokenize(chunks.dictionary, pattern)
        words = words.dictionary_encode()

        bucket_ids = assign_buckets(
            hash_bytes(words.dictionary.to_numpy(zero_copy_only=False)), buckets
        )
        order = pc.sort_indices(words.dictionary).to_numpy()
        order = order[np.argsort(bucket_ids[order], kind="stable")]
        self.words = words.dictionary.take(order)
        self.buckets = bucket_ids[order]
        self.chunk_words = np.argsort(order)[words.indices.to_numpy()]


def _chunk_texts(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts into byte chunks, returning the chunks and each text's offset into them.

    ``SPLIT_PATTERN`` always splits before a space adjacent to a visible ASCII character, and
    between an ASCII letter and a following ASCII non-letter.
    """
    _, offsets, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    if pattern == SPLIT_PATTERN:
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_visible = (data > 0x20) & (data < 0x7F)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    # A split before a text's last byte must not depend on the first byte of the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), data_buffer]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return chunks, boundaries.searchsorted(text_offsets)


def _pretokenize(chunks: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return the pattern's matches across all chunks and each chunk's offset into them."""
    find_all = regex.compile(pattern).findall
    is_default_pattern = pattern == SPLIT_PATTERN
    words, offsets = [], [0]
    for chunk in chunks.to_numpy(zero_copy_only=False):
        text = chunk.decode("utf-8", "replace")
        if is_default_pattern and text.removeprefix(" ").isalpha():
            words.append(chunk)
        else:
            words += map(str.encode, find_all(text))
        offsets.append(len(words))
    return pa.array(words, pa.large_binary()), np.array(offsets)


def _build_encode_requests(pattern: str, buckets: int, shard: Shard) -> Columns:
    word_index = _ShardWordIndex(shard, pattern, buckets)
    starts = find_run_starts(word_index.buckets)
    word_lists = pa.LargeListArray.from_arrays(
        np.append(starts, len(word_index.words)), word_index.words
    )
    payloads = pc.binary_join(word_lists, pa.scalar(_SEPARATOR, pa.large_binary()))
    return {
        "shard": np.full(len(starts), shard.number, np.int32),
        "bucket": word_index.buckets[starts],
        "words": list(map(zstandard.ZstdCompressor().compress, payloads.to_pylist())),
    }


def _encode_word_batches(
    batches: Iterable[pa.RecordBatch], ranks: Ranks, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Encode each word list as token ids, ending each word with the dtype's maximum as a sentinel."""
    sentinel = np.iinfo(id_type).max
    compress = zstandard.ZstdCompressor().compress
    decompress = zstandard.ZstdDecompressor().decompress

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_cached(word: bytes) -> bytes:
        return np.array([*encode_word(word, ranks), sentinel], id_type).tobytes()

    for batch in batches:
        word_lists = (
            decompress(payload.as_buffer()).split(_SEPARATOR)
            for payload in batch["words"]
        )
        ids = [compress(b"".join(map(encode_cached, words))) for words in word_lists]
        yield batch.select(["shard", "bucket"]).append_column(
            "ids", pa.array(ids, pa.binary())
        )


def _assemble_token_ids(
    pattern: str, buckets: int, id_type: np.dtype, shard: Shard, answers: pa.Table
) -> Columns:
    word_index = _ShardWordIndex(shard, pattern, buckets)
    payloads = answers.sort_by("bucket")["ids"].to_pylist()
    delimited_ids = np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, payloads)), id_type
    )
    is_sentinel = delimited_ids == np.iinfo(id_type).max
    counts = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
    ids = pa.LargeListArray.from_arrays(
        counts_to_offsets(counts), delimited_ids[~is_sentinel].astype(np.int32)
    )
    for indices, offsets in [
        (word_index.chunk_words, word_index.chunk_offsets),
        (word_index.chunks, word_index.text_offsets),
    ]:
        gathered = ids.take(indices)
        ids = pa.LargeListArray.from_arrays(
            gathered.offsets.take(offsets), gathered.values
        )
    return {"doc_id": shard.doc_ids, "token_ids": ids, "rows": shard.rows}


def _decode_tokens(ids: pa.Array, tokens: pa.Table) -> pa.Array:
    token_bytes = (
        tokens["token"]
        .take(pc.index_in(ids.flatten(), tokens["token_id"]))
        .combine_chunks()
    )
    offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    token_lists = pa.LargeListArray.from_arrays(
        offsets, token_bytes, mask=ids.is_null()
    )
    return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
        pa.binary()
    )


def _validate_ranks(ranks: Ranks) -> None:
    if len(ranks) > MAX_TOKENS:
        raise ValueError(f"a vocabulary may have at most {MAX_TOKENS} tokens")
    if len(set(ranks.values())) < len(ranks) or any(
        bytes([n]) not in ranks for n in range(256)
    ):
        raise ValueError(
            "a vocabulary needs distinct ids and a token for every single byte"
        )
