"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

A document's reference consists of all documents with a smaller id, split into overlapping blocks of
words. The document is greedily factorized against those blocks (Kuruppu, Puglisi and Zobel, 2010),
and each factor of at least ``min_words`` words is a duplicate span. A greedy factor can end in the
middle of another match, so parsing resumes ``min_words - 1`` words before each factor's boundary.
The spans then cover exactly the windows of ``min_words`` words that occur in an earlier document.

The blocks are indexed over the whole corpus, and each shard fetches only those that it matches:

1. Every window has an anchor (minimizer): the minimum hash of its shorter seeds, usually shared
   with adjacent windows. Windows whose anchor occurs in no other shard need no global index entry.
2. The index maps each remaining window's hash to the earliest block that contains it.
3. Each shard is parsed against the blocks found for its windows and against its own documents.
   Factors are extended by comparing words, so a hash collision never removes anything.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from fundtally.llm.shards import (
    SHARD_BYTES,
    Columns,
    Shard,
    Shards,
    assign_buckets,
    pack_buckets,
    concat_buffers,
    expand_duplicate_rows,
    read_frequencies,
)
from fundtally.llm.word_arrays import (
    Words,
    distinct,
    find_first_occurrences,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    window_hashes,
)
from fundtally.operators.skew import join_lookup

MIN_WORDS = 13
# Number of window start positions per reference block.
BLOCK_WORDS = 128

# Index entry fields: a window's hash, and the document, shard and block that contain it.
_ENTRY = {"hashes": "<u8", "doc_ids": "<i8", "shards": "<i4", "blocks": "<i4"}
_ENTRIES = "shard int, bucket int, size int, " + ", ".join(
    f"{name} binary" for name in _ENTRY
)
_WANTED = "reader int, shard int, block int"


def remove_repeated_passages(
    docs_df: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and ``kept_text`` for each input row.
    Words are compared without normalization, always against the original input rather than the
    deduplicated text. ``spans`` lists the factors: word offsets ``start`` and ``end`` (exclusive)
    and the ``source_id`` of the source document. ``kept_text`` joins the remaining words with
    single spaces.

    Only a smaller id counts as earlier, so repeats within a document or between rows with the same
    id are retained. Rows with a null id are neither deduplicated nor used as a source.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    shards = Shards.of(docs_df, shard_bytes)
    requests_df = _find_required_blocks(shards, min_words)
    # Counting readers gives both uses of ``requests_df`` the same subplan, so the lookup runs once.
    blocks_df = shards.map_with(
        requests_df.groupBy("shard", "block").agg(count("reader")),
        partial(_extract_blocks, min_words),
        "shard int, block int, doc_id long, text string",
    )
    fetched_df = join_lookup(requests_df, blocks_df, ["shard", "block"], "left")
    parsed_df = shards.map_with(
        fetched_df.select(col("reader").alias("shard"), "doc_id", "text"),
        partial(_factorize_shard, min_words),
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: int, end: int, source_id: long>>, kept_text string, rows long",
    )
    return expand_duplicate_rows(parsed_df)


def find_factors(
    words: Words, ranks: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Parse each text against the texts of lower rank; yield each factor's start, end and source.

    ``ranks`` must be in ascending order, and texts beyond ``len(ranks)`` are ignored. Factors
    shorter than ``min_words`` are skipped.
    """
    word_ids, hashes = words.encode()
    starts = words.window_starts(min_words)
    starts = starts[starts < words.offsets[len(ranks)]]
    sources = starts[find_first_occurrences(window_hashes(hashes, min_words)[starts])]
    has_earlier_match = ranks[words.owners[sources]] < ranks[words.owners[starts]]
    starts, sources = starts[has_earlier_match], sources[has_earlier_match]
    max_lengths = np.minimum(
        *(words.offsets[words.owners[pos] + 1] - pos for pos in (starts, sources))
    )
    i = 0
    while i < len(starts):
        start = int(starts[i])
        source = int(sources[i])
        limit = int(max_lengths[i])
        length = _common_prefix_length(
            word_ids[start : start + limit], word_ids[source : source + limit]
        )
        if length >= min_words:
            yield start, start + length, source
        i = max(i + 1, starts.searchsorted(start + length - min_words + 1))


class _Windows:
    """Sliding word windows over a shard's documents with a non-null id."""

    def __init__(self, shard: Shard, width: int):
        self.width = width
        self.doc_ids = shard.doc_ids.drop_null().to_numpy()
        self.words = Words(shard.texts[: len(self.doc_ids)])
        self.word_hashes = self.words.encode()[1]
        self.starts = self.words.window_starts(width)

    def anchors(self) -> np.ndarray:
        seed_width = (3 * self.width + 4) // 5
        seeds = window_hashes(self.word_hashes, seed_width)
        seeds_per_window = self.width - seed_width + 1
        num_windows = max(0, len(seeds) - seeds_per_window + 1)
        minimizers = reduce(
            np.minimum, (seeds[i : i + num_windows] for i in range(seeds_per_window))
        )
        return mix64(minimizers[self.starts])


def _find_required_blocks(shards: Shards, min_words: int) -> DataFrame:
    """Find the reference blocks (``shard``, ``block``) each ``reader`` needs from other shards."""
    frequencies_df = shards.frequencies(
        lambda shard: distinct(_Windows(shard, min_words).anchors())
    )
    entries_df = shards.map_with(
        frequencies_df,
        partial(_build_index_entries, min_words, shards.fan_out),
        _ENTRIES,
    )
    num_buckets = shards.count
    if shards.fan_out == num_buckets:
        return entries_df.groupBy("bucket").applyInArrow(_look_up, _WANTED).distinct()
    # Any earlier block is sufficient, so relays forward only entries they cannot resolve locally.
    relays = shards.by_relay(entries_df)
    forwarded_df = relays.applyInArrow(
        lambda rows: _get_earliest_entries(rows, num_buckets), _ENTRIES
    )
    global_matches_df = forwarded_df.groupBy("bucket").applyInArrow(_look_up, _WANTED)
    return relays.applyInArrow(_look_up, _WANTED).union(global_matches_df).distinct()


def _build_index_entries(
    min_words: int, buckets: int, shard: Shard, messages: pa.Table
) -> Columns:
    """Index the shard's first block for each window that may also occur in another shard.

    A block is identified by the offset of its first word in the shard.
    """
    windows = _Windows(shard, min_words)
    anchors = windows.anchors()
    run_starts = find_run_starts(anchors)
    is_shared = read_frequencies(messages, anchors[run_starts]) > 0
    starts = windows.starts[
        np.repeat(is_shared, np.diff(run_starts, append=len(anchors)))
    ]
    hashes = window_hashes(windows.word_hashes, min_words)[starts]
    first_indices = distinct(find_first_occurrences(hashes))
    first_indices = first_indices[
        np.argsort(assign_buckets(hashes[first_indices], buckets), kind="stable")
    ]
    starts = starts[first_indices]
    hashes = hashes[first_indices]
    doc_indices = windows.words.owners[starts]
    return pack_buckets(
        shard.number,
        assign_buckets(hashes, buckets),
        hashes=hashes.astype("<u8"),
        doc_ids=windows.doc_ids[doc_indices].astype("<i8"),
        shards=np.full(len(starts), shard.number, "<i4"),
        blocks=(
            starts - (starts - windows.words.offsets[doc_indices]) % BLOCK_WORDS
        ).astype("<i4"),
    )


def _read_entries(rows: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the decoded fields and, per entry, the index of the earliest entry with its hash."""
    rows = rows.sort_by("shard")
    entries = {
        name: concat_buffers(rows[name], dtype) for name, dtype in _ENTRY.items()
    }
    order = np.argsort(entries["doc_ids"], kind="stable")
    earliest = np.empty_like(order)
    earliest[order] = order[find_first_occurrences(entries["hashes"][order])]
    return entries, earliest


def _look_up(rows: pa.Table) -> pa.Table:
    entries, earliest = _read_entries(rows)
    has_earlier_match = entries["doc_ids"][earliest] < entries["doc_ids"]
    requests = pa.table(
        {
            "reader": entries["shards"][has_earlier_match],
            "shard": entries["shards"][earliest[has_earlier_match]],
            "block": entries["blocks"][earliest[has_earlier_match]],
        }
    )
    return requests.group_by(requests.column_names, use_threads=False).aggregate([])


def _get_earliest_entries(rows: pa.Table, buckets: int) -> pa.Table:
    entries, earliest = _read_entries(rows)
    first_indices = np.flatnonzero(entries["doc_ids"][earliest] == entries["doc_ids"])
    first_indices = first_indices[
        np.argsort(entries["hashes"][first_indices], kind="stable")
    ]
    fields = {name: values[first_indices] for name, values in entries.items()}
    return pa.table(
        pack_buckets(
            rows["relay"][0].as_py(),
            assign_buckets(fields["hashes"], buckets),
            **fields,
        )
    )


def _extract_blocks(min_words: int, shard: Shard, wanted: pa.Table) -> Columns:
    words = Words(shard.texts)
    starts = wanted["block"].to_numpy()
    doc_indices = words.owners[starts]
    lengths = np.minimum(
        words.offsets[doc_indices + 1] - starts, BLOCK_WORDS + min_words - 1
    )
    return {
        "shard": wanted["shard"],
        "block": starts,
        "doc_id": shard.doc_ids.take(doc_indices),
        "text": _join_words(words.values.take(concat_ranges(starts, lengths)), lengths),
    }


def _factorize_shard(min_words: int, shard: Shard, blocks: pa.Table) -> Columns:
    """Factorize a shard's documents against the fetched blocks and each other."""
    texts = pa.table(
        {
            "doc_id": pa.chunked_array([shard.doc_ids, *blocks["doc_id"].chunks]),
            "text": pa.chunked_array(
                [shard.texts, *blocks["text"].cast(pa.large_string()).chunks]
            ),
            "place": np.arange(len(shard) + len(blocks)),
        }
    ).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = Words(texts["text"].combine_chunks())
    doc_ids = texts["doc_id"].drop_null().to_numpy()

    keep_mask = np.ones(len(words.owners), bool)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for start, end, source in find_factors(words, doc_ids, min_words):
        keep_mask[start:end] = False
        doc_index = words.owners[start]
        doc_offset = words.offsets[doc_index]
        spans[doc_index].append(
            (start - doc_offset, end - doc_offset, doc_ids[words.owners[source]])
        )

    local_indices = np.argsort(texts["place"].to_numpy())[: len(shard)]
    kept_counts = np.bincount(words.owners[keep_mask], minlength=len(texts))
    return {
        "doc_id": shard.doc_ids,
        "n_words": words.counts[local_indices],
        "n_removed": (words.counts - kept_counts)[local_indices],
        "spans": [spans[i] for i in local_indices],
        "kept_text": _join_words(words.values.filter(keep_mask), kept_counts).take(
            local_indices
        ),
        "rows": shard.rows,
    }


def _common_prefix_length(values: np.ndarray, other: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    offset, chunk_size = 0, 2 * BLOCK_WORDS
    while offset < len(values):
        mismatches = (
            values[offset : offset + chunk_size] != other[offset : offset + chunk_size]
        )
        first_mismatch = int(mismatches.argmax())
        if mismatches[first_mismatch]:
            return offset + first_mismatch
        offset = offset + chunk_size
        chunk_size = 2 * chunk_size
    return len(values)


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    word_lists = pa.LargeListArray.from_arrays(counts_to_offsets(counts), words)
    return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
        pa.string()
    )
