"""The words of many texts as flat arrays, for work inside a task."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd 64-bit number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts, end to end. Words are separated by ASCII white space.

    Text ``i`` has the ``counts[i]`` words from ``offsets[i]`` on, and ``owners`` gives each word's
    text.
    """

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts)
        filled = pc.greater(pc.binary_length(pieces.flatten()), 0)
        self.values = pieces.flatten().filter(filled)
        self.owners = pc.list_parent_indices(pieces).filter(filled).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.offsets = counts_to_offsets(self.counts)

    def encode(self) -> tuple[np.ndarray, np.ndarray]:
        """Per word: a number that is exact among these texts, and a hash that holds anywhere."""
        encoded = self.values.cast(pa.large_binary()).dictionary_encode()
        numbers = encoded.indices.to_numpy()
        return numbers, hash_bytes(encoded.dictionary.to_pylist())[numbers]

    def window_starts(self, width: int) -> np.ndarray:
        """The places from which ``width`` words belong to one text."""
        last_words = self.owners[width - 1 :]
        return np.flatnonzero(last_words == self.owners[: len(last_words)])


def hash_bytes(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive hashes, built from runs of half the width."""
    if width == 1:
        return hashes
    halves = window_hashes(hashes, (width + 1) // 2)
    second = halves[width // 2 :]
    return mix64(mix64(halves[: len(second)]) + second)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers that spreads them evenly."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the given ranges, end to end."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """The places where a value differs from the one before."""
    changes = np.ones(len(ordered), bool)
    changes[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For hashes this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def find_first_occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, the first place at which it occurs."""
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    first = np.empty_like(order)
    first[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
    )
    return first
