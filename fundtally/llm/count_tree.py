"""An R-tree over count vectors for finding similar pairs of sets within a single task.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket token counts.
The overlap of two sets is at most the sum of their element-wise minima. The upper corner of a node's
bounding box gives that bound for all sets in its subtree. See Zhang, Wu, Wang and Xing,
"A Transformation-Based Framework for KNN Set Similarity Search", 2020.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fundtally.llm.word_arrays import counts_to_offsets, concat_ranges

FAN_OUT = 16
_MIN_GROUPS = 16


class TokenSets(NamedTuple):
    """Flattened sets. Set ``i`` has ``sizes[i]`` tokens; only ``listed[i]`` may be shared and are stored."""

    tokens: np.ndarray
    listed: np.ndarray
    sizes: np.ndarray


class _Level(NamedTuple):
    """One tree level: each node's bounding-box upper corner and minimum set size."""

    corners: np.ndarray
    least_sizes: np.ndarray


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def build_count_vectors(sets: TokenSets) -> np.ndarray:
    """Build one count vector per set. About two tokens per bucket keeps unrelated sets far apart."""
    num_sets = len(sets.listed)
    num_buckets = max(_MIN_GROUPS, len(sets.tokens) // (2 * num_sets))
    bins = np.repeat(np.arange(num_sets) * num_buckets, sets.listed)
    bins += (sets.tokens % np.uint64(num_buckets)).astype(np.int64)
    return (
        np.bincount(bins, minlength=num_sets * num_buckets)
        .astype(np.int32)
        .reshape(num_sets, num_buckets)
    )


class CountTree:
    """A bulk-loaded R-tree. The children of node ``i`` start at ``i * FAN_OUT`` in the level below."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self._members = _packing_order(points, members)
        self._leaves = level = _Level(points[self._members], sizes[self._members])
        self._levels: list[tuple[_Level, int]] = []
        while len(level.corners) > FAN_OUT:
            num_children = len(level.corners)
            starts = np.arange(0, num_children, FAN_OUT)
            level = _Level(
                np.maximum.reduceat(level.corners, starts),
                np.minimum.reduceat(level.least_sizes, starts),
            )
            self._levels.insert(0, (level, num_children))
        self._top = np.arange(len(level.corners))

    def search(
        self, point: np.ndarray, size: int, threshold: Fraction, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible members whose overlap bound with the query set meets the threshold."""

        def prune_nodes(level: _Level, nodes: np.ndarray) -> np.ndarray:
            max_overlap = np.minimum(level.corners[nodes], point).sum(
                axis=1, dtype=np.int64
            )
            return nodes[
                meets_jaccard_threshold(
                    max_overlap, size + level.least_sizes[nodes], threshold
                )
            ]

        nodes = self._top
        for level, num_children in self._levels:
            nodes = (
                prune_nodes(level, nodes)[:, None] * FAN_OUT + np.arange(FAN_OUT)
            ).ravel()
            nodes = nodes[nodes < num_children]
        return self._members[
            prune_nodes(self._leaves, nodes[is_eligible[self._members[nodes]]])
        ]


def find_similar_pairs(
    sets: TokenSets,
    is_probe: np.ndarray,
    is_indexed: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(probe, other, overlap)`` for each similar pair of a probe set and an indexed set.

    With ``spanning``, sets already connected by earlier pairs are skipped. A near-duplicate cluster
    then costs one comparison per member, and the connected components are unchanged.
    """
    points = build_count_vectors(sets)
    tree = CountTree(points, sets.sizes, np.flatnonzero(is_indexed))
    vocabulary, tokens = np.unique(sets.tokens, return_inverse=True)
    offsets = counts_to_offsets(sets.listed)
    in_probe = np.zeros(len(vocabulary), bool)
    labels = np.arange(len(points))
    visited = np.zeros(len(points), bool)
    for probe in np.flatnonzero(is_probe):
        is_eligible = (
            is_indexed & (labels != labels[probe]) & ~(visited & is_indexed[probe])
        )
        visited[probe] = True
        if not is_eligible.any():
            continue
        candidates = tree.search(
            points[probe], sets.sizes[probe], threshold, is_eligible
        )
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_tokens] = True
        hits = in_probe[
            tokens[concat_ranges(offsets[candidates], sets.listed[candidates])]
        ]
        in_probe[probe_tokens] = False
        overlaps = np.add.reduceat(
            hits, counts_to_offsets(sets.listed[candidates])[:-1], dtype=np.int64
        )
        matches = np.flatnonzero(
            meets_jaccard_threshold(
                overlaps, sets.sizes[probe] + sets.sizes[candidates], threshold
            )
        )
        if spanning and len(matches):
            matched_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[probe]
            matches = matches[first_indices]
        for other, overlap in zip(
            candidates[matches].tolist(), overlaps[matches].tolist()
        ):
            yield int(probe), other, overlap


def _packing_order(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Order points so that nearby ones share nodes, splitting recursively on the widest dimension."""
    if len(members) <= FAN_OUT:
        return members
    split_dim = np.ptp(points[members], axis=0).argmax()
    members = members[np.argsort(points[members, split_dim], kind="stable")]
    split_index = 1 << (len(members) - 1).bit_length() - 1
    return np.concatenate(
        [_packing_order(points, part) for part in np.split(members, [split_index])]
    )
