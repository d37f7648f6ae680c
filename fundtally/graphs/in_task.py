"""In-memory graph algorithms for a single small unit. See ``units`` for their outputs.

Each takes the unit's edges as tuples and yields result rows. Sets of steps are stored as bitmasks.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundtally.graphs import START_STEP, UNIT_COL

Edges = list[tuple[int, ...]]
Solver = Callable[[Edges], Iterable[tuple]]

# Edge limit for a unit solved in one task, which keeps its bitmasks under about 200 MB. Longest
# paths need no bitmasks, so ``by_joins`` may pass up to twice as many edges for them.
MAX_LINKS = 25_000
_ROWS_PER_BATCH = 10_000

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_oversized_units(links: DataFrame) -> DataFrame:
    """Return the units with too many edges for a single task."""
    return (
        links.groupBy(UNIT_COL)
        .count()
        .filter(col("count") > MAX_LINKS)
        .select(UNIT_COL)
    )


def solve_units(
    links: DataFrame, solver: Solver, block: str | None = None
) -> DataFrame:
    """Apply ``solver`` to each unit. A task holds one unit in memory at a time.

    Callers must check unit sizes first. If ``block`` is given, each unit is grouped by that column
    and the groups are solved independently.
    """
    keys = [UNIT_COL, block] if block else [UNIT_COL]
    output_cols = [UNIT_COL, "step", *_RESULT_COLUMNS[solver]]
    num_keys = len(keys)

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_numpy().tolist() for c in batch))
        )
        results = (
            (key[0], *result)
            for key, group in groupby(rows, lambda row: row[:num_keys])
            for result in solver([row[num_keys:] for row in group])
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*chunk)], output_cols
            )

    reordered_df = links.select(*keys, *links.drop(*keys).columns)
    partitioned_df = reordered_df.repartition(*keys).sortWithinPartitions(*keys)
    return partitioned_df.mapInArrow(
        solve_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def longest_chains(links: Edges) -> Iterator[tuple]:
    weights = {(step, parent): weight for step, parent, weight in links}
    parents = _build_adjacency_list(weights)
    lengths = {START_STEP: 0}
    for scc in _find_sccs(parents):
        for step in filter(parents.get, scc):
            if all(parent in lengths for parent in parents[step]):
                lengths[step] = max(
                    lengths[p] + weights[step, p] for p in parents[step]
                )
            yield step, lengths.get(step)


def cycle_groups(links: Edges) -> Iterator[tuple]:
    parents = _build_adjacency_list(links)
    for scc in _find_sccs(parents):
        if len(scc) > 1 or scc[0] in parents.get(scc[0], ()):
            cycle_id = min(scc)
            yield from ((step, cycle_id, len(scc)) for step in scc)


def reach_counts(links: Edges) -> Iterator[tuple]:
    def count_reachable(neighbours: dict[int, list[int]]) -> dict[int, int]:
        return {
            step: mask.bit_count() - 1
            for step, mask in _compute_reachability(neighbours)[1].items()
        }

    upstream = count_reachable(_build_adjacency_list(links))
    downstream = count_reachable(
        _build_adjacency_list((parent, step) for step, parent in links)
    )
    return ((step, upstream[step], downstream[step]) for step in upstream)


def implied_links(links: Edges) -> Iterator[tuple]:
    if any(cycle_groups(links)):
        return
    parents = _build_adjacency_list(links)
    bit_positions, reachable = _compute_reachability(parents)
    steps = list(bit_positions)
    for step, direct_parents in parents.items():
        candidate_mask = sum(1 << bit_positions[parent] for parent in direct_parents)
        for via in sorted(direct_parents):
            transitive_mask = (
                candidate_mask & reachable[via] & ~(1 << bit_positions[via])
            )
            candidate_mask ^= transitive_mask
            while transitive_mask:
                pos = transitive_mask.bit_length() - 1
                transitive_mask ^= 1 << pos
                yield step, steps[pos], via


_RESULT_COLUMNS = {
    longest_chains: ["length"],
    cycle_groups: ["cycle_id", "cycle_size"],
    reach_counts: ["upstream", "downstream"],
    implied_links: ["parent", "via"],
}


def _build_adjacency_list(links: Iterable[tuple]) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for step, neighbour in links:
        neighbours[step].append(neighbour)
    return dict(neighbours)


def _compute_reachability(
    parents: dict[int, list[int]],
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each step's bit position and a bitmask of the step and all its ancestors."""
    bit_positions, reachable = {}, {}
    for scc in _find_sccs(parents):
        mask = 0
        for step in scc:
            mask |= 1 << bit_positions.setdefault(step, len(bit_positions))
            for parent in parents.get(step, ()):
                mask |= reachable.get(parent, 0)
        reachable.update(dict.fromkeys(scc, mask))
    return bit_positions, reachable


def _find_sccs(parents: dict[int, list[int]]) -> Iterator[list[int]]:
    """Yield strongly connected components, parents first, using Gabow's path-based algorithm."""
    path = []
    boundaries = []
    path_index = {}
    assigned = set()
    dfs_stack = [(None, iter(parents))]
    while dfs_stack:
        step, unvisited = dfs_stack[-1]
        for parent in unvisited:
            if parent not in path_index:
                path_index[parent] = len(path)
                boundaries.append(len(path))
                path.append(parent)
                dfs_stack.append((parent, iter(parents.get(parent, ()))))
                break
            while parent not in assigned and boundaries[-1] > path_index[parent]:
                boundaries.pop()
        else:
            dfs_stack.pop()
            if dfs_stack and boundaries[-1] == path_index[step]:
                scc = path[boundaries[-1] :]
                del path[boundaries.pop() :]
                assigned.update(scc)
                yield scc
