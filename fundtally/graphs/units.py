"""Graph algorithms that run over all units at once.

``links`` is an edge list with one row per ``unit_nbr``, ``step`` and ``parent``. These columns are
never null, and ``step`` is never ``START_STEP``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundtally.graphs import STEP_KEYS, UNIT_COL, by_joins, in_task
from fundtally.workspace import checkpoint


def compute_longest_paths(links: DataFrame) -> DataFrame:
    """Compute each step's ``length``: the maximum total edge ``weight`` of any path from the start.

    The length is null for a step in or downstream of a cycle, or downstream of a parent that has
    no incoming edge.
    """
    return _solve_by_size(
        links, in_task.longest_chains, by_joins.longest_chains, "weight"
    )


def find_cyclic_components(links: DataFrame) -> DataFrame:
    """Return the steps that are part of a cycle, with their component's first step and size."""
    return _solve_by_size(links, in_task.cycle_groups, by_joins.cycle_groups)


def count_reachable_steps(links: DataFrame) -> DataFrame:
    """Count each step's ancestors (``upstream``) and descendants (``downstream``), excluding itself."""
    return _solve_by_size(links, in_task.reach_counts, by_joins.reach_counts)


def find_transitive_edges(links: DataFrame) -> DataFrame:
    """Return the edges in acyclic units whose parent is also reachable ``via`` another parent."""
    return _solve_by_size(links, in_task.implied_links, by_joins.implied_links)


def _solve_by_size(
    links: DataFrame,
    solve_small: in_task.Solver,
    solve_large: Callable[[DataFrame], DataFrame],
    *value_cols: str,
) -> DataFrame:
    """Split units by edge count, solving small ones within a task and large ones with joins."""
    columns = [col(name).cast("long") for name in (*STEP_KEYS, "parent", *value_cols)]
    links = checkpoint(links.select(columns))
    large_units = in_task.find_oversized_units(links)
    if large_units.isEmpty():
        return in_task.solve_units(links, solve_small)
    large_units = checkpoint(large_units)
    small_results = in_task.solve_units(
        links.join(large_units, UNIT_COL, "left_anti"), solve_small
    )
    return small_results.unionByName(
        solve_large(checkpoint(links.join(large_units, UNIT_COL, "left_semi")))
    )
