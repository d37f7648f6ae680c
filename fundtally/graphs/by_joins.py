"""Graph algorithms using iterative joins, for units of any size. See ``units`` for their outputs.

Rows are partitioned by step, never by unit. Loops use pointer jumping or resolve whole blocks of
steps at once, so a deep graph needs far fewer iterations than it has levels.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from fundtally.functions.columns import all_not_null
from fundtally.graphs import PARENT_KEYS, START_STEP, STEP_KEYS, UNIT_COL, in_task
from fundtally.operators.similarity import group_equal_sets
from fundtally.operators.skew import join_lookup, with_running_total
from fundtally.workspace import GrowingTable, LoopTable, checkpoint, save

_BLOCK_KEYS = [UNIT_COL, "block"]


def longest_chains(links: DataFrame) -> DataFrame:
    """Compute longest paths: contract steps with at most one parent, solve the rest, then expand."""
    has_dependency = _has_dependency()
    weight = col("weight")
    chains = _compress_paths(
        links.groupBy(STEP_KEYS)
        .agg(
            count_if(has_dependency).alias("waits_for"),
            F.max(when(~has_dependency, weight)).alias("from_start"),
            F.max(when(has_dependency, col("parent"))).alias("parent"),
            F.max(when(has_dependency, weight)).alias("from_parent"),
        )
        .filter(col("waits_for") <= 1)
    )
    fan_in_edges = join_lookup(links, chains, STEP_KEYS, "left_anti")
    lengths = _compute_path_lengths(save(_contract_chains(fan_in_edges, chains)))
    length_via_parent = col("length") + col("from_parent")
    can_start = col("parent").isNull() | length_via_parent.isNotNull()
    chain_lengths = join_lookup(
        chains, _key_by_parent(lengths), PARENT_KEYS, "left"
    ).select(
        *STEP_KEYS,
        when(can_start, greatest(length_via_parent, "from_start")).alias("length"),
    )
    return lengths.unionByName(chain_lengths)


def cycle_groups(links: DataFrame) -> DataFrame:
    """Prune the acyclic upstream and downstream steps, then find cyclic components in the rest."""
    for _ in ("from above", "from below"):
        start_edges = (
            _get_distinct_steps(links)
            .filter(col("step") != START_STEP)
            .withColumn("parent", lit(START_STEP))
        )
        lengths = longest_chains(
            links.union(start_edges).withColumn("weight", lit(0).cast("long"))
        )
        blocked = _key_by_parent(lengths.filter(col("length").isNull()))
        links = checkpoint(
            _reverse_edges(join_lookup(links, blocked, PARENT_KEYS, "left_semi"))
        )
        if in_task.find_oversized_units(links).isEmpty():
            return in_task.solve_units(links, in_task.cycle_groups)
    return _find_sccs_by_labels(links)


def reach_counts(links: DataFrame) -> DataFrame:
    """Condense each cyclic component to one step, then count ancestors and descendants by bitmask."""
    steps = checkpoint(
        _get_distinct_steps(links)
        .join(cycle_groups(links), STEP_KEYS, "left")
        .select(*STEP_KEYS, coalesce("cycle_id", "step").alias("group"), "cycle_size")
    )
    dag = _relabel_edges(links, steps.select(*STEP_KEYS, "group"))
    dag = checkpoint(dag.filter(col("step") != col("parent")))
    member_masks = _to_bitmasks(steps, "group", "step")
    families, masks = _compute_ancestor_bitmasks(
        _stack_directions(dag, _reverse_edges(dag)),
        _stack_directions(member_masks, member_masks),
    )
    counts = masks.groupBy(UNIT_COL, "family").agg(
        F.sum(bit_count("value")).alias("value")
    )
    counts = _unstack_directions(join_lookup(families, counts, [UNIT_COL, "family"]))
    cycle_peer_count = coalesce(col("cycle_size") - 1, lit(0))
    component_counts = counts.withColumnRenamed("step", "group")
    return join_lookup(steps, component_counts, [UNIT_COL, "group"], "left").select(
        *STEP_KEYS,
        (coalesce("above", lit(0)) + cycle_peer_count).alias("upstream"),
        (coalesce("below", lit(0)) + cycle_peer_count).alias("downstream"),
    )


def implied_links(links: DataFrame) -> DataFrame:
    """Find transitive edges by intersecting bitmasks of each step's parents and their ancestors."""
    cyclic_units = cycle_groups(links).select(UNIT_COL).distinct()
    links = checkpoint(join_lookup(links, cyclic_units, [UNIT_COL], "left_anti"))
    families, ancestor_masks = _compute_ancestor_bitmasks(
        links, _to_bitmasks(_get_distinct_steps(links), "step", "step")
    )
    parent_masks = _to_bitmasks(links, "step", "parent").withColumnRenamed(
        "value", "direct"
    )
    parent_families = (
        join_lookup(links, _key_by_parent(families), PARENT_KEYS)
        .groupBy(*STEP_KEYS, "family")
        .agg(F.min("parent").alias("via"))
    )
    overlap = col("value").bitwiseAND(col("direct"))
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda pos: getbit(overlap, pos) == 1
    )
    return (
        join_lookup(parent_families, ancestor_masks, [UNIT_COL, "family"])
        .transform(join_lookup, parent_masks, [*STEP_KEYS, "slot"])
        .filter(overlap != 0)
        .withColumn("place", explode(set_bits))
        .groupBy(*STEP_KEYS, (col("slot") * 64 + col("place")).alias("parent"))
        .agg(F.min("via").alias("via"))
    )


def _has_dependency() -> Column:
    return col("parent") != START_STEP


def _compress_paths(chains: DataFrame) -> DataFrame:
    """Point each step's single ``parent`` at its nearest ancestor outside ``chains``, or null.

    Uses pointer jumping, updating the ``from_start`` and ``from_parent`` distances to match. Each
    iteration resolves at least one step unless only cycles remain. Steps on or downstream of a
    cycle keep a parent in ``chains``, and their distances grow until the loop exits.
    """
    chain_checkpoint = LoopTable()
    pending_count = None
    chains = chain_checkpoint.save(chains)
    while True:
        next_hops = chains.select(
            UNIT_COL,
            col("step").alias("parent"),
            struct("from_start", "parent", "from_parent").alias("next"),
        )
        has_next = col("next").isNotNull()
        distance = col("from_parent")
        new_distance = distance + when(has_next, col("next.from_parent")).otherwise(0)
        chains = chain_checkpoint.save(
            join_lookup(chains, next_hops, PARENT_KEYS, "left").select(
                *STEP_KEYS,
                greatest("from_start", distance + col("next.from_start")).alias(
                    "from_start"
                ),
                when(has_next, col("next.parent"))
                .otherwise(col("parent"))
                .alias("parent"),
                new_distance.alias("from_parent"),
                col("next.parent").isNotNull().alias("unfinished"),
            )
        )
        prev_count = pending_count
        pending_count = chains.filter("unfinished").count()
        if pending_count in (0, prev_count):
            return chains


def _contract_chains(links: DataFrame, chains: DataFrame) -> DataFrame:
    """Replace each edge to a step in ``chains`` with edges to the origin of that step's chain."""

    def build_edge(parent: Column, extra_weight: Column) -> Column:
        weight = col("weight") + extra_weight
        return when(
            weight.isNotNull(), struct(parent.alias("parent"), weight.alias("weight"))
        )

    chain_origins = _key_by_parent(chains.withColumnRenamed("parent", "beginning"))
    replacements = array(
        build_edge(col("parent"), when(col("unfinished").isNull(), 0)),
        build_edge(lit(START_STEP).cast("long"), col("from_start")),
        build_edge(col("beginning"), col("from_parent")),
    )
    return (
        join_lookup(links, chain_origins, PARENT_KEYS, "left")
        .select(*STEP_KEYS, inline(array_compact(replacements)))
        .groupBy(*STEP_KEYS, "parent")
        .agg(F.max("weight").alias("weight"))
    )


def _compute_path_lengths(links: DataFrame) -> DataFrame:
    """Compute each step's ``length`` by solving blocks of steps in tasks until convergence.

    The edges are materialized once. Each iteration solves only the blocks that depend on a step
    resolved in the previous iteration, and writes only the newly resolved steps.
    """
    if in_task.find_oversized_units(links).isEmpty():
        return save(in_task.solve_units(links, in_task.longest_chains))
    links = save(_assign_blocks(links))
    resolved = GrowingTable()
    active_edges = links.withColumn("length", lit(None).cast("long"))
    while True:
        # Treat resolved parents as the start step. If a step has too many parents for one task,
        # collapse the unresolved ones into a self-loop, which blocks it until all are resolved.
        is_resolved = all_not_null("length") | ~_has_dependency()
        parent = when(is_resolved, START_STEP).when(col("heavy"), col("step"))
        block_edges = active_edges.groupBy(
            *STEP_KEYS, "block", parent.otherwise(col("parent")).alias("parent")
        ).agg(F.max(col("weight") + coalesce("length", lit(0))).alias("weight"))
        lengths = in_task.solve_units(block_edges, in_task.longest_chains, "block")
        frontier = resolved.add(lengths.filter(all_not_null("length")))
        if frontier.isEmpty():
            return save(
                links.select(STEP_KEYS)
                .distinct()
                .join(resolved.read(), STEP_KEYS, "left")
            )
        frontier_edges = join_lookup(
            links, _key_by_parent(frontier), PARENT_KEYS, "left_semi"
        )
        blocks = (
            join_lookup(frontier_edges, frontier, STEP_KEYS, "left_anti")
            .select(_BLOCK_KEYS)
            .distinct()
        )
        active_edges = (
            join_lookup(links, blocks, _BLOCK_KEYS, "left_semi")
            .transform(join_lookup, resolved.read(), STEP_KEYS, "left_anti")
            .transform(
                join_lookup, _key_by_parent(resolved.read()), PARENT_KEYS, "left"
            )
        )


def _assign_blocks(links: DataFrame) -> DataFrame:
    """Assign each step a task-sized ``block``, flagging steps with too many parents as ``heavy``.

    Blocks group steps of similar depth so that one iteration resolves many levels. Depth is
    estimated by following each step's parent with the fewest children, since high fan-out parents
    tend to skip levels. A poor estimate adds iterations but does not affect the result.
    """
    child_counts = links.groupBy(PARENT_KEYS).agg(count("*").alias("children"))
    parent_priority = when(_has_dependency(), struct(-col("children"), "parent"))
    steps = save(
        join_lookup(links, child_counts, PARENT_KEYS)
        .groupBy(STEP_KEYS)
        .agg(count("*").alias("size"), F.max(parent_priority)["parent"].alias("parent"))
    )
    is_root = col("parent").isNull()
    is_heavy = col("size") > in_task.MAX_LINKS
    hops = {
        "from_start": when(is_root, 1).cast("long"),
        "from_parent": lit(1).cast("long"),
    }
    depths = _compress_paths(steps.withColumns(hops)).select(*STEP_KEYS, "from_start")
    step_stats = save(steps.join(depths, STEP_KEYS).withColumn("heavy", is_heavy))
    size = when(is_heavy, 2).otherwise(col("size"))
    offsets = with_running_total(
        step_stats, "before", size, [UNIT_COL], ["from_start", "step"]
    )
    block = floor(coalesce("before", lit(0)) / in_task.MAX_LINKS).alias("block")
    return join_lookup(links, offsets.select(*STEP_KEYS, block, "heavy"), STEP_KEYS)


def _find_sccs_by_labels(links: DataFrame) -> DataFrame:
    """Find cyclic strongly connected components by minimum-label propagation.

    Each step is labeled with its smallest ancestor and smallest descendant, including itself. If
    the two match, that label identifies its component. An edge between steps with different labels
    cannot be on a cycle, so it is dropped before the remaining steps are relabeled.
    """
    components = []
    edge_checkpoint = LoopTable()
    is_resolved = col("above") == col("below")
    while not links.isEmpty():
        seeds = _get_distinct_steps(links).select(
            *STEP_KEYS, lit(0).alias("slot"), col("step").alias("value")
        )
        non_loop_edges = links.filter(col("step") != col("parent"))
        min_labels = _spread(
            _stack_directions(seeds, seeds),
            _stack_directions(non_loop_edges, _reverse_edges(non_loop_edges)),
            F.min,
        )
        labels = checkpoint(_unstack_directions(min_labels))
        labeled_edges = join_lookup(links, labels, STEP_KEYS)
        matched_edges = edge_checkpoint.save(
            join_lookup(
                labeled_edges, _key_by_parent(labels), [*PARENT_KEYS, "above", "below"]
            )
        )
        members = matched_edges.filter(is_resolved).select(
            *STEP_KEYS, col("above").alias("cycle_id")
        )
        components.append(checkpoint(members.distinct()))
        links = matched_edges.filter(~is_resolved).select(*STEP_KEYS, "parent")
    members = reduce(DataFrame.union, components)
    sizes = members.groupBy(UNIT_COL, "cycle_id").agg(count("*").alias("cycle_size"))
    return join_lookup(members, sizes, [UNIT_COL, "cycle_id"])


def _spread(
    values: DataFrame, links: DataFrame, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Aggregate each step's ``value`` per ``slot`` with the values of all its ancestors.

    ``agg_fn`` is ``F.min`` or ``F.bit_or``. Values propagate to a step from its parents and from
    one ancestor whose distance doubles each iteration (pointer jumping).
    """
    initial_jumps = checkpoint(
        links.groupBy(STEP_KEYS).agg(F.max("parent").alias("parent"))
    )
    value_checkpoint = LoopTable()
    jump_checkpoint = LoopTable()
    jumps = initial_jumps
    checksum = None
    # Minimums only decrease and bitmasks only gain bits, so unchanged sums imply convergence.
    checksum_exprs = F.sum(col("value").cast("decimal(38,0)")), F.sum(
        bit_count("value")
    )
    while True:
        messages = join_lookup(
            links.unionByName(jumps), _key_by_parent(values), PARENT_KEYS
        )
        grouped = values.unionByName(messages.drop("parent")).groupBy(
            *STEP_KEYS, "slot"
        )
        values = value_checkpoint.save(grouped.agg(agg_fn("value").alias("value")))
        checksum, prev_checksum = values.agg(*checksum_exprs).first(), checksum
        if checksum == prev_checksum:
            return values
        next_hops = jumps.select(
            UNIT_COL, col("step").alias("parent"), col("parent").alias("next")
        )
        jumps = join_lookup(jumps, next_hops, PARENT_KEYS).select(
            *STEP_KEYS, col("next").alias("parent")
        )
        jumps = jump_checkpoint.save(jumps)
        if jumps.isEmpty():
            jumps = initial_jumps


def _compute_ancestor_bitmasks(
    links: DataFrame, step_masks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each step's ``family`` and, per family, the union of its ancestors' ``step_masks``.

    A family is a group of steps with identical parents. They share the same ancestors, so a wide
    fan-out from one step needs only one bitmask.
    """
    parents = links.select(
        struct(*STEP_KEYS).alias("owner"), struct(*PARENT_KEYS).alias("token")
    )
    families = checkpoint(
        group_equal_sets(parents).select(
            "owner.*", col("first_owner.step").alias("family")
        )
    )
    representatives = families.filter(col("step") == col("family"))
    family_edges = checkpoint(
        join_lookup(links, representatives, STEP_KEYS, "left_semi")
    )
    seeds = join_lookup(family_edges, _key_by_parent(step_masks), PARENT_KEYS).drop(
        "parent"
    )
    ancestor_masks = _spread(
        seeds, checkpoint(_relabel_edges(family_edges, families)), bit_or
    )
    return families, ancestor_masks.withColumnRenamed("step", "family")


def _to_bitmasks(df: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Encode each key's set of step numbers as a sparse bitmask, with 64 bits per ``slot``."""
    bit = expr(f"shiftleft(1L, int(pmod({member_col}, 64)))")
    slots = df.groupBy(
        UNIT_COL, col(key_col).alias("owner"), shiftright(member_col, 6).alias("slot")
    )
    return slots.agg(bit_or(bit).alias("value")).withColumnRenamed("owner", "step")


def _relabel_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Map edge endpoints to their labels and deduplicate. ``labels`` holds (unit, step, label)."""
    links = join_lookup(links, labels.toDF(*STEP_KEYS, "of_step"), STEP_KEYS)
    links = join_lookup(links, labels.toDF(*PARENT_KEYS, "of_parent"), PARENT_KEYS)
    return (
        links.select(UNIT_COL, "of_step", "of_parent")
        .toDF(*STEP_KEYS, "parent")
        .distinct()
    )


def _stack_directions(upstream_df: DataFrame, downstream_df: DataFrame) -> DataFrame:
    """Union the upstream and downstream rows as separate units so that one loop processes both."""

    def tag_direction(df: DataFrame, is_upstream: bool) -> DataFrame:
        return df.withColumn(UNIT_COL, struct(UNIT_COL, lit(is_upstream).alias("up")))

    return tag_direction(upstream_df, True).unionByName(
        tag_direction(downstream_df, False)
    )


def _unstack_directions(df: DataFrame) -> DataFrame:
    """Undo ``_stack_directions``, pivoting each step's ``value`` into ``above`` and ``below``."""
    is_upstream = col(UNIT_COL)["up"]
    value = col("value")
    return df.groupBy(col(UNIT_COL)[UNIT_COL].alias(UNIT_COL), "step").agg(
        F.max(when(is_upstream, value)).alias("above"),
        F.max(when(~is_upstream, value)).alias("below"),
    )


def _get_distinct_steps(links: DataFrame) -> DataFrame:
    return links.select(
        UNIT_COL, explode(array("step", "parent")).alias("step")
    ).distinct()


def _reverse_edges(links: DataFrame) -> DataFrame:
    return links.select(
        UNIT_COL, col("parent").alias("step"), col("step").alias("parent")
    )


def _key_by_parent(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("step", "parent")
