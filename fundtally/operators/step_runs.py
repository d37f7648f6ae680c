"""Batch progress analysis based on dependency rules and the log of step attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from fundtally.functions.columns import all_not_null
from fundtally.graphs import PARENT_KEYS, START_STEP, STEP_KEYS, UNIT_COL, units
from fundtally.operators.dependencies import links, filter_valid_rules, with_table_names
from fundtally.operators.skew import join_lookup, repeat_rows
from fundtally.session import task_count
from fundtally.workspace import checkpoint

DONE, FAILED = "done", "failed"
# Approximate maximum number of a step's attempts, and of its parents, in one join block.
BLOCK_SIDE = 1_000


def get_completion_times(step_runs: DataFrame) -> DataFrame:
    """Return each step's earliest successful completion time as ``done_at``."""
    completed = _prepare_attempts(step_runs).filter(
        _is_done() & all_not_null("finished_at")
    )
    return completed.groupBy(STEP_KEYS).agg(F.min("finished_at").alias("done_at"))


def releases(edges: DataFrame, completion_times: DataFrame) -> DataFrame:
    """Return the steps whose parents have all completed, with the latest parent completion time."""
    return (
        _with_parents_done(edges, completion_times)
        .groupBy(STEP_KEYS)
        .agg(
            count("*").alias("parents"),
            count("done_at").alias("parents_done"),
            F.max("done_at").alias("released_at"),
        )
        .filter(col("parents") == col("parents_done"))
        .drop("parents_done")
    )


def order_violations(rules: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Return each (attempt, parent) pair where the attempt started before the parent completed.

    A step may have both many attempts and many parents, so each side is first filtered to the rows
    involved in a violation: attempts that started before the last parent completed, and parents
    still incomplete at the first attempt. A block join then distributes such a step across tasks.
    """
    is_violation = col("done_at").isNull() | (col("done_at") > col("started_at"))
    attempts = _prepare_attempts(step_runs).select(
        "attempt_id", *STEP_KEYS, "started_at"
    )
    first_starts = attempts.groupBy(STEP_KEYS).agg(
        F.min("started_at").alias("started_at")
    )
    parents = _with_parents_done(links(rules), get_completion_times(step_runs))
    late_parents = checkpoint(
        join_lookup(parents, first_starts, STEP_KEYS)
        .filter(is_violation)
        .drop("started_at")
    )
    last_done_at = when(count("done_at") == count("*"), F.max("done_at")).alias(
        "done_at"
    )
    early_attempts = join_lookup(
        attempts, late_parents.groupBy(STEP_KEYS).agg(last_done_at), STEP_KEYS
    ).filter(is_violation)
    return (
        _block_join_parents(
            checkpoint(early_attempts.drop("done_at").distinct()), late_parents
        )
        .filter(is_violation)
        .select("attempt_id", "parent", *STEP_KEYS, "started_at", "done_at")
        .withColumnRenamed("done_at", "parent_done_at")
        .transform(with_table_names)
    )


def resume_plan(rules: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Return the incomplete steps and the wave in which each can run after a restart.

    Steps in wave 1 are ``ready``. A step that can never start is ``blocked`` and has a null wave.
    """
    attempts = _prepare_attempts(step_runs)
    completed = (
        attempts.filter(_is_done())
        .select(*STEP_KEYS, lit(True).alias("done"))
        .distinct()
    )
    pending_rules = join_lookup(
        filter_valid_rules(rules), completed, STEP_KEYS, "left_anti"
    )
    parent = when(col("done"), START_STEP).otherwise(col("parent")).alias("parent")
    pending_edges = (
        join_lookup(
            pending_rules,
            completed.withColumnRenamed("step", "parent"),
            PARENT_KEYS,
            "left",
        )
        .select(*STEP_KEYS, parent, lit(1).alias("weight"))
        .distinct()
    )
    failure_counts = (
        attempts.filter(col("outcome") == FAILED)
        .groupBy(STEP_KEYS)
        .agg(count_distinct("attempt_id").alias("failures"))
    )
    wave = col("length")
    state = when(wave == 1, "ready").when(wave.isNull(), "blocked").otherwise("waiting")
    return (
        units.compute_longest_paths(pending_edges)
        .join(failure_counts, STEP_KEYS, "left")
        .select(*STEP_KEYS, wave.alias("wave"), state.alias("state"), "failures")
        .fillna({"failures": 0})
        .transform(with_table_names)
    )


def critical_path(rules: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Compute each step's duration, earliest finish and slack, in seconds.

    Steps with zero slack are on the critical path. A step's duration is that of its longest
    successful attempt. Steps that can never start are excluded.
    """
    seconds = expr("(unix_micros(finished_at) - unix_micros(started_at)) div 1000000")
    runtimes = (
        _prepare_attempts(step_runs)
        .filter(_is_done())
        .groupBy(STEP_KEYS)
        .agg(F.max(seconds).alias("took"))
    )
    edges = checkpoint(
        join_lookup(links(rules), runtimes, STEP_KEYS, "left").select(
            *STEP_KEYS, "parent", greatest("took", lit(0)).alias("weight")
        )
    )
    finish_times = units.compute_longest_paths(edges).filter(all_not_null("length"))
    finish_times = checkpoint(
        finish_times.withColumnRenamed("length", "earliest_finish")
    )

    # In the reversed graph, a step's longest path is the time remaining after it finishes.
    runnable_edges = join_lookup(edges, finish_times, STEP_KEYS, "left_semi").filter(
        col("parent") != START_STEP
    )
    reversed_edges = runnable_edges.select(UNIT_COL, "parent", "step", "weight").toDF(
        *STEP_KEYS, "parent", "weight"
    )
    start_edges = finish_times.select(
        *STEP_KEYS, lit(START_STEP).alias("parent"), lit(0).alias("weight")
    )
    remaining_times = units.compute_longest_paths(
        reversed_edges.unionByName(start_edges)
    )

    durations = edges.groupBy(STEP_KEYS).agg(F.max("weight").alias("duration"))
    makespans = finish_times.groupBy(UNIT_COL).agg(
        F.max("earliest_finish").alias("total")
    )
    slack = col("total") - col("earliest_finish") - col("length")
    return (
        join_lookup(
            finish_times.join(durations, STEP_KEYS).join(remaining_times, STEP_KEYS),
            makespans,
            [UNIT_COL],
        )
        .select(*STEP_KEYS, "duration", "earliest_finish", slack.alias("slack"))
        .transform(with_table_names)
    )


def _prepare_attempts(step_runs: DataFrame) -> DataFrame:
    return step_runs.withColumnRenamed("step_seq_id", "step").filter(
        all_not_null(*STEP_KEYS)
    )


def _block_join_parents(attempts: DataFrame, parents: DataFrame) -> DataFrame:
    """Join each step's attempts (grid rows) to its parents (grid columns) in blocks."""
    num_blocks = ceil(count("*") / BLOCK_SIDE)
    grid_rows = attempts.groupBy(STEP_KEYS).agg(num_blocks.alias("row"))
    grid_sizes = grid_rows.join(
        parents.groupBy(STEP_KEYS).agg(num_blocks.alias("column")), STEP_KEYS
    )
    block_keys = [*STEP_KEYS, "row", "column"]

    def assign_blocks(
        df: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = pmod(xxhash64(key), col(hash_axis))
        bucketed = join_lookup(df, grid_sizes, STEP_KEYS).withColumn(hash_axis, bucket)
        replicated = repeat_rows(
            bucketed.withColumnRenamed(replica_axis, "copies"), "copies", replica_axis
        )
        return replicated.drop("copies").repartition(
            task_count(df.sparkSession), *block_keys
        )

    attempt_blocks = assign_blocks(attempts, "attempt_id", "row", "column")
    return attempt_blocks.join(
        assign_blocks(parents, "parent", "column", "row"), block_keys
    )


def _is_done() -> Column:
    return col("outcome") == DONE


def _with_parents_done(edges: DataFrame, completion_times: DataFrame) -> DataFrame:
    parent_edges = edges.filter(col("parent") != START_STEP)
    return join_lookup(
        parent_edges,
        completion_times.withColumnRenamed("step", "parent"),
        PARENT_KEYS,
        "left",
    )
