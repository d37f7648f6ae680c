"""Analyze the dependency rules between batch steps without running any steps.

A *unit* is one batch. Step IDs are scoped to their unit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    format_string,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from fundtally.functions.columns import all_not_null, explode_condition_names
from fundtally.graphs import PARENT_KEYS, START_STEP, STEP_KEYS, UNIT_COL, units
from fundtally.operators.skew import join_lookup, with_row_number

# Listing line format: rule ID, program name, step and parent.
LINE_FORMAT = "RULE ID (%s): %s (%s) -> %s"

# Long lists are pre-aggregated in buckets, each covering a range of 2**14 IDs.
_PIECE_BITS = 14


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that specify a unit, a ``step`` and a ``parent``."""
    is_valid = all_not_null(UNIT_COL, "step_dep_id") & (
        col("step_seq_id") != START_STEP
    )
    return rules.filter(is_valid).withColumnsRenamed(
        {"step_seq_id": "step", "step_dep_id": "parent"}
    )


def links(rules: DataFrame) -> DataFrame:
    """Return the distinct (step, parent) edges in each unit."""
    return filter_valid_rules(rules).select(*STEP_KEYS, "parent").distinct()


def with_table_names(rows: DataFrame) -> DataFrame:
    """Rename ``step`` and ``parent`` back to their source column names."""
    return rows.withColumnsRenamed({"step": "step_seq_id", "parent": "step_dep_id"})


def with_step_names(rows: DataFrame, step_names: DataFrame) -> DataFrame:
    """Add each step's program name, using the entry with the highest ID if there are several."""
    latest_names = step_names.groupBy(UNIT_COL, col("step_seq_id").alias("step")).agg(
        max_by("step_prog_name", "id").alias("step_prog_name")
    )
    return join_lookup(rows, latest_names, STEP_KEYS, "left")


def format_rule_listing(rules: DataFrame, step_names: DataFrame) -> DataFrame:
    """Format each unit's rules as numbered lines of text, ordered by parent."""
    numbered = with_row_number(
        filter_valid_rules(rules), "line_no", [UNIT_COL], ["parent", "id"]
    )
    line_cols = ["rule_id", "step_prog_name", "step", "parent"]
    line = when(all_not_null(*line_cols), format_string(LINE_FORMAT, *line_cols))
    lines = with_step_names(numbered, step_names).select(
        "id",
        UNIT_COL,
        "line_no",
        "rule_id",
        "step",
        "parent",
        "step_prog_name",
        line.alias("line"),
    )
    return with_table_names(lines)


def dependents(rules: DataFrame) -> DataFrame:
    """List each parent's direct dependents as ``rule:step`` entries, ordered by ``id``."""

    def concat_sorted(text: Column, order_col: str) -> Column:
        parts = sort_array(collect_list(struct(order_col, text.alias("text"))))
        return array_join(parts["text"], ",")

    entry = concat_ws(":", coalesce(col("rule_id").cast("string"), lit("")), "step")
    dependent_lists = (
        filter_valid_rules(rules)
        .groupBy(*PARENT_KEYS, shiftright("id", _PIECE_BITS).alias("piece"))
        .agg(count("*").alias("rules"), concat_sorted(entry, "id").alias("entries"))
        .groupBy(PARENT_KEYS)
        .agg(
            F.sum("rules").alias("rule_count"),
            concat_sorted(col("entries"), "piece").alias("dependents"),
        )
    )
    step_counts = links(rules).groupBy(PARENT_KEYS).agg(count("*").alias("step_count"))
    joined = dependent_lists.join(step_counts, PARENT_KEYS).select(
        *PARENT_KEYS, "rule_count", "step_count", "dependents"
    )
    return with_table_names(joined)


def find_rule_issues(rules: DataFrame, step_names: DataFrame) -> DataFrame:
    """Return one row per step and issue that would make its batch fail, hang or run it twice."""
    parent = col("parent")
    rule_stats = (
        _with_parent_known(
            filter_valid_rules(rules).groupBy(*STEP_KEYS, "parent").count(), rules
        )
        .groupBy(STEP_KEYS)
        .agg(
            F.max("count").alias("repeats"),
            bool_or((parent != START_STEP) & ~col("parent_known")).alias("dangles"),
            bool_or(parent == col("step")).alias("loops"),
        )
    )
    name_counts = (
        step_names.filter(all_not_null(UNIT_COL, "step_seq_id"))
        .groupBy(UNIT_COL, col("step_seq_id").alias("step"))
        .agg(count_distinct("step_prog_name").alias("names"))
    )
    checks = {
        "unnamed": all_not_null("repeats") & (coalesce("names", lit(0)) == 0),
        "conflicting_names": col("names") > 1,
        "no_rule": col("repeats").isNull(),
        "missing_parent": col("dangles"),
        "self_dependency": col("loops"),
        "repeated_rule": col("repeats") > 1,
    }
    issues = rule_stats.join(name_counts, STEP_KEYS, "full").select(
        *STEP_KEYS, explode_condition_names(checks).alias("issue")
    )
    return with_table_names(issues.filter(all_not_null("issue")))


def compute_step_levels(rules: DataFrame, step_names: DataFrame) -> DataFrame:
    """Compute each step's topological level: the maximum level of its parents plus one.

    Steps on the same level can run in parallel. The level is null for steps that can never start
    because of a cycle or a parent without a rule.
    """
    longest_paths = units.compute_longest_paths(
        links(rules).withColumn("weight", lit(1))
    )
    named_steps = with_step_names(longest_paths, step_names)
    return with_table_names(
        named_steps.select(*STEP_KEYS, "step_prog_name", col("length").alias("level"))
    )


def find_cycles(rules: DataFrame) -> DataFrame:
    """Find groups of steps with circular dependencies, each identified by its lowest step ID."""
    return with_table_names(
        units.find_cyclic_components(links(rules).filter(col("parent") != START_STEP))
    )


def compute_step_impact(rules: DataFrame) -> DataFrame:
    """Count each step's transitive upstream dependencies and downstream dependents."""
    # Replace edges to unknown parents with self-loops, which do not affect the counts.
    parent = when(col("parent_known"), col("parent")).otherwise(col("step"))
    edges = _with_parent_known(filter_valid_rules(rules), rules).select(
        *STEP_KEYS, parent.alias("parent")
    )
    return with_table_names(units.count_reachable_steps(edges.distinct()))


def find_redundant_rules(rules: DataFrame) -> DataFrame:
    """Find transitively implied rules, each with the lowest parent ID on an indirect path.

    Units with a cycle are excluded because removing their rules is unsafe.
    """
    transitive_edges = units.find_transitive_edges(
        links(rules).filter(col("parent") != START_STEP)
    )
    return with_table_names(transitive_edges.withColumnRenamed("via", "via_step"))


def _with_parent_known(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``parent_known``: whether the row's parent has a rule of its own."""
    known_steps = (
        filter_valid_rules(rules)
        .select(UNIT_COL, col("step").alias("parent"))
        .distinct()
    )
    joined = join_lookup(
        rows, known_steps.withColumn("parent_known", lit(True)), PARENT_KEYS, "left"
    )
    return joined.fillna({"parent_known": False})
