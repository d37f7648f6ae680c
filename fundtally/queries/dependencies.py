"""Queries on batch steps, their dependency rules and their run log."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import dependencies, step_runs
from fundtally.sources.tables import read_table


def dependency_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unit's rules with their program names, numbered in order of prerequisite ID."""
    return dependencies.format_rule_listing(
        _read_rules(spark, data_dir), _read_step_names(spark, data_dir)
    )


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's topological level.

    Steps at the same level can run in parallel once all earlier levels have completed.
    """
    return dependencies.compute_step_levels(
        _read_rules(spark, data_dir), _read_step_names(spark, data_dir)
    )


def step_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unit's prerequisites with the rules and steps that directly depend on them."""
    return dependencies.dependents(_read_rules(spark, data_dir))


def validate_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues in step names and rules that would make a batch fail, hang or repeat a step."""
    return dependencies.find_rule_issues(
        _read_rules(spark, data_dir), _read_step_names(spark, data_dir)
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of steps that can never start because of circular dependencies."""
    return dependencies.find_cycles(_read_rules(spark, data_dir))


def step_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each step's upstream dependencies and the downstream steps its failure would block."""
    return dependencies.compute_step_impact(_read_rules(spark, data_dir))


def redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that are transitively implied by other rules and can be safely removed."""
    return dependencies.find_redundant_rules(_read_rules(spark, data_dir))


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining steps of an interrupted batch with their execution waves."""
    return step_runs.resume_plan(
        _read_rules(spark, data_dir), _read_step_runs(spark, data_dir)
    )


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's slack from measured durations.

    Steps with zero slack form the critical path, which determines the batch duration.
    """
    return step_runs.critical_path(
        _read_rules(spark, data_dir), _read_step_runs(spark, data_dir)
    )


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find step attempts that started before a prerequisite had completed."""
    return step_runs.order_violations(
        _read_rules(spark, data_dir), _read_step_runs(spark, data_dir)
    )


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dependency_rule")


def _read_step_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prog_name")


def _read_step_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "step_runs")
