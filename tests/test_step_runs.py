"""Test detection of attempts that started before their parent steps completed."""

from pyspark.sql.functions import spark_partition_id

from fundtally.operators import step_runs
from tests.compare import rows


def test_attempt_parent_join_distributes_hot_step_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(step_runs, "BLOCK_SIDE", 5)
    # Step 100 depends on steps 1 to 40. Step n completes at second n, when attempt 100 + n starts.
    base_df = spark.range(1, 41).selectExpr(
        "id", "1L AS unit_nbr", "timestamp_seconds(id) AS at"
    )
    rules_df = base_df.selectExpr(
        "*", "id AS rule_id", "100L AS step_seq_id", "id AS step_dep_id"
    )
    timed_df = base_df.selectExpr("*", "at AS started_at", "at AS finished_at")
    completed_df = timed_df.selectExpr(
        "*", "id AS attempt_id", "id AS step_seq_id", "'done' AS outcome"
    )
    failed_df = timed_df.selectExpr("*", "100 + id", "100L", "'failed'")

    violations_df = step_runs.order_violations(
        rules_df, completed_df.union(failed_df).union(failed_df)
    )
    expected = [(100 + n, parent) for n in range(1, 41) for parent in range(n + 1, 41)]
    assert rows(violations_df, "attempt_id", "step_dep_id") == expected
    partition_sizes = rows(violations_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes)[0] < len(expected) / 3
