"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
from contextlib import ExitStack
from statistics import median_high, median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, spark_partition_id

from fundtally.operators import dependencies, skew
from fundtally.operators.reconciliation import match_prices
from fundtally.session import temporary_setting
from tests import tables
from tests.compare import get_query_plan, rows


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame with a hot key, a hot null key and many small groups."""
    rng = random.Random(5)
    groups = ["hot"] * 40 + [None] * 20 + [str(number) for number in range(60)]
    values = [None, *range(9)]
    data = [
        (n, rng.choice(groups), rng.choice(values), rng.choice(values))
        for n in range(600)
    ]
    return spark.createDataFrame(data, "id long, group string, key long, value long")


@pytest.mark.parametrize("total", [F.sum, F.max])
def test_running_total_matches_window_aggregate(uneven, small_slices, total):
    window = Window.partitionBy("group").orderBy("key", "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    result_df = skew.with_running_total(
        uneven, "total", "value", ["group"], ["key", "id"], total
    )
    assert rows(result_df) == rows(
        uneven.withColumn("total", total("value").over(window))
    )


def test_row_numbering_distributes_large_group_across_partitions(spark):
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        numbered_df = skew.with_row_number(spark.range(400_000), "number", [], ["id"])
        by_partition = numbered_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        counts_df = by_partition.agg(
            count_if(col("number") == col("id") + 1).alias("right")
        )
        correct_counts = [count for (count,) in rows(counts_df, "right")]
    assert sum(correct_counts) == 400_000
    assert max(correct_counts) < 400_000 / 3


def test_duplicates_get_consecutive_row_numbers(spark, small_slices):
    values_df = spark.range(25_050).select(least("id", lit(50)).alias("value"))
    actual = rows(skew.with_row_number_allowing_duplicates(values_df, "seq", ["value"]))
    assert actual == [(number + 1, min(number, 50)) for number in range(25_050)]


def test_median_stats(uneven, small_slices):
    non_null_df = uneven.dropna(subset=["group", "value"])
    values_by_group = {}
    for group, value in rows(non_null_df, "group", "value"):
        values_by_group.setdefault(group, []).append(value)
    expected = [
        (
            group,
            median_low(values),
            median_high(values),
            values.count(median_low(values)),
        )
        for group, values in values_by_group.items()
    ]
    medians_df = skew.compute_median_stats(non_null_df, ["group"], "value")
    assert rows(medians_df, "group", "lower", "upper", "at_lower") == expected


def test_reconciliation_uses_aqe_skew_join_for_hot_instrument(spark):
    positions_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "'F' AS fund",
        "'Equities' AS financial_type",
        "if(id % 3 = 0, '0', string(id % 100)) AS symbol",
        "double(id) AS price",
        "date '2024-01-31' AS datetime",
    )
    feed = tables.feed(
        spark, [("1/31/2024", str(number), 1.0) for number in range(100)]
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with ExitStack() as stack:
        for name, value in skew_join_conf.items():
            stack.enter_context(temporary_setting(spark, name, value))
        matched_df = match_prices(positions_df, feed)
        assert matched_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_query_plan(matched_df)


def test_lookups_match_join_keys_of_different_types(spark):
    int_keys_df = spark.sql(
        "SELECT 1 AS id, 1 AS unit_nbr, 1 AS rule_id, 5 AS step_seq_id"
    )
    rules_df = int_keys_df.selectExpr("*", "0 AS step_dep_id")
    names_df = int_keys_df.selectExpr("*", "'a' AS step_prog_name")
    assert rows(
        dependencies.compute_step_levels(rules_df, names_df), "step_prog_name", "level"
    ) == [("a", 1)]
    assert skew.join_lookup(spark.range(3), int_keys_df, ["id"]).count() == 1
