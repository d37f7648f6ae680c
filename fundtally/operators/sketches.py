"""Approximate aggregations using mergeable sketches, where exact results need a large shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    lit,
    percentile_approx,
    spark_partition_id,
    substr,
    substring_index,
    xxhash64,
)

from fundtally.operators.breaks import is_break
from fundtally.operators.positions import (
    SECURITY_KEYS,
    filter_reported_positions,
    is_known_security,
)

# 2**15 registers: 16 KB per sketch and a standard error of 0.6 percent.
_REGISTER_BITS = 15
# Partial sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_break_quantiles(
    matched: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 of relative break sizes per month and asset class."""
    relative_diff = F.abs("price_diff") / col("ref_price")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        relative_diff, list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        matched.filter(is_break() & (col("ref_price") > 0))
        .groupBy("month_start", "security_type")
        .agg(
            count("*").alias("breaks"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )


def monthly_summaries(positions: DataFrame) -> DataFrame:
    """Compute monthly row counts and HyperLogLog sketches of instruments and fund holdings."""
    return (
        filter_reported_positions(positions.filter(is_known_security()))
        .groupBy("month_start")
        .agg(
            count("*").alias("positions"),
            hll_sketch_agg(xxhash64(*SECURITY_KEYS), _REGISTER_BITS).alias(
                "instruments"
            ),
            hll_sketch_agg(xxhash64("fund", *SECURITY_KEYS), _REGISTER_BITS).alias(
                "holdings"
            ),
        )
    )


def estimate_distinct_holdings(summaries: DataFrame) -> DataFrame:
    """Estimate distinct instruments and holdings per month, per year and overall from summaries."""
    month = date_format("month_start", "yyyy-MM")
    year = date_format("month_start", "yyyy")
    return (
        summaries.withColumn("period", explode(array(month, year, lit("ALL"))))
        .groupBy("period")
        .agg(
            F.sum("positions").alias("positions"),
            hll_sketch_estimate(hll_union_agg("instruments")).alias("instruments"),
            hll_sketch_estimate(hll_union_agg("holdings")).alias("holdings"),
        )
    )


def find_most_held_securities(
    positions: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find the securities that appear in at least a ``min_support`` fraction of all rows.

    Runs in one pass with fixed memory. There are no false negatives, no security below half of
    ``min_support`` is returned, and the count error is less than ``min_support / 4`` of all rows.
    """
    # A frequent-items sketch that tracks n items has a count error below 3.5 / n of the rows.
    max_items_tracked = math.ceil(16 / min_support)
    k = math.ceil(2 / min_support)
    sketch = (
        filter_reported_positions(positions.filter(is_known_security()))
        .select(
            concat_ws(":", *SECURITY_KEYS).alias("item"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(lit(True))
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {k})")
    counts = sketch.select("total_rows", inline(top_k))
    return counts.filter(col("count") >= 0.75 * min_support * col("total_rows")).select(
        substring_index("item", ":", 1).alias("financial_type"),
        substr("item", instr("item", ":") + 1).alias("symbol"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )
