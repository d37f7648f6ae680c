"""Data quality checks on stored positions: invalid rows, duplicates, missing reports, audit samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from fundtally.functions.columns import all_not_null, explode_condition_names
from fundtally.functions.dates import month_start
from fundtally.functions.identifiers import SEDOL_LENGTH
from fundtally.operators.positions import (
    REPORT_KEYS,
    filter_reported_positions,
    is_security,
    get_listed_funds,
)
from fundtally.operators.skew import join_lookup, top_n_per_group
from fundtally.schemas import CASH, POSITION_VALUES, SECURITY_TYPES
from fundtally.workspace import checkpoint


def find_position_issues(positions: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return one row per position and failed check.

    ``tolerance`` is the maximum absolute difference between market value and price times quantity.
    """
    financial_type = col("financial_type")
    has_missing_number = is_security() & ~all_not_null(
        "price", "quantity", "realised_pl"
    )
    value_diff = F.abs(col("market_value") - col("price") * col("quantity"))
    checks = {
        "missing_key": ~all_not_null(*REPORT_KEYS, "symbol"),
        "unknown_type": financial_type.isNull()
        | ~financial_type.isin(*SECURITY_TYPES, CASH),
        "missing_number": col("market_value").isNull() | has_missing_number,
        "value_mismatch": value_diff > tolerance,
        "isin_mismatch": col("isin") != col("symbol"),
        "bad_sedol": length("sedol") != SEDOL_LENGTH,
    }
    return positions.select(
        "id", explode_condition_names(checks).alias("issue")
    ).filter(all_not_null("issue"))


def find_duplicate_positions(positions: DataFrame) -> DataFrame:
    """Return the ``id`` of each exact duplicate, with the id of its first occurrence as ``kept_id``.

    Hashes are counted first, so that only rows with a repeated hash are compared in full.
    """
    values = struct(*POSITION_VALUES.names)
    hashed = positions.select(
        "id", values.alias("values"), xxhash64(values).alias("hash")
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter(col("count") > 1)
    candidates = checkpoint(
        join_lookup(hashed, duplicate_hashes, ["hash"], "left_semi")
    )
    first_ids = candidates.groupBy("values").agg(F.min("id").alias("kept_id"))
    matched = join_lookup(candidates, first_ids, ["values"])
    return matched.filter(col("id") != col("kept_id")).select("id", "kept_id")


def missing_reports(positions: DataFrame, fund_list: DataFrame) -> DataFrame:
    """Find the months in ``positions`` where a listed fund has no report, and classify each gap."""
    reported_months = (
        positions.filter(all_not_null("datetime"))
        .groupBy("fund")
        .agg(collect_set(month_start("datetime")).alias("months"))
    )
    all_months = positions.agg(collect_set(month_start("datetime"))).scalar()
    missing_months = array_except(all_months, coalesce("months", array()))
    reason = (
        when(col("months").isNull(), "never_reported")
        .when(col("month_start") < array_min("months"), "before_first")
        .when(col("month_start") > array_max("months"), "after_last")
        .otherwise("gap")
    )
    return (
        get_listed_funds(fund_list)
        .join(reported_months, "fund", "left")
        .withColumn("missing", missing_months)
        .withColumn("month_start", explode("missing"))
        .select("fund", "month_start", reason.alias("reason"))
    )


def draw_audit_sample(
    positions: DataFrame, sample_size: int = 3, seed: str = "audit"
) -> DataFrame:
    """Draw a sample of security positions, stratified by fund and month.

    Weights sum to each stratum's row count. The rows with the smallest SHA-256 of ``<seed>:<id>``
    are selected, so the sample is reproducible.
    """
    stratum_keys = ["fund", "month_start"]
    securities = filter_reported_positions(positions.filter(is_security()))
    sample_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    sample = top_n_per_group(
        securities.withColumn("ticket", sample_hash),
        stratum_keys,
        ["ticket"],
        sample_size,
    )
    weight = count("*") / least(count("*"), lit(sample_size))
    weighted = sample.join(
        securities.groupBy(stratum_keys).agg(weight.alias("weight")), stratum_keys
    )
    return weighted.select(col("id").alias("position_id"), *stratum_keys, "weight")
