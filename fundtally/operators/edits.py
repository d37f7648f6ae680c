"""Validate insert, update and delete requests and compute the resulting rows.

The edit log is never replayed row by row. Edit validity and each position's final state are both
derived from max aggregations over ``edit_id``, which support partial aggregation in Spark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from fundtally.functions.columns import all_not_null
from fundtally.operators.skew import fetch_by_key, join_lookup, with_running_total
from fundtally.schemas import POSITION_VALUES
from fundtally.workspace import checkpoint

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def is_well_formed() -> Column:
    """Return true for edits with a supported ``edit_kind`` and a non-null ``position_id``."""
    return col("edit_kind").isin(INSERT, UPDATE, DELETE) & all_not_null("position_id")


def get_insert_requests(edits: DataFrame) -> DataFrame:
    """Return the edit log's deduplicated inserts as ``edit_id`` plus the new row's columns."""
    inserts = edits.filter(col("edit_kind") == INSERT).dropDuplicates(["edit_id"])
    return inserts.select("edit_id", col("position_id").alias("id"), "new_values.*")


def validate_inserts(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each insert request, or null if it is valid.

    If several requests use the same available ``id``, only the lowest ``edit_id`` is accepted.
    """
    existing_ids = existing.select("id", lit(True).alias("_taken"))
    first_requests = requests.groupBy("id").agg(F.min("edit_id").alias("_first"))
    reason = (
        when(col("id").isNull(), "missing_id")
        .when(col("_taken"), "id_taken")
        .when(col("edit_id") != col("_first"), "id_requested_before")
    )
    joined = join_lookup(
        requests, fetch_by_key(first_requests, existing_ids, ["id"]), ["id"], "left"
    )
    return joined.select(*requests.columns, reason.alias("reason"))


def validate_edits(edits: DataFrame, positions: DataFrame) -> DataFrame:
    """Deduplicate edits and add a rejection ``reason``, or null if the edit is valid.

    A row exists after any insert and is absent after any delete, even a rejected one. The latest
    preceding insert or delete therefore determines whether the row exists. If there is none, the
    ``positions`` table is used instead.
    """
    kind = col("edit_kind")
    existing_ids = positions.select(
        col("id").alias("position_id"), lit(True).alias("stored")
    )
    matched_ids = existing_ids.join(
        edits.select("position_id").distinct(), "position_id", "left_semi"
    )
    deduped_edits = join_lookup(
        edits.dropDuplicates(["edit_id"]), matched_ids, ["position_id"], "left"
    )
    state_change = when(
        kind.isin(INSERT, DELETE), struct("edit_id", (kind == INSERT).alias("present"))
    )
    edits_with_state = with_running_total(
        checkpoint(deduped_edits),
        "last_turn",
        state_change,
        ["position_id"],
        ["edit_id"],
        F.max,
    )
    row_exists = coalesce("last_turn.present", "stored", lit(False))
    reason = (
        when(col("position_id").isNull(), "missing_id")
        .when(kind.isNull() | ~is_well_formed(), "unknown_kind")
        .when((kind == INSERT) & row_exists, "id_taken")
        .when((kind != INSERT) & ~row_exists, "no_such_row")
    )
    return edits_with_state.select(*edits.columns, reason.alias("reason"))


def resolve_edited_positions(
    validated_edits: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the final state (``id``, ``present`` and values) of each position the edits target.

    ``changed`` is true if any edit was applied. Values are null for rows that do not exist.
    """
    kind = col("edit_kind")
    is_valid = col("reason").isNull()

    def get_latest_write(name: str) -> Column:
        value = col("new_values")[name]
        writes_column = is_valid & (
            (kind == INSERT) | ((kind == UPDATE) & value.isNotNull())
        )
        return F.max(
            when(writes_column, struct("edit_id", value.alias("value")))
        ).alias(name)

    net_changes = (
        validated_edits.filter(is_well_formed())
        .groupBy(col("position_id").alias("id"))
        .agg(
            max_by(kind != DELETE, when(is_valid, col("edit_id"))).alias("survives"),
            struct(*map(get_latest_write, POSITION_VALUES.names)).alias("set"),
        )
    )
    value_cols = [name for name in positions.columns if name != "id"]
    existing = positions.select("id", struct(*value_cols).alias("stored"))
    row_exists = coalesce("survives", col("stored").isNotNull())

    def resolve_value(name: str) -> Column:
        value = col("stored")[name]
        if name in POSITION_VALUES.names:
            edit = col("set")[name]
            value = when(edit.isNotNull(), edit["value"]).otherwise(value)
        return when(row_exists, value).alias(name)

    changed = all_not_null("survives").alias("changed")
    joined = fetch_by_key(net_changes, existing, ["id"])
    return joined.select(
        "id", row_exists.alias("present"), *map(resolve_value, value_cols), changed
    )
