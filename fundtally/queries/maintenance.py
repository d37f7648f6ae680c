"""Queries that modify a stored copy of the positions and return the updated table.

Each distinct request is idempotent within a ``store_dir``. Pass a new ``label`` to apply it again.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtally.operators.edits import get_insert_requests, validate_edits
from fundtally.operators.positions import is_equity
from fundtally.plans import maintenance
from fundtally.queries.inputs import read_positions, open_seeded_store
from fundtally.schemas import CASH, POSITIONS
from fundtally.sources.tables import read_table


def insert_positions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Apply the insert requests from the edit log, keeping ids unique."""
    table = open_seeded_store(spark, data_dir, store_dir).positions
    requests = get_insert_requests(read_table(spark, data_dir, "position_edits"))
    return maintenance.insert_rows(table, label, requests).select(POSITIONS.names)


def update_positions(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "QUVANZ",
    effective: date = date(2024, 7, 1),
    ratio: float = 2.0,
    store_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Adjust the holdings of one equity for a share split."""
    price = col("price")
    quantity = col("quantity")
    conditions = [
        is_equity(),
        col("symbol") == symbol,
        col("datetime") >= effective,
        price > 0,
    ]
    updates = {
        "price": price / ratio,
        "market_value": price * quantity,
        "quantity": quantity * ratio,
    }
    table = open_seeded_store(spark, data_dir, store_dir).positions
    return maintenance.update_rows(table, label, conditions, updates).select(
        POSITIONS.names
    )


def delete_positions(
    spark: SparkSession,
    data_dir: str,
    fund: str = "ORROWMERE",
    before: date = date(2024, 7, 1),
    store_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Delete one fund's non-cash positions dated earlier than ``before``."""
    conditions = [
        col("fund") == fund,
        col("datetime") < before,
        col("financial_type") != CASH,
    ]
    table = open_seeded_store(spark, data_dir, store_dir).positions
    return maintenance.delete_rows(table, label, conditions).select(POSITIONS.names)


def merge_position_edits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply all inserts, updates and deletes from the edit log in ``edit_id`` order."""
    store = open_seeded_store(spark, data_dir, store_dir)
    edits = read_table(spark, data_dir, "position_edits")
    return maintenance.merge_edits(store, edits).select(POSITIONS.names)


def preview_rejected_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits a merge would reject, with reasons, without writing to the store."""
    edits = read_table(spark, data_dir, "position_edits")
    validated_edits = validate_edits(edits, read_positions(spark, data_dir))
    return validated_edits.filter(col("reason").isNotNull()).drop("new_values")


def remove_repeated_positions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate positions from reports that were loaded more than once."""
    return maintenance.deduplicate_positions(
        open_seeded_store(spark, data_dir, store_dir)
    )
