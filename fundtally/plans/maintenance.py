"""Jobs that modify stored tables. Each change is atomic and idempotent.

A change is identified by its ``label`` and its request, so a restarted job does not reapply it.
To apply the same change twice, use two labels. Reusing a label for a different request is an error.
"""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, to_json, xxhash64

from fundtally.functions.columns import all_of, all_not_null
from fundtally.operators import edits as edit_rules
from fundtally.operators.quality import find_duplicate_positions
from fundtally.operators.skew import join_lookup
from fundtally.schemas import LONG, POSITION_EDITS, POSITIONS, TEXT, schema
from fundtally.sources.pruning import touched_by
from fundtally.sources.store import Store
from fundtally.sources.stored_table import StoredTable
from fundtally.workspace import checkpoint


def insert_rows(
    table: StoredTable, label: str | None, requests: DataFrame
) -> DataFrame:
    """Insert rows with caller-supplied ids, and return the table.

    ``requests`` has ``edit_id``, ``id`` and any other columns of the table. Requests with a null
    or already used id go to ``rejected_inserts``. For generated ids, use ``table.append``.
    """
    checksum = requests.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)")))
    label = _build_commit_label(table, label, "insert", checksum.first()[0])
    if not table.has(label):
        validated = checkpoint(edit_rules.validate_inserts(requests, table.read()))
        rejected_inserts(table).append(label, validated.filter(all_not_null("reason")))
        table.append(label, validated.filter(col("reason").isNull()))
    return table.read()


def rejected_inserts(table: StoredTable) -> StoredTable:
    """Return the table of rejected insert requests and their rejection reasons."""
    rejected_schema = schema(table.schema, edit_id=LONG, reason=TEXT)
    return StoredTable(table.folder / "_rejected_inserts", rejected_schema)


def update_rows(
    table: StoredTable,
    label: str | None,
    conditions: Sequence[Column],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update the rows that match all conditions, and return the table.

    As in SQL, a condition that evaluates to null does not match, an empty condition list matches
    every row, and all assignments are evaluated against the row's old values.
    """
    invalid_cols = set(assignments) - (set(table.schema.names) - set(table.key))
    if invalid_cols:
        raise ValueError(
            f"cannot assign to keys or unknown columns: {sorted(invalid_cols)}"
        )
    label = _build_commit_label(
        table, label, "update", list(conditions), sorted(assignments.items())
    )
    table.merge(
        label, table.read().filter(all_of(*conditions)).withColumns(dict(assignments))
    )
    return table.read()


def delete_rows(
    table: StoredTable, label: str | None, conditions: Sequence[Column]
) -> DataFrame:
    """Delete the rows that match all conditions, as in SQL, and return the table."""
    label = _build_commit_label(table, label, "delete", list(conditions))
    table.merge(label, removed=table.read().filter(all_of(*conditions)))
    return table.read()


def merge_edits(store: Store, edits: DataFrame) -> DataFrame:
    """Apply all edits received so far to the positions in ``edit_id`` order, and return the table.

    New edits are staged in ``received_edits`` and applied from there, so neither a restart nor an
    extended log applies an edit twice. An out-of-order edit causes its position's edits to be
    replayed from the row as it was before its first edit. This overwrites any changes that other
    jobs have made to the row since then.
    """
    received = received_edits(store)
    if received.labels():
        existing_edits = received.read().filter(touched_by(edits, "edit_id"))
        edits = edits.join(existing_edits, "edit_id", "left_anti")
    if not edits.isEmpty():
        received.append(received.next_label("edits"), edits)
    for label in store.positions.missing(received.labels()):
        _apply_received_edits(store, label)
    return store.positions.read()


def received_edits(store: Store) -> StoredTable:
    """Return the staging table of edits passed to ``merge_edits``, with one commit per batch."""
    return store.table("received_edits", POSITION_EDITS)


def edit_log(store: Store) -> StoredTable:
    """Return the processed edits and their latest validation results, partitioned by ``reason``."""
    log_schema = schema(POSITION_EDITS, reason=TEXT)
    return store.table("edit_log", log_schema, key=["edit_id"], partition_by=["reason"])


def rejected_edits(store: Store) -> DataFrame:
    """Return the rejected edits and their rejection reasons."""
    return edit_log(store).read().filter(all_not_null("reason"))


def deduplicate_positions(store: Store, label: str | None = None) -> DataFrame:
    """Keep the first position in each duplicate group, and return the table with the group sizes.

    Each removed id is recorded in ``removed_positions`` with the id that was kept. Without a
    ``label``, every call rescans for duplicates.
    """
    positions = store.positions
    removal_log = removed_positions(store)
    pending_labels = positions.missing(removal_log.labels())
    for commit_label in pending_labels or [label or removal_log.next_label("repeats")]:
        removal_log.append(commit_label, find_duplicate_positions(positions.read()))
        positions.merge(commit_label, removed=removal_log.written(commit_label))
    removed = removal_log.read()
    group_sizes = removed.groupBy(col("kept_id").alias("id")).agg(
        (count("*") + 1).alias("copies")
    )
    return (
        positions.read()
        .select(POSITIONS.names)
        .join(group_sizes, "id", "left")
        .fillna({"copies": 1})
    )


def removed_positions(store: Store) -> StoredTable:
    """Return the table mapping each id removed by ``deduplicate_positions`` to the retained id."""
    return store.table("removed_positions", schema(id=LONG, kept_id=LONG))


def _build_commit_label(table: StoredTable, label: str | None, *request: object) -> str:
    """Build a commit label from the optional ``label`` and a digest of the request."""
    digest = hashlib.sha256(repr(request).encode()).hexdigest()[:16]
    if label is None:
        return digest
    commit_label = f"{label}.{digest}"
    if any(
        existing.rpartition(".")[0] == label and existing != commit_label
        for existing in table.labels()
    ):
        raise ValueError(f"the label {label!r} has been used for another request")
    return commit_label


def _apply_received_edits(store: Store, label: str) -> None:
    positions = store.positions
    received = received_edits(store)
    log = edit_log(store)
    originals = store.table("unedited_positions", positions.schema)
    edits = received.written(label)
    first_edit_ids = _group_edits_by_position(edits).agg(
        F.min("edit_id").alias("first_new")
    )
    prior_edits = received.read(before=label).filter(touched_by(edits, "position_id"))
    last_edit_ids = _group_edits_by_position(prior_edits).agg(
        F.max("edit_id").alias("last_posted")
    )
    affected = checkpoint(first_edit_ids.join(last_edit_ids, "id", "left"))
    stored_rows = positions.read().filter(touched_by(affected, "id"))
    base_rows = checkpoint(stored_rows.join(affected, "id", "left_semi"))
    originals.append(
        label, base_rows.join(affected.filter(isnull("last_posted")), "id", "left_semi")
    )

    out_of_order = affected.filter(col("first_new") < col("last_posted"))
    if not out_of_order.isEmpty():
        replay_ids = out_of_order.select(col("id").alias("position_id"))
        edits = edits.unionByName(
            join_lookup(prior_edits, replay_ids, ["position_id"], "left_semi")
        )
        original_rows = (
            originals.read()
            .filter(touched_by(out_of_order, "id"))
            .join(out_of_order, "id", "left_semi")
        )
        base_rows = base_rows.join(out_of_order, "id", "left_anti").unionByName(
            original_rows
        )
    if not log.has(label):
        log.merge(label, edit_rules.validate_edits(edits, base_rows))
    resolved = checkpoint(
        edit_rules.resolve_edited_positions(log.written(label), base_rows)
    )
    positions.merge(label, resolved.filter("present"), resolved.filter(~col("present")))


def _group_edits_by_position(edits: DataFrame) -> GroupedData:
    return edits.filter(edit_rules.is_well_formed()).groupBy(
        col("position_id").alias("id")
    )
