from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from fundtally.plans import maintenance
from fundtally.queries.maintenance import (
    delete_positions,
    insert_positions,
    update_positions,
)
from fundtally.queries.maintenance_sql import (
    MERGE_POSITION_EDITS,
    PREVIEW_REJECTED_EDITS,
)
from fundtally.schemas import EQUITIES
from fundtally.sources.tables import read_table
from tests import tables
from tests.compare import rows


@pytest.fixture
def table(spark, store):
    position_rows = [(1.0, 10.0), (2.0, 20.0), (None, 30.0)]
    store.positions.append(
        "opening", tables.positions(spark, "price quantity", position_rows)
    )
    return store.positions


def test_update_reads_original_values_and_is_idempotent_per_label(table, with_stops):
    def swap_columns():
        assignments = {"price": col("quantity"), "quantity": col("price")}
        return maintenance.update_rows(table, "swap", [col("price") > 1], assignments)

    with_stops(swap_columns)
    expected = [(1, 1.0, 10.0), (2, 20.0, 2.0), (3, None, 30.0)]
    assert rows(swap_columns(), "id", "price", "quantity") == expected


def test_update_rejects_key_and_unknown_columns(table):
    for column in ("id", "colour"):
        with pytest.raises(ValueError, match=column):
            maintenance.update_rows(table, "bad", [], {column: lit(1)})


def test_delete_keeps_rows_where_predicate_is_null(table):
    assert rows(maintenance.delete_rows(table, "a", [col("price") != 1]), "id") == [
        (1,),
        (3,),
    ]


def test_empty_predicate_list_matches_all_rows(table):
    updated_df = maintenance.update_rows(table, "a", [], {"fund": lit("X")})
    assert rows(updated_df, "fund") == [("X",)] * 3
    assert rows(maintenance.delete_rows(table, "b", [])) == []


def test_insert_supports_any_table_and_enforces_unique_ids(spark, store, with_stops):
    names_table = store.step_names
    names_table.append(
        "opening",
        tables.make_input_df(spark, "prog_name", "id step_prog_name", [(1, "kept")]),
    )
    requests_df = spark.createDataFrame(
        [(1, 1, "taken"), (3, 2, "second"), (2, 2, "first"), (4, None, "nameless")],
        "edit_id long, id long, step_prog_name string",
    )
    result_df = with_stops(
        lambda: maintenance.insert_rows(names_table, "new", requests_df)
    )
    assert rows(result_df) == [(1, None, None, "kept"), (2, None, None, "first")]
    rejected = rows(
        maintenance.rejected_inserts(names_table).read(), "edit_id", "reason"
    )
    assert rejected == [(1, "id_taken"), (3, "id_requested_before"), (4, "missing_id")]


def test_rejects_label_reuse_for_different_request(table):
    maintenance.delete_rows(table, "clean-up", [col("price") == 1])
    with pytest.raises(ValueError, match="another request"):
        maintenance.delete_rows(table, "clean-up", [col("price") == 2])


def test_distinct_requests_on_same_store_apply_exactly_once(spark, tmp_path):
    report_date = date(2024, 8, 31)
    store_dir = str(tmp_path / "store")
    defaults = {"financial_type": EQUITIES, "price": 8.0, "datetime": report_date}
    position_rows = [
        {"id": n, "fund": name, "symbol": name, **defaults}
        for n, name in enumerate("ABCD")
    ]
    for new_id in (10, 11):
        insert = {"edit_id": new_id, "edit_kind": "insert", "position_id": new_id}
        data_dir = tables.write_tables(
            tmp_path, {"funds_report": position_rows, "position_edits": [insert]}
        )
        insert_positions(spark, data_dir, store_dir)
    for symbol in "ABA":
        update_positions(spark, data_dir, symbol, store_dir=store_dir)
    for fund in "CD":
        remaining_df = delete_positions(
            spark, data_dir, fund, date(2025, 1, 1), store_dir
        )
    assert rows(remaining_df, "id", "price") == [
        (0, 4.0),
        (1, 4.0),
        (10, None),
        (11, None),
    ]


def test_deduplication_records_removed_and_retained_ids(spark, store, with_stops):
    position_rows = [("A", None), (None, "A"), ("A", None), ("a", None), ("A", None)]
    store.positions.append(
        "opening", tables.positions(spark, "sedol isin", position_rows)
    )
    deduplicated_df = with_stops(
        lambda: maintenance.deduplicate_positions(store, "repair")
    )
    assert rows(deduplicated_df, "id", "copies") == [(1, 3), (2, 1), (4, 1)]
    assert rows(maintenance.removed_positions(store).read()) == [(3, 1), (5, 1)]

    store.positions.append(
        "more", tables.make_input_df(spark, "funds_report", "id sedol", [(6, "a")])
    )
    assert rows(maintenance.deduplicate_positions(store), "id", "copies") == [
        (1, 3),
        (2, 1),
        (4, 2),
    ]
