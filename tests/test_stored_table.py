import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, md5, raise_error, when

from fundtally.schemas import LONG, TEXT, schema
from fundtally.sources import stored_table
from tests.compare import get_query_plan, rows

SCHEMA = schema(id=LONG, part=LONG, text=TEXT)


@pytest.fixture
def table(store):
    return store.table("example", SCHEMA, key=["id"], partition_by=["part"])


@pytest.fixture
def make(spark):
    return lambda *records: spark.createDataFrame(records, SCHEMA)


def test_new_table_is_empty_with_declared_schema(table):
    table.create()
    assert table.read().schema == SCHEMA
    assert rows(table.read()) == []


def test_changes_apply_in_order_and_are_idempotent_per_label(table, make):
    table.append("a", make((1, 1, "one"), (2, None, "two"), (3, 1, "three")))
    table.append("a", make((9, 9, "again")))
    table.merge(
        "b", make((1, 2, "moved"), (4, 2, "four")), removed=make((2, None, None))
    )
    table.merge("c", removed=make((4, None, None)))
    table.append("d", make((2, 3, "back")))
    assert rows(table.read()) == [(1, 2, "moved"), (2, 3, "back"), (3, 1, "three")]
    assert rows(table.read(before="c"), "id") == [(1,), (3,), (4,)]
    assert rows(table.written("b"), "id") == [(1,), (4,)]

    table.replace("e", make((7, 7, "only")))
    assert rows(table.read()) == [(7, 7, "only")]


def test_omitted_columns_are_null_and_generated_ids_are_never_reused(
    spark, table, make
):
    table.append("a", make((50, 1, "gone")))
    table.merge("b", removed=make((50, 1, None)))
    for label in "cd":
        table.append(
            label, spark.range(0, 20, 1, 4).select((col("id") % 3).alias("part"))
        )
    stored_rows = rows(table.read(), "id", "text")
    assert len({row_id for row_id, _ in stored_rows}) == 40
    assert all(row_id > 50 and text is None for row_id, text in stored_rows)


def test_ids_are_generated_without_reading_old_changes(spark, table):
    for label in "ab":
        table.append(label, spark.range(5).toDF("part"))
    for file in Path(table.folder.path).glob("*-a/*/*.parquet"):
        file.write_text("made unreadable for the test")
    table.append("c", spark.range(5).toDF("part"))
    assert rows(table.written("c"), "id")[0] > rows(table.written("b"), "id")[-1]


def test_read_after_merge_prunes_partitions_and_skips_join_for_later_appends(
    table, make
):
    table.append("first", make((1, 1, "one"), (2, 2, "two")))
    table.merge("edit", make((1, 1, "new")))
    table.append("later", make((3, 1, "three")))
    filtered_df = table.read().filter("part = 1")
    assert rows(filtered_df, "text") == [("new",), ("three",)]
    join_plan, scan_plan = get_query_plan(filtered_df).split("\n   +- ")
    assert (
        "LeftAnti" in join_plan
        and "Join" not in scan_plan
        and "Exchange" not in scan_plan
    )
    assert all(
        re.search(r"PartitionFilters: \[isnotnull\(part#", plan)
        for plan in (join_plan, scan_plan)
    )


def test_failed_write_leaves_table_unchanged(spark, table, make):
    table.append("a", make((1, 1, "old")))
    failing_expr = when(col("id") == 7, raise_error("made-up failure")).otherwise("new")
    with pytest.raises(Exception, match="made-up failure"):
        table.merge("b", spark.range(0, 8, 1, 8).withColumn("text", failing_expr))
    assert rows(table.read()) == [(1, 1, "old")]
    assert table.labels() == ["a"]


def test_merges_trigger_compaction_and_labels_are_preserved(table, make, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER_CHANGES", 3)
    for number in (0, 1, 2, 0):
        table.merge(f"m{number}", make((1, number, "hot"), (10 + number, 0, "cold")))
    assert rows(table.read(), "id", "part") == [(1, 2), (10, 0), (11, 0), (12, 0)]
    assert all("compacted" in path for path in table.read().inputFiles())


def test_small_merges_do_not_rewrite_a_large_table(spark, table, make, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER_CHANGES", 2)
    table.append(
        "large", spark.range(20_000).withColumn("text", md5(col("id").cast("string")))
    )
    for label in "ab":
        table.merge(label, make((1, 1, label)))
    assert table.labels() == ["large", "a", "b"]


def test_changes_keep_their_order_after_old_versions_are_archived(table, make, store):
    for label in "abc":
        table.replace(label, make((1, 1, label)))
    for name in table.folder.names():
        if name.endswith(("-a", "-b")):
            (table.folder / name).move_to(store.folder / f"archive/{name}")
    table.append("d", make((2, 1, "d")))
    assert rows(table.read(), "text") == [("c",), ("d",)]


def test_rejects_invalid_label_and_merge_without_key(store, table, make):
    with pytest.raises(ValueError, match="label"):
        table.append("../elsewhere", make())
    with pytest.raises(ValueError, match="no key"):
        store.table("keyless", SCHEMA).merge("a", make())
