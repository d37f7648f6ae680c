"""Tests for report exports. The edge-case fund and security names are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from fundtally.functions.dates import format_report_day
from fundtally.operators import reconciliation
from fundtally.queries import reconciliation as queries
from fundtally.schemas import EQUITIES, PRICE_DIFFERENCES
from fundtally.sources import csv_files, report_export
from fundtally.sources.file_system import Folder
from fundtally.sources.report_export import ReportExport
from tests import tables
from tests.compare import get_query_plan, rows

RUN_TIME = datetime(2025, 6, 1, 8)
MONTHS = [4, 12, 1, 8, 2]
MANY_FUNDS = [f"F{number:03}" for number in range(300)]


def make_differences_df(spark, holdings, run_time=RUN_TIME):
    """Build price differences with one matched position per month and (fund, symbol, name)."""
    days = [date(2024, month, 28) for month in MONTHS]
    position_rows = [
        (*holding, EQUITIES, 0.1 * day.month, day)
        for day in days
        for holding in holdings
    ]
    columns = "fund symbol security_name financial_type price datetime"
    quotes = [
        (f"{month}/1/2024", symbol, 1e-7)
        for _, symbol, _ in holdings
        for month in MONTHS
    ]
    matched_df = reconciliation.match_prices(
        tables.positions(spark, columns, position_rows), tables.feed(spark, quotes)
    )
    return reconciliation.price_differences(matched_df, run_time)


def read_exported_files(export):
    """Return the (instrument, date) pairs of each exported file, keyed and sorted by path."""
    rows_by_file = {}
    for path in sorted(Path(export.folder.path).rglob("*.csv")):
        with path.open(newline="") as csv_file:
            records = list(csv.DictReader(csv_file))
        assert list(records[0]) == PRICE_DIFFERENCES.names
        days = [datetime.strptime(record["datetime"], "%Y-%b-%d") for record in records]
        name = str(path.relative_to(export.folder.path))
        rows_by_file[name] = [
            (record["instrument_id"], day) for record, day in zip(records, days)
        ]
    return rows_by_file


def count_listed_files(spark):
    """Return the cumulative number of files discovered by Spark while planning reads."""
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    return metrics.METRIC_FILES_DISCOVERED().getCount()


@pytest.fixture(scope="module")
def many_funds_dir(tmp_path_factory):
    """Write input tables for many funds, each holding one priced equity."""
    base_position = {
        "financial_type": EQUITIES,
        "symbol": "S",
        "datetime": date(2024, 1, 31),
    }
    positions = [
        {
            **base_position,
            "id": i,
            "fund": fund,
            "price": float(i),
            "realised_pl": float(i),
        }
        for i, fund in enumerate(MANY_FUNDS)
    ]
    quotes = [
        {"datetime": "1/30/2024", "symbol": "S", "price": 1.0, "received_at": RUN_TIME}
    ]
    inputs = {"funds_report": positions, "equity_prices": quotes}
    return tables.write_tables(tmp_path_factory.mktemp("many_funds"), inputs)


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


def test_export_round_trip_preserves_all_values(spark, output):
    texts = [
        "A/B",
        'say "hi"',
        " pad ",
        "a,b",
        "x\r\ny",
        "x\ry",
        "x\n",
        "\\",
        '""',
        "",
        "#1",
    ]
    texts += ["007", "\u65e5\u672c", "a=b%20", "..", "null", "fund", "\t", '"', "\\N"]
    input_df = make_differences_df(
        spark, [(text, text, text) for text in texts] + [("F", "S", None)]
    )
    export = ReportExport(output, RUN_TIME)
    export.write(input_df)
    assert rows(export.rows(), *PRICE_DIFFERENCES.names) == rows(
        input_df, *PRICE_DIFFERENCES.names
    )
    reports_df = export.read_reports()
    assert rows(reports_df, *PRICE_DIFFERENCES.names) == rows(
        input_df, *PRICE_DIFFERENCES.names
    )
    titles = dict(rows(export.manifest(), "fund", "title"))
    assert titles.pop("F") == "Name: None (Equity)"
    assert titles == {text: f"Name: {text} (Equity)" for text in texts}


@pytest.mark.parametrize("file_rows", [report_export.MAX_FILE_ROWS, 7])
def test_manifest_lists_part_files_for_each_report(
    spark, output, monkeypatch, file_rows
):
    monkeypatch.setattr(report_export, "MAX_FILE_ROWS", file_rows)
    symbols = [f"S{number:02}" for number in range(40)] + ["S20"] * 40
    export = ReportExport(output, RUN_TIME)
    export.write(
        make_differences_df(spark, [("F+ 1%/a", symbol, "name") for symbol in symbols])
    )
    files = read_exported_files(export)
    lines = [line for file in files.values() for line in file]
    assert len(lines) == 400 and lines == sorted(lines)
    assert max(map(len, files.values())) <= min(file_rows, 99)

    for symbol, parts in rows(export.manifest(), "instrument_id", "parts"):
        counts = {
            name: sum(line[0] == symbol for line in file)
            for name, file in files.items()
        }
        expected = enumerate(
            ((name, count) for name, count in counts.items() if count), start=1
        )
        assert [
            (part["part"], (part["file"], part["row_count"])) for part in parts
        ] == [*expected]


def test_rerun_overwrites_only_its_own_output(spark, output):
    first = ReportExport(output, RUN_TIME)
    second = ReportExport(output, RUN_TIME.replace(day=2))
    first.write(make_differences_df(spark, [("OLD", "S", "name")]))
    second.write(make_differences_df(spark, [("OTHER", "S", "name")], second.run_time))
    first.write(make_differences_df(spark, [("NEW", "S", "name")]))
    assert set(rows(first.rows(), "fund")) == {("NEW",)}
    assert set(rows(second.rows(), "fund")) == {("OTHER",)}


def test_lookup_prunes_files_and_identifies_corrupt_reports(spark, output, monkeypatch):
    monkeypatch.setattr(report_export, "MAX_FILE_ROWS", 3)
    export = ReportExport(output, RUN_TIME)
    holdings = [
        ("F", "S", "first lot"),
        ("F", "S", "second lot"),
        ("F", "R", ""),
        ("G", "S", ""),
    ]
    export.write(make_differences_df(spark, holdings))
    export_dir = Path(export.folder.path)
    next(export_dir.glob("reports/fund_folder=G/*/*.csv")).unlink()

    lines = rows(
        export.read_reports("F", "Equities", "S"), "line_no", "price", "security_name"
    )
    lots = [
        (0.1 * month, f"{lot} lot")
        for month in sorted(MONTHS)
        for lot in ("first", "second")
    ]
    assert lines == [(line_no, *lot) for line_no, lot in enumerate(lots, start=1)]
    assert export.read_reports(asset_class="Bonds").isEmpty()
    with pytest.raises(Exception, match=r"cannot read .*\[Equity\]G_S_"):
        rows(export.read_reports(instrument="S"))

    truncated_file = min(export_dir.glob("reports/fund_folder=F/*/*.csv"))
    truncated_file.write_text(truncated_file.read_text().splitlines(keepends=True)[0])
    with pytest.raises(Exception, match=r"differ in the rows .*\[Equity\]F_R_"):
        rows(export.read_reports("F"))


def test_reading_reports_for_many_funds_avoids_file_listing(spark, many_funds_dir):
    listed_before = count_listed_files(spark)
    lines = rows(
        queries.read_exported_reports(spark, many_funds_dir), "fund", "line_no", "price"
    )
    assert lines == [(fund, 1, i) for i, fund in enumerate(MANY_FUNDS)]
    assert count_listed_files(spark) - listed_before < len(MANY_FUNDS) / 3


def test_corrupt_file_error_names_only_the_affected_report(spark, output):
    export = ReportExport(output, RUN_TIME)
    export.write(
        make_differences_df(spark, [(fund, "S", "name") for fund in MANY_FUNDS])
    )
    for path in Path(export.folder.path).glob("reports/fund_folder=F007/*/*.csv"):
        # Simulate corruption: an unclosed quote could make the parser read into the next file.
        path.write_text(f'{path.read_text()}F007,Equities,"cut off')
    with pytest.raises(
        Exception, match=r"cannot read .* for \['\[Equity\]F007_S_[\d_]+'\]"
    ):
        rows(export.read_reports())


def test_large_report_derives_title_and_dates_from_first_and_last_rows(
    spark, output, monkeypatch
):
    monkeypatch.setattr(report_export, "task_count", lambda spark: 2)
    date_col = date_add(lit(date(2020, 1, 1)), (col("id") / 100).cast("int"))
    overrides = {
        "position_id": col("id"),
        "security_name": when(col("id") > 0, "later"),
        "datetime": format_report_day(date_col),
    }
    template_row = make_differences_df(spark, [("F", "S", "name")]).first().asDict()
    constants = {name: lit(value) for name, value in template_row.items()}
    export = ReportExport(output, RUN_TIME)
    export.write(spark.range(109_600).withColumns({**constants, **overrides}))
    manifest_rows = rows(
        export.manifest(), "title", "row_count", "first_date", "last_date"
    )
    assert manifest_rows == [
        ("Name: None (Equity)", 109_600, date(2020, 1, 1), date(2022, 12, 31))
    ]
    assert (
        export.read_reports().filter("line_no = 1 AND security_name IS NULL").count()
        == 1
    )


def test_file_writes_are_idempotent_when_tasks_rerun(spark, output):
    input_df = spark.range(0, 10, 1, 2)
    files_df = csv_files.write_files(input_df, ["id"], output, lit("all"), max_rows=3)
    assert rows(files_df) == rows(files_df.select("file"))
    contents = [path.read_text() for path in sorted(Path(output.path, "all").iterdir())]
    assert contents == ["id\n0\n1\n2\n", "id\n3\n4\n", "id\n5\n6\n7\n", "id\n8\n9\n"]


def test_empty_export_has_no_reports(spark, output):
    export = ReportExport(output, RUN_TIME)
    export.write(make_differences_df(spark, []))
    assert export.exists()
    assert (
        rows(export.manifest())
        == rows(export.rows())
        == rows(export.read_reports())
        == []
    )


def test_export_to_hadoop_only_file_system_matches_local_export(
    spark, output, tmp_path
):
    mount_dir = tmp_path / "mounted"
    mount_dir.mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./out", mount_dir.as_uri()
    )
    texts = ["A/B+", 'say "hi"', " pad ", "a,b", "x\r\ny", "", "#1", "\u65e5\u672c"]
    holdings = [(text, text, text) for text in texts] + [
        ("F", "S", None),
        ("F", "S", "later"),
    ]
    local_export = ReportExport(output, RUN_TIME)
    viewfs_export = ReportExport(Folder(spark, "viewfs://exports/out"), RUN_TIME)
    for export in local_export, viewfs_export:
        export.write(make_differences_df(spark, holdings))
    assert (
        local_export.folder.opens_in_tasks()
        and not viewfs_export.folder.opens_in_tasks()
    )
    assert rows(viewfs_export.manifest().drop("parts")) == rows(
        local_export.manifest().drop("parts")
    )
    assert rows(viewfs_export.rows()) == rows(local_export.rows())


def test_reconciliation_for_many_funds_avoids_file_listing(
    spark, many_funds_dir, output
):
    listed_before = count_listed_files(spark)
    status_df = queries.run_reconciliation(
        spark, many_funds_dir, RUN_TIME, output_dir=output.path
    )
    totals = rows(status_df.filter("scope = 'run'"), "reconciled_rows", "status")
    assert totals == [(len(MANY_FUNDS), "Complete")]
    assert count_listed_files(spark) - listed_before < len(MANY_FUNDS) / 3
    assert len(read_exported_files(ReportExport(output, RUN_TIME))) == len(MANY_FUNDS)


def test_month_end_close_for_many_funds_avoids_file_listing(
    spark, many_funds_dir, output
):
    listed_before = count_listed_files(spark)
    totals_df = queries.month_end_close(
        spark, many_funds_dir, RUN_TIME, output_dir=output.path
    )
    assert rows(totals_df, "reconciled", "top_fund") == [
        (len(MANY_FUNDS), MANY_FUNDS[-1])
    ]
    assert count_listed_files(spark) - listed_before < len(MANY_FUNDS) / 3
    assert len(read_exported_files(ReportExport(output, RUN_TIME))) == len(MANY_FUNDS)


def test_building_manifest_for_many_funds_avoids_file_listing(spark, many_funds_dir):
    listed_before = count_listed_files(spark)
    manifest_df = queries.export_reconciliation_reports(spark, many_funds_dir)
    assert rows(manifest_df, "fund", "row_count") == [(fund, 1) for fund in MANY_FUNDS]
    assert count_listed_files(spark) - listed_before < len(MANY_FUNDS) / 3


def test_month_end_close_range_partitions_before_deriving_folder_names(
    spark, many_funds_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    captured_plans = []
    original_repartition = dataframe_cls.repartitionByRange

    def repartition_spy(df, *args):
        captured_plans.append(get_query_plan(df))
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", repartition_spy)
    assert rows(queries.month_end_close(spark, many_funds_dir), "reconciled") == [
        (300,)
    ]
    [plan] = captured_plans
    assert "fund_folder" not in plan and "gettimestamp" not in plan


def test_file_chunks_continue_across_batch_boundaries():
    lines = [f"{number}\n".encode() for number in range(5, 14)]
    batch = pa.record_batch([list("aaaaabbbc"), lines], ["subfolder", "line"])
    chunks = csv_files._iter_file_chunks(
        [batch[:2], batch[2:6], batch[6:6], batch[6:]], max_rows=3
    )
    assert [
        (folder, file_index, buffer.to_pybytes())
        for folder, file_index, buffer in chunks
    ] == [
        ("a", 0, b"5\n6\n"),
        ("a", 0, b"7\n"),
        ("a", 1, b"8\n9\n"),
        ("b", 2, b"10\n"),
        ("b", 2, b"11\n12\n"),
        ("c", 3, b"13\n"),
    ]
