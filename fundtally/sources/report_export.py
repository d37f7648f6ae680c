"""Export reconciliation reports as spreadsheet-compatible CSV files.

Folder layout for each run::

    reports/fund_folder=<fund>/asset_class=<Equities or Bonds>/part-*.csv
    manifest/    one row per fund, asset class and instrument: name, title, row count, dates, parts

Within each fund and asset class, rows are sorted across files by instrument and date. A report may
span several files, so that no single task has to write all of it. The manifest's ``parts`` column
lists those files in order, with the report's row count in each.

The file count grows with the number of funds, so executors read and write files directly, without
listing them. Spark's built-in CSV source is the fallback for file systems PyArrow cannot access.
"""

import math
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sort_array,
    struct,
    substring_index,
    transform,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fundtally.functions import labels
from fundtally.functions.columns import all_of
from fundtally.functions.dates import (
    parse_report_day,
    report_day_order,
    format_run_stamp,
)
from fundtally.schemas import DATE, LONG, PRICE_DIFFERENCES, TEXT, schema
from fundtally.session import task_count, temporary_setting
from fundtally.sources import csv_files
from fundtally.sources.file_system import Folder

MANIFEST = schema(
    fund=TEXT,
    asset_class=TEXT,
    instrument_id=TEXT,
    report_name=TEXT,
    title=TEXT,
    row_count=LONG,
    first_date=DATE,
    last_date=DATE,
    parts=ArrayType(schema(part=LONG, file=TEXT, row_count=LONG)),
)
_LINE_LABELS = schema(asset_class=TEXT, report_name=TEXT, title=TEXT)
_REPORT = schema(fund=TEXT, security_type=TEXT, instrument_id=TEXT)
_PART = schema(
    _REPORT, file=TEXT, first_name=TEXT, rows=LONG, first_date=TEXT, last_date=TEXT
)

# Multiline CSV files are not splittable, and spreadsheet row limits are only slightly higher.
MAX_FILE_ROWS = 1_000_000
# Small files are read in groups. Each group comes from one write task, which bounds its row count.
FILES_PER_BUNDLE = 256
_ROWS_PER_BATCH = 10_000

_FOLDERS = schema(fund_folder=TEXT, asset_class=TEXT)
_FILE_NUMBERS = r"/part-(\d+)(?:-[^/]*)?[.-]c(\d+)\.csv$"
_DIALECT = {**csv_files.DIALECT, "header": True}
# With a nullValue that never occurs, an empty field reads as null and "" as the empty string.
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "nullValue": "\0null",
    "mode": "FAILFAST",
}


class ReportExport:
    """The exported reports for one run, stored under ``<output>/run=<stamp>``."""

    def __init__(self, output: Folder, run_time: datetime):
        self.output = output
        self.run_time = run_time
        self.folder = output / f"run={format_run_stamp(run_time)}"

    def exists(self) -> bool:
        """Return whether the run has been exported. Exports are published atomically."""
        return self.folder.exists()

    def write(self, differences_df: DataFrame) -> None:
        """Export price difference rows. The input DataFrame is evaluated several times.

        Any previous export of the same run is replaced and archived under ``<output>/_replaced``.
        """
        staging = self.output.stage(lambda path: self._write(differences_df, path))
        if self.exists():
            self.folder.move_to(
                self.output
                / f"_replaced/{format_run_stamp(self.run_time)}-{uuid4().hex}"
            )
        staging.move_to(self.folder)

    def rows(self) -> DataFrame:
        """Read all exported CSV files. Unlike ``read_reports``, this requires a file listing."""
        return self._read_rows(self.folder.path)

    def manifest(self) -> DataFrame:
        return self.output.spark.read.schema(MANIFEST).parquet(
            f"{self.folder.path}/manifest"
        )

    def read_reports(
        self,
        fund: str | None = None,
        asset_class: str | None = None,
        instrument: str | None = None,
    ) -> DataFrame:
        """Read the matching reports (all by default), adding report name, title and ``line_no``.

        Executors open only the manifest and the files it lists for those reports. A missing file
        or a row count that differs from the manifest raises an error naming the report.
        """
        filters = {
            "fund": fund,
            "asset_class": asset_class,
            "instrument_id": instrument,
        }
        predicates = [
            col(name) == value for name, value in filters.items() if value is not None
        ]
        running_total = F.sum("row_count").over(
            Window.partitionBy(*filters).orderBy("part")
        )
        parts = (
            self.manifest()
            .where(all_of(*predicates))
            .select(*filters, "report_name", "title", inline("parts"))
            .withColumn("last_line", running_total)
        )
        columns = [name for name in PRICE_DIFFERENCES.names if name not in filters]
        return self._read_parts(parts).select(
            *filters, "line_no", "report_name", "title", *columns
        )

    def _read_parts(self, parts: DataFrame) -> DataFrame:
        """Read report parts and add line numbers. A file shared by several parts is read once."""
        read_files = csv_files.make_file_reader(self.folder, PRICE_DIFFERENCES)
        label_columns = _LINE_LABELS.names
        read_errors = (FileNotFoundError, pa.ArrowInvalid)

        def check_files_readable(group: pa.Table) -> None:
            for file in group["file"].unique().to_pylist():
                try:
                    read_files([file])
                except read_errors as error:
                    reports = group["report_name"].filter(pc.equal(group["file"], file))
                    raise OSError(
                        f"cannot read {file} for {reports.to_pylist()}"
                    ) from error

        def read_lines(group: pa.Table) -> pa.Table:
            def build_join_keys(
                file_indices: np.ndarray, rows: pa.Table
            ) -> pa.ChunkedArray:
                instrument_indices = pc.index_in(
                    rows["instrument_id"], group["instrument_id"]
                )
                return pc.add(
                    file_indices.astype(np.int64) * len(group), instrument_indices
                )

            files = group["file"].unique()
            report_names = group["report_name"]
            try:
                lines, file_idx = read_files(files.to_pylist())
            except read_errors:
                check_files_readable(group)
                raise
            part_file_idx = pc.index_in(group["file"], files).to_numpy()
            part_idx = pc.index_in(
                build_join_keys(file_idx, lines), build_join_keys(part_file_idx, group)
            )
            order = pc.sort_indices(part_idx)[: len(part_idx) - part_idx.null_count]
            lines = lines.take(order)
            part_idx = part_idx.take(order).to_numpy()
            actual_counts = np.bincount(part_idx, minlength=len(group))
            is_mismatch = actual_counts != group["row_count"].to_numpy()
            if invalid_reports := report_names.filter(is_mismatch).unique().to_pylist():
                paths = ", ".join(
                    group["file"].filter(is_mismatch).unique().to_pylist()
                )
                raise ValueError(
                    f"{paths} and the manifest differ in the rows of {invalid_reports}"
                )
            line_offsets = group["last_line"].to_numpy() - actual_counts.cumsum()
            line_numbers = pa.array(
                np.arange(1, len(lines) + 1) + line_offsets[part_idx]
            )
            line_labels = group.select(label_columns).take(part_idx)
            return pa.table(
                [*lines.columns, *line_labels.columns, line_numbers],
                names=[*lines.column_names, *label_columns, "line_no"],
            )

        return _map_file_groups(
            parts, read_lines, schema(PRICE_DIFFERENCES, _LINE_LABELS, line_no=LONG)
        )

    def _write(self, differences_df: DataFrame, path: str) -> None:
        staging = Folder(self.output.spark, path)
        (staging / "reports").create()
        write_fn = (
            self._write_in_tasks
            if staging.opens_in_tasks()
            else self._write_through_hadoop
        )
        self._manifest(write_fn(differences_df, staging)).write.parquet(
            f"{path}/manifest"
        )

    def _write_in_tasks(self, differences_df: DataFrame, staging: Folder) -> DataFrame:
        """Lazily write the files and read them back, returning one row per file and report."""
        read_files = csv_files.make_file_reader(staging, PRICE_DIFFERENCES)
        keys = [*_REPORT.names, "file"]
        part_schema = to_arrow_schema(_PART)

        def summarize_parts(group: pa.Table) -> pa.Table:
            lines, file_idx = read_files(group["file"].to_pylist())
            files = pa.DictionaryArray.from_arrays(
                file_idx, group["file"].combine_chunks()
            )
            include_nulls = pc.ScalarAggregateOptions(skip_nulls=False)
            aggregations = {
                "security_name_first": ("security_name", "first", include_nulls),
                "count_all": ([], "count_all"),
                "datetime_first": ("datetime", "first"),
                "datetime_last": ("datetime", "last"),
            }
            grouped = lines.append_column("file", files).group_by(
                keys, use_threads=False
            )
            parts = grouped.aggregate(list(aggregations.values())).select(
                [*keys, *aggregations]
            )
            return parts.rename_columns(part_schema.names).cast(part_schema)

        subfolder = concat_ws(
            "/",
            lit("reports"),
            *[concat(lit(f"{name}="), name) for name in _FOLDERS.names],
        )
        # Add folder columns after the sort, since anything before it is computed twice and shuffled.
        sorted_df = _with_folder_columns(
            _partition_and_sort(differences_df, ["fund", "security_type"])
        )
        columns = PRICE_DIFFERENCES.names
        files_df = csv_files.write_files(
            sorted_df, columns, staging, subfolder, MAX_FILE_ROWS
        )
        dates = {name: parse_report_day(name) for name in ("first_date", "last_date")}
        return _map_file_groups(files_df, summarize_parts, _PART).withColumns(dates)

    def _write_through_hadoop(
        self, differences_df: DataFrame, staging: Folder
    ) -> DataFrame:
        """Write with Spark's CSV source and return the same summary as ``_write_in_tasks``."""
        # Spark's writer preserves row order only if the sort starts with the partition columns.
        sorted_df = _partition_and_sort(
            _with_folder_columns(differences_df), _FOLDERS.names
        )
        output_df = sorted_df.select(*PRICE_DIFFERENCES.names, *_FOLDERS.names)
        writer = output_df.write.mode("append").partitionBy(_FOLDERS.names)
        writer.options(maxRecordsPerFile=MAX_FILE_ROWS, **_DIALECT).csv(
            f"{staging.path}/reports"
        )
        day = parse_report_day("datetime")
        line_id = monotonically_increasing_id()
        relative_path = replace(substring_index("uri", "/", -4), lit("+"), lit("%2B"))
        return (
            self._read_rows(staging.path)
            .withColumns(
                {"day": day, "line": line_id, "uri": col("_metadata.file_path")}
            )
            .groupBy(*_REPORT.names, "uri")
            .agg(
                url_decode(relative_path).alias("file"),
                min_by("security_name", "line").alias("first_name"),
                count("*").alias("rows"),
                F.min("day").alias("first_date"),
                F.max("day").alias("last_date"),
            )
        )

    def _manifest(self, parts: DataFrame) -> DataFrame:
        """Build the manifest from the files as read back, so it matches what readers will see."""
        numbered_parts = transform(
            sort_array(collect_list(struct("turn", "file", "rows"))),
            lambda part, index: struct(index + 1, part["file"], part["rows"]),
        )
        name = labels.report_name(
            "security_type", "fund", "instrument_id", self.run_time
        )
        return (
            parts.withColumn("turn", array(*_file_sort_keys()))
            .groupBy(_REPORT.names)
            .agg(
                labels.asset_class("security_type").alias("asset_class"),
                name.alias("report_name"),
                labels.report_title(
                    "security_type", min_by("first_name", "turn")
                ).alias("title"),
                F.sum("rows").alias("row_count"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                numbered_parts.cast(MANIFEST["parts"].dataType).alias("parts"),
            )
            .select(MANIFEST.names)
        )

    def _read_rows(self, path: str) -> DataFrame:
        spark = self.output.spark
        read_schema = schema(PRICE_DIFFERENCES, _FOLDERS)
        # By default Spark would start a task for every fund's folder just to list it.
        parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        with temporary_setting(
            spark, parallelism_key, 2 * spark.sparkContext.defaultParallelism
        ):
            return spark.read.csv(f"{path}/reports", read_schema, **_READ_OPTIONS)


def _with_folder_columns(differences_df: DataFrame) -> DataFrame:
    folder_columns = [
        labels.sanitize_folder_name("fund"),
        labels.asset_class("security_type"),
    ]
    return differences_df.withColumns(dict(zip(_FOLDERS.names, folder_columns)))


def _partition_and_sort(differences_df: DataFrame, folder_keys: list[str]) -> DataFrame:
    """Sort by folder, instrument and date into range partitions of roughly equal size."""
    sort_keys = [*folder_keys, "instrument_id", "day", "position_id"]
    min_files = math.ceil(differences_df.count() / MAX_FILE_ROWS)
    return (
        differences_df.withColumn("day", report_day_order("datetime"))
        .repartitionByRange(
            max(task_count(differences_df.sparkSession), min_files), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
    )


def _file_sort_keys() -> list[Column]:
    """Extract the writer's partition id and the per-partition file index from ``file``."""
    return [
        regexp_extract("file", _FILE_NUMBERS, group).cast("long") for group in (1, 2)
    ]


def _map_file_groups(
    rows: DataFrame, read_fn: Callable[[pa.Table], pa.Table], output_schema: StructType
) -> DataFrame:
    """Assign rows to file groups by their ``file`` column and apply ``read_fn`` to each group."""

    def read_and_rebatch(group: pa.Table) -> pa.Table:
        table = read_fn(group)
        return pa.Table.from_batches(table.to_batches(_ROWS_PER_BATCH), table.schema)

    partition_id, file_index = _file_sort_keys()
    group_keys = {"task": partition_id, "bundle": floor(file_index / FILES_PER_BUNDLE)}
    keyed_df = rows.withColumns(group_keys).repartition(
        task_count(rows.sparkSession), *group_keys
    )
    return keyed_df.groupBy(*group_keys).applyInArrow(read_and_rebatch, output_schema)
