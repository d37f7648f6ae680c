"""Executor-side reading and writing of CSV files spread across many folders.

Spark's built-in CSV source commits output folders one at a time, and collects the full file listing
on the driver before reading. This module keeps the file paths in a DataFrame instead.
"""

from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, struct, to_csv
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally.sources.file_system import Folder

# Strings are preserved verbatim. An empty field represents null, and "" the empty string.
DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_NAMES_PER_BATCH = 1_000


def write_files(
    df: DataFrame, columns: list[str], folder: Folder, subfolder: Column, max_rows: int
) -> DataFrame:
    """Return a DataFrame of relative ``file`` paths that writes the CSV files when evaluated.

    Each task writes its rows in order to ``<subfolder>/part-<task>-c<number>.csv``, starting a new
    file when the subfolder changes or after ``max_rows``. Row order must be deterministic: a file
    is renamed into place once complete, and a retried task overwrites it with identical content.
    """
    filesystem, root = folder.for_tasks()
    header = f"{','.join(columns)}\n".encode()

    def write_file(parent: str, name: str, buffers: Iterable[pa.Buffer]) -> None:
        temp_path = f"{root}/{parent}/.attempt-{TaskContext.get().taskAttemptId()}"
        filesystem.create_dir(f"{root}/{parent}")
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(header)
            for buffer in buffers:
                stream.write(buffer)
        filesystem.move(temp_path, f"{root}/{parent}/{name}")

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
        partition_id = TaskContext.get().partitionId()
        for (parent, index), chunks in groupby(
            _iter_file_chunks(batches, max_rows), itemgetter(0, 1)
        ):
            name = f"part-{partition_id:05}-c{index:07}.csv"
            write_file(parent, name, map(itemgetter(2), chunks))
            yield f"{parent}/{name}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = write_batches(batches)
        while names := list(islice(files, _NAMES_PER_BATCH)):
            yield pa.record_batch([names], ["file"])

    line = concat(to_csv(struct(*columns), DIALECT), lit("\n")).cast("binary")
    lines_df = df.select(subfolder.alias("subfolder"), line.alias("line"))
    return lines_df.mapInArrow(write_partition, "file string")


def make_file_reader(
    folder: Folder, schema: StructType
) -> Callable[[list[str]], tuple[pa.Table, np.ndarray]]:
    """Build an executor-side function that reads CSV files by their paths relative to ``folder``.

    The function returns the rows in order, along with each row's index into the file list. Parser
    startup costs more than parsing a small file, so the files are concatenated and parsed once,
    with a random sentinel after each. The first column holds the sentinel and must be a string.
    """
    filesystem, root = folder.for_tasks()
    header = ",".join(schema.names).encode()
    empty_fields = "," * (len(schema) - 1)
    options = {
        "read_options": csv.ReadOptions(use_threads=False, column_names=schema.names),
        "parse_options": csv.ParseOptions(newlines_in_values=True),
        "convert_options": csv.ConvertOptions(
            column_types=to_arrow_schema(schema),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    }

    def read_records(file: str) -> bytes:
        with filesystem.open_input_file(f"{root}/{file}") as stream:
            first_line, _, records = stream.read().partition(b"\n")
        if first_line.removeprefix(BOM_UTF8).rstrip() != header:
            raise pa.ArrowInvalid(f"{file} does not have the expected header")
        return records

    def read_files(files: list[str]) -> tuple[pa.Table, np.ndarray]:
        sentinel = uuid4().hex
        sentinel_row = f"\n{sentinel}{empty_fields}\n".encode()
        chunks = (
            chunk for file in files for chunk in (read_records(file), sentinel_row)
        )
        table = csv.read_csv(pa.BufferReader(b"".join(chunks)), **options)
        is_sentinel = pc.equal(table[0], sentinel).fill_null(False).to_numpy()
        if is_sentinel.sum() != len(files):
            raise pa.ArrowInvalid("a file ends inside a quoted cell")
        return table.filter(~is_sentinel), is_sentinel.cumsum()[~is_sentinel]

    return read_files


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Split batches of (subfolder, line) rows into (subfolder, file index, bytes) chunks.

    A batch's lines are contiguous in a single buffer, so each chunk is a zero-copy slice.
    """
    current_subfolder = None
    file_index = -1
    remaining = 0
    for batch in batches:
        runs = pc.run_end_encode(batch["subfolder"])
        lines = batch["line"].cast(pa.large_binary())
        _, offset_buffer, data = lines.buffers()
        offsets = memoryview(offset_buffer).cast("q")[lines.offset :]
        row = 0
        for subfolder, run_end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist()
        ):
            while row < run_end:
                if subfolder != current_subfolder or not remaining:
                    current_subfolder = subfolder
                    file_index = file_index + 1
                    remaining = max_rows
                chunk_rows = min(remaining, run_end - row)
                yield subfolder, file_index, data[
                    offsets[row] : offsets[row + chunk_rows]
                ]
                row = row + chunk_rows
                remaining = remaining - chunk_rows
