"""Materialize intermediate results on shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fundtally.sources.file_system import ScratchFolder

_SCOPED_FOLDERS: ContextVar[list[ScratchFolder]] = ContextVar("saved_in_block")


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a new folder in the session's warehouse serves until the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _warehouse_folder(spark).path)
    return sc.getCheckpointDir()


def _warehouse_folder(spark: SparkSession) -> ScratchFolder:
    folder = ScratchFolder(
        spark, spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"
    )
    if folder.uri.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder.remove_at_exit()
    return folder


def new_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Return a new scratch folder on shared storage."""
    return ScratchFolder(spark, shared_dir(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that downstream plans do not recompute them."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, using Parquet for compression and column pruning."""
    return _materialize(rows, _table_folder(rows.sparkSession))


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the data that ``save`` and ``GrowingTable`` wrote in the block."""
    folders: list[ScratchFolder] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


class LoopTable:
    """Checkpoint for an iterative job that retains only the latest iteration's state.

    Uses Parquet instead of ``checkpoint`` to give the optimizer accurate size statistics. A Spark
    checkpoint inherits size estimates, which self-joins square on every iteration.
    """

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize and return ``rows``, deleting the previous iteration's data."""
        folder = new_scratch_folder(rows.sparkSession, "pass")
        materialized = _materialize(rows, folder)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return materialized


class GrowingTable:
    """Accumulated results of an iterative job. Each iteration writes only its own rows."""

    def __init__(self) -> None:
        self._paths: list[str] = []
        self._latest: DataFrame | None = None

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return a DataFrame backed by the newly written files."""
        folder = _table_folder(rows.sparkSession)
        self._latest = _materialize(rows, folder)
        self._paths.append(folder.path)
        return self._latest

    def read(self) -> DataFrame:
        """Return the rows from all iterations. Requires at least one prior call to ``add``."""
        return self._latest.sparkSession.read.schema(self._latest.schema).parquet(
            *self._paths
        )


def _table_folder(spark: SparkSession) -> ScratchFolder:
    folder = new_scratch_folder(spark, "table")
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


def _materialize(rows: DataFrame, folder: ScratchFolder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
