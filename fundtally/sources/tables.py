"""Input tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.schemas import INPUT_TABLES, conform_to_schema
from fundtally.sources.database import Database, Source
from fundtally.sources.file_system import Folder

# By default a file stream skips files over a week older than its newest, which would drop backfills.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. ``data_dir`` may also be a JDBC URL."""
    if str(data_dir).startswith("jdbc:"):
        return conform_to_schema(
            Database(data_dir).read(spark, Source(name)), INPUT_TABLES[name]
        )
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # File streams require a folder or a glob, so match a single file with a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.options(maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE).parquet(
        path
    )
