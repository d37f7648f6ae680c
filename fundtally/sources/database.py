"""JDBC access to relational database tables, views and queries."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

_TIME_TYPES = ("date", "timestamp")
# Partition column types in order of preference. Keys and timestamps are less skewed than amounts.
_PARTITION_COLUMN_TYPES = [
    ("int", "bigint", *_TIME_TYPES),
    ("double", "float", "decimal"),
]


@dataclass(frozen=True)
class Source:
    """A JDBC source: a table name, a view name or a parenthesized subquery with an alias.

    ``split_by`` is the numeric, date or timestamp column used to range-partition the read. By
    default one is chosen automatically; if no column qualifies, the read uses a single partition.
    """

    relation: str
    split_by: str | None = None

    @classmethod
    def query(cls, sql: str, split_by: str | None = None) -> "Source":
        return cls(f"({sql}) source_query", split_by)


@dataclass(frozen=True)
class Database:
    """A JDBC URL with additional Spark JDBC options, such as ``user`` and ``password``.

    ``connections`` limits the number of concurrent connections per read or write.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_call: int = 10_000

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the source and lowercase its column names. Filters are pushed down."""
        reader = spark.read.format("jdbc").options(**self._options(source.relation))
        df = reader.load()
        dtypes = [(name, dtype.partition("(")[0]) for name, dtype in df.dtypes]
        candidates = (
            col
            for tier in _PARTITION_COLUMN_TYPES
            for col, dtype in dtypes
            if dtype in tier
        )
        if column := source.split_by or next(candidates, None):
            column = _resolve_column_name(df, column)
            lower, upper = self._bounds(spark, source.relation, column)
            if lower is not None:
                df = reader.load(
                    partitionColumn=column, lowerBound=lower, upperBound=upper
                )
        return df.toDF(*map(str.lower, df.columns))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. Each task runs in its own transaction."""
        df.write.format("jdbc").options(**self._options(table)).mode("append").save()

    def highest(self, spark: SparkSession, table: str, column: str) -> int:
        """Query the database for an integer column's maximum, returning 0 if it has no values."""
        df = spark.read.format("jdbc").options(**self._options(table)).load()
        return int(self._bounds(spark, table, _resolve_column_name(df, column))[1] or 0)

    def _bounds(self, spark: SparkSession, relation: str, column: str) -> Row:
        """Query the database for a column's minimum and maximum."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted = dialect.quoteIdentifier(column)
        query = Source.query(
            f"SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {relation}"
        )
        df = spark.read.format("jdbc").options(**self._options(query.relation)).load()
        bounds = [
            F.col(col) if dtype in _TIME_TYPES else floor(col)
            for col, dtype in df.dtypes
        ]
        return df.select([bound.cast("string") for bound in bounds]).first()

    def _options(self, relation: str) -> dict[str, object]:
        return {
            "url": self.url,
            "dbtable": relation,
            "numPartitions": self.connections,
            "fetchsize": self.rows_per_call,
            "batchsize": self.rows_per_call,
            **self.options,
        }


def _resolve_column_name(df: DataFrame, column: str) -> str:
    """Look up a column case-insensitively and return its name in the database's casing."""
    return df.columns[list(map(str.lower, df.columns)).index(column.lower())]
