"""A deployment's working tables, stored under a single root folder."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fundtally import schemas
from fundtally.schemas import TEXT, TIMESTAMP, schema
from fundtally.sources.file_system import Folder
from fundtally.sources.stored_table import StoredTable


class Store:
    """Tables shared across jobs. Use ``table`` to declare job-specific tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(
        self,
        name: str,
        table_schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return a handle to a table in this store. The table is created on first write."""
        return StoredTable(self.folder / name, table_schema, key, partition_by)

    def register_views(self) -> None:
        """Register each shared table's current snapshot as a temp view named after its folder."""
        core_tables = (
            self.positions,
            self.price_differences,
            self.step_names,
            self.dependency_rules,
        )
        for table in (
            *core_tables,
            self.deliveries,
            self.rejected_files,
            self.rejected_quotes,
        ):
            table.read().createOrReplaceTempView(table.folder.path.rpartition("/")[2])

    @property
    def positions(self) -> StoredTable:
        """All positions with their source file, partitioned by report date."""
        table_schema = schema(schemas.POSITIONS, source_file=TEXT)
        return self.table(
            "funds_report", table_schema, key=["id"], partition_by=["datetime"]
        )

    @property
    def price_differences(self) -> StoredTable:
        """The results of all recorded reconciliation runs."""
        table_schema = schema(
            schema(id=schemas.LONG, position_id=schemas.LONG), schemas.PRICE_DIFFERENCES
        )
        return self.table("price_difference", table_schema, key=["id"])

    @property
    def step_names(self) -> StoredTable:
        """The program that each batch step runs."""
        return self.table("prog_name", schemas.STEP_NAMES, key=["id"])

    @property
    def dependency_rules(self) -> StoredTable:
        """Dependencies between batch steps."""
        return self.table("dependency_rule", schemas.DEPENDENCY_RULES, key=["id"])

    @property
    def deliveries(self) -> StoredTable:
        """Every report file received, with its validation status and parsed records."""
        return self.table("deliveries", schemas.DELIVERIES)

    @property
    def rejected_files(self) -> StoredTable:
        """Quarantined report files with their rejection reasons."""
        table_schema = schema(file_path=TEXT, modified_at=TIMESTAMP, reason=TEXT)
        return self.table("rejected_files", table_schema)

    @property
    def rejected_quotes(self) -> StoredTable:
        """Quarantined price feed rows with their rejection reasons."""
        return self.table("rejected_quotes", schema(schemas.FEED_ROWS, reason=TEXT))
