"""A Parquet table with atomic, idempotent commits.

Each commit is a single Spark write, published by renaming its staging folder to
``commit=<number>-<kind>-<label>``. An interrupted job therefore never leaves a partial commit, and
a restarted job skips labels that are already committed. Published files are never modified or
deleted. A table supports one writer at a time and requires atomic folder renames.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.types import BooleanType, StructType

from fundtally import schemas
from fundtally.sources.file_system import Folder

# Tables are merge-on-read. Merge commits are compacted into a snapshot only once they reach both
# this count and this fraction of the base size, so small changes never rewrite a large table.
COMPACT_AFTER_CHANGES = 16
COMPACT_AFTER_SHARE = 0.25

_COMMIT_NAME = re.compile(r"commit=(\d{10})-(append|merge|full)-([\w.-]+)", re.ASCII)
# A commit that generates ids records the previous max id in a marker folder that readers ignore.
_EARLIER_IDS = "_ids-after-"


class _Commit(NamedTuple):
    name: str
    number: int
    kind: str
    label: str


class StoredTable:
    """A table with a declared schema. ``key`` lists the columns that ``merge`` matches on.

    Columns missing from a write are filled with null, except ``id``, which gets new unique values.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._commits():
            self.replace("created", self._no_rows())

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first."""
        return [commit.label for commit in self._commits()]

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return label in self.labels()

    def missing(self, labels: Sequence[str]) -> list[str]:
        """Return the given labels that have not been committed."""
        committed = set(self.labels())
        return [label for label in labels if label not in committed]

    def next_label(self, prefix: str) -> str:
        """Generate an unused label for a commit that has no natural identifier."""
        return f"{prefix}-{_next_commit_number(self._commits())}"

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the commit labelled ``before``."""
        commits = self._commits()
        if before is not None:
            commits = commits[: [commit.label for commit in commits].index(before)]
        commits = _commits_from_last_snapshot(commits)
        merges = [commit for commit in commits if commit.kind == "merge"]
        # Only rows older than the last merge can be superseded, so the rest skip the anti join.
        last_merge_index = commits.index(merges[-1]) if merges else 0
        df = self._scan(commits[last_merge_index:])
        if last_merge_index:
            older_df = self._scan(commits[:last_merge_index])
            changes_df = self._scan(merges)
            keys_match = [
                older_df[name].eqNullSafe(changes_df[name]) for name in self.key
            ]
            is_superseded = [*keys_match, older_df["commit"] < changes_df["commit"]]
            df = older_df.join(changes_df, is_superseded, "left_anti").unionByName(df)
        return (df.filter(~col("_deleted")) if merges else df).select(self.schema.names)

    def written(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with this label."""
        commits = [commit for commit in self._commits() if commit.label == label]
        return self._scan(commits).filter(~col("_deleted")).select(self.schema.names)

    def last_written(self) -> Folder:
        """Return the latest commit's folder, which holds the whole table after ``replace``."""
        if not (commits := self._commits()):
            raise LookupError(f"nothing has been written to {self.folder.path}")
        return self.folder / commits[-1].name

    def append(self, label: str, rows: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._commit("append", label, rows)

    def replace(self, label: str, rows: DataFrame) -> None:
        """Overwrite the table's contents with ``rows``."""
        self._commit("full", label, rows)

    def merge(
        self,
        label: str,
        rows: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``removed``, in a single commit.

        Keys must be unique across both inputs. Only the changes are written, not the whole table.
        """
        if not self.key:
            raise ValueError(f"{self.folder.path} has no key to merge by")
        self._commit("merge", label, self._no_rows() if rows is None else rows, removed)
        active_commits = _commits_from_last_snapshot(self._commits())
        merges = [commit for commit in active_commits if commit.kind == "merge"]
        base = [commit for commit in active_commits if commit.kind != "merge"]
        has_enough_merges = len(merges) >= COMPACT_AFTER_CHANGES
        if has_enough_merges and self._size(merges) >= COMPACT_AFTER_SHARE * self._size(
            base
        ):
            self.replace(self.next_label("compacted"), self.read())

    def _size(self, commits: list[_Commit]) -> int:
        return sum((self.folder / commit.name).size() for commit in commits)

    def _commits(self) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME.fullmatch, self.folder.names()))
        return [
            _Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        spark = self.folder.spark
        read_schema = schemas.schema(
            self.schema, _deleted=BooleanType(), commit=schemas.TEXT
        )
        if not commits:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in read_schema
            ]
            return spark.range(0).select(nulls).limit(0)
        reader = spark.read.schema(read_schema).option("basePath", self.folder.path)
        return reader.parquet(
            *[f"{self.folder.path}/{commit.name}" for commit in commits]
        )

    def _no_rows(self) -> DataFrame:
        return self._scan([]).select(self.schema.names)

    def _commit(
        self, kind: str, label: str, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            return
        name = f"commit={_next_commit_number(commits):010d}-{kind}-{label}"
        if not _COMMIT_NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )

        df = schemas.conform_to_schema(rows, self.schema).withColumn(
            "_deleted", lit(False)
        )
        if removed is not None:
            tombstones_df = schemas.conform_to_schema(
                removed.select(self.key), self.schema
            )
            df = df.union(tombstones_df.withColumn("_deleted", lit(True)))
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        max_id = None
        if "id" in self.schema.names and "id" not in rows.columns:
            # Generate ids after the last shuffle, so a retried task renumbers only its own rows.
            max_id = self._highest_id(commits)
            new_id = monotonically_increasing_id() + max_id + 1
            df = df.withColumn("id", coalesce("id", new_id))
        staging = self.folder.stage(df.write.partitionBy(self.partition_by).parquet)
        if max_id is not None:
            (staging / f"{_EARLIER_IDS}{max_id}").create()
        staging.move_to(self.folder / name)

    def _highest_id(self, commits: list[_Commit]) -> int:
        """Return the highest id ever used, scanning only commits from the last id marker onward."""
        recent_commits, max_ids = [], []
        for commit in reversed(commits):
            recent_commits.append(commit)
            names = (self.folder / commit.name).names()
            max_ids = [
                int(n.removeprefix(_EARLIER_IDS))
                for n in names
                if n.startswith(_EARLIER_IDS)
            ]
            if max_ids:
                break
        max_id = (
            self._scan(recent_commits).agg(F.max("id")).first()[0]
            if recent_commits
            else None
        )
        return max([max_id or 0, *max_ids])


def _next_commit_number(commits: list[_Commit]) -> int:
    return commits[-1].number + 1 if commits else 0


def _commits_from_last_snapshot(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest full snapshot and later commits, or all commits if there is no snapshot."""
    snapshot_indices = [
        index for index, commit in enumerate(commits) if commit.kind == "full"
    ]
    return commits[max(snapshot_indices, default=0) :]
