"""Folder operations for any file system that Spark supports."""

import re
from collections.abc import Callable
from uuid import uuid4

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path).toString()

    @property
    def escaped_uri(self) -> str:
        """The ``uri`` with spaces and other special characters percent-encoded."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and path for accessing the folder from Python workers."""
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.escaped_uri))

    def opens_in_tasks(self) -> bool:
        """Return whether PyArrow can access this existing folder. Some file systems need Hadoop."""
        try:
            filesystem, path = self.for_tasks()
            return filesystem.get_file_info(path).type == fs.FileType.Directory
        except (ArrowException, OSError):
            return False

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def stage(self, write_fn: Callable[[str], None]) -> "Folder":
        """Run ``write_fn`` on a new hidden staging folder for ``move_to`` to publish atomically."""
        staging = self / f"_staging/{uuid4().hex}"
        write_fn(staging.path)
        return staging


class ScratchFolder(Folder):
    """A temporary folder with a random name. Jobs never delete any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.create()
        self._system.deleteOnExit(self._path)
