"""File utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from functools import cached_property
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


def partition_name(spark: SparkSession, column: str, value: str | None) -> str:
    """Return the folder name that Spark uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


class Folder:
    """A folder on shared storage. Names are relative paths, and an empty name refers to the folder itself."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._make_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._make_path(self / name)

    @cached_property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path("")).toString()

    def create(self) -> None:
        self._files.mkdirs(self._path(""))

    def create_until_exit(self, name: str) -> None:
        """Create a subfolder that is deleted on process exit. Does nothing if it already exists."""
        if not self.holds(name):
            self._files.mkdirs(self._path(name))
            self.discard_at_exit(name)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """List the direct children of the folder or a subfolder, sorted, excluding those Spark treats as hidden."""
        return self._below(name, 1)

    def files(self, name: str, depth: int) -> list[str]:
        """List the data files at or under ``name``, assuming the folder is a table with ``depth`` partition columns."""
        return self._below(name, depth + 1 - len(PurePosixPath(name).parts))

    def any_file(self) -> str | None:
        """Return the path of one data file at any depth, or None if none is found."""
        name = ""
        while children := self.names(name):
            name = children[0]
        return self / name if self._files.isFile(self._path(name)) else None

    def partition_columns(self) -> list[str]:
        """Return the partition columns of the table in this folder, outermost first."""
        name = ""
        while partitions := [
            entry for entry in self.names(name) if "=" in PurePosixPath(entry).name
        ]:
            name = partitions[0]
        return [part.partition("=")[0] for part in PurePosixPath(name).parts]

    def _below(self, name: str, depth: int) -> list[str]:
        """List the non-hidden entries ``depth`` levels under ``name``.

        Paths are fetched from the JVM as one string, since a Py4J call per entry would take longer than the listing.
        """
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{self.address}/{name}")
        statuses = self._files.globStatus(self._make_path(escaped_path + "/*" * depth))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
            if paths
            else ""
        )
        names = (
            path.removeprefix(f"{self.address}/")
            for path in listing.split("\n")
            if path
        )
        return sorted(name for name in names if not re.search("(^|/)[._]", name))

    def move(self, name: str, target: "Folder") -> None:
        """Move a file or subfolder to the same relative path in ``target``. The destination must not exist."""
        destination = target._path(name)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(name), destination):
            raise OSError(f"Could not move {self / name} to {target.location}")

    def discard(self, name: str) -> None:
        """Delete a file or subfolder created by this process."""
        self._files.delete(self._path(name), True)
        self._files.cancelDeleteOnExit(self._path(name))

    def discard_if_empty(self) -> None:
        """Call ``discard`` on the folder itself if it contains no files at any depth."""
        if (
            self.holds("")
            and not self._files.getContentSummary(self._path("")).getFileCount()
        ):
            self.discard("")

    def discard_at_exit(self, name: str) -> None:
        """Like ``discard``, but defer the deletion until process exit."""
        self._files.deleteOnExit(self._path(name))

    def read_record(self, name: str) -> dict | None:
        """Read the JSON record stored under ``name``, or return None if it doesn't exist."""
        if not self.holds(f"{name}/record.json"):
            return None
        stream = self._files.open(self._path(f"{name}/record.json"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def claim_record(self, name: str, record: dict) -> dict:
        """Write a JSON record under ``name`` if absent, and return whichever record is stored there.

        The record is written to its own staging folder, which is then renamed. A rename never overwrites a
        non-empty folder, so exactly one concurrent writer succeeds and partial writes are never visible.
        """
        if stored_record := self.read_record(name):
            return stored_record
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(f"{staging_dir}/record.json"), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self._files.rename(self._path(staging_dir), self._path(name))
        stored_record = self.read_record(name)
        if stored_record is None:
            raise OSError(f"Could not save {self / name}")
        return stored_record
