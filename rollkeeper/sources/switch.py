"""Staged writes to file-based tables: Spark writes to a sibling directory, then the files are renamed into place.

An interruption during the long-running write therefore leaves the table unchanged. Replaced files move to the
sibling directory ``_<table>.replaced``, from which the library deletes only files written by the current process.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from rollkeeper.sources.folders import Folder, partition_name
from rollkeeper.sources.tables import Table, TableError

WHOLE_TABLE = ("",)

_SUCCESS_MARKER = "_SUCCESS"
_files_written_here: set[str] = set()


@dataclass(frozen=True)
class StagedWrite:
    """A pending write of ``rows`` rows, stored as ``new_files`` in the staging subdirectory ``batch``.

    ``entries`` are the files or directories to move into the table, and ``old_files`` are the files it had at
    those paths.
    """

    location: str
    depth: int
    batch: str
    rows: int
    entries: Sequence[str]
    new_files: Sequence[str]
    old_files: Sequence[str]

    def written_rows(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the new rows from staging or, once published, from the table. A later rewrite moves their files."""
        staging_dir = self._staged(spark)
        is_pending = bool(self.new_files) and staging_dir.holds(self.new_files[0])
        return (
            replace(table, location=staging_dir.location) if is_pending else table
        ).read_entries(spark, self.new_files)

    def require_unchanged(self, spark: SparkSession) -> None:
        """Raise TableError if publishing would overwrite a concurrent writer's changes."""
        if _files(Folder(spark, self.location), self.entries, self.depth) != list(
            self.old_files
        ):
            raise TableError(
                f"{self.location} changed during the run, so nothing was published"
            )

    def complete(self, spark: SparkSession) -> None:
        """Complete any pending renames."""
        table_dir = Folder(spark, self.location)
        staging_dir = self._staged(spark)
        backup_dir = Folder(spark, replaced_folder(spark, self.location) / self.batch)
        for entry in filter(staging_dir.holds, self.entries):
            if table_dir.holds(entry):
                table_dir.move(entry, backup_dir)
            staging_dir.move(entry, table_dir)

    def tidy(self, spark: SparkSession) -> None:
        """Clean up this process's leftover files after it has staged and published the write."""
        self._staged(spark).discard("")
        backup_dir = Folder(spark, replaced_folder(spark, self.location) / self.batch)
        backup_files = (
            _files(backup_dir, self.entries, self.depth) if self.old_files else []
        )
        owned_files = [
            file
            for file in backup_files
            if f"{self.location}/{file}" in _files_written_here
        ]
        for file in (
            [*owned_files, _SUCCESS_MARKER]
            if owned_files == backup_files
            else owned_files
        ):
            if f"{self.location}/{file}" in _files_written_here:
                backup_dir.discard(file)
        _files_written_here.difference_update(
            f"{self.location}/{file}" for file in owned_files
        )
        backup_dir.discard_if_empty()

    def _staged(self, spark: SparkSession) -> Folder:
        return Folder(spark, staging_folder(spark, self.location) / self.batch)


def staging_folder(spark: SparkSession, location: str) -> Folder:
    """Return the staging directory for a table's new files."""
    return _sibling_folder(spark, location, "staged")


def replaced_folder(spark: SparkSession, location: str) -> Folder:
    """Return the backup directory for a table's replaced files."""
    return _sibling_folder(spark, location, "replaced")


def _sibling_folder(spark: SparkSession, location: str, suffix: str) -> Folder:
    parent, _, name = location.rpartition("/")
    return Folder(spark, f"{parent}/_{name}.{suffix}")


def list_table_files(
    spark: SparkSession, table: Table, entries: Sequence[str] = WHOLE_TABLE
) -> list[str]:
    """List the data files of a table, or of the given partitions."""
    return _files(Folder(spark, table.location), entries, len(table.partitions))


def _files(folder: Folder, entries: Sequence[str], depth: int) -> list[str]:
    return sorted(file for entry in entries for file in folder.files(entry, depth))


def register_written_files(spark: SparkSession, table: Table) -> None:
    """Register all of a table's files as written by the current process."""
    _files_written_here.update(
        f"{table.location}/{file}"
        for file in [*list_table_files(spark, table), _SUCCESS_MARKER]
    )


def stage_append(table: Table, rows: DataFrame) -> StagedWrite:
    """Stage ``rows`` to be appended to the table. Empty input adds no files."""
    return _stage(table, rows, None, [])


def stage_replacement(
    table: Table, rows: DataFrame, old_files: Sequence[str]
) -> StagedWrite:
    """Stage ``rows`` to overwrite a table that currently consists of ``old_files``."""
    return _stage(table, rows, WHOLE_TABLE, old_files)


def stage_upsert(
    table: Table, rows: DataFrame, partition_values: Sequence[str]
) -> StagedWrite:
    """Stage an upsert of materialized ``rows``, one per key, into the affected partitions or the whole table."""
    spark, entries = rows.sparkSession, WHOLE_TABLE
    if table.division:
        entries = sorted(
            {
                partition_name(spark, table.division.name, value)
                for value in partition_values
            }
        )
    old_files = list_table_files(spark, table, entries)
    existing_df = table.read_entries(
        spark, filter(Folder(spark, table.location).holds, entries)
    )

    # Empty strings are read back as null from partition columns and from CSV with Spark's default options.
    lossy_columns = (
        table.key if table.name and table.format.lower() == "csv" else table.partitions
    )
    rows = rows.withColumns(
        {
            name: nullif(name, lit(""))
            for name in lossy_columns
            if (name, "string") in rows.dtypes
        }
    )
    join_condition = [existing_df[name].eqNullSafe(rows[name]) for name in table.key]
    return _stage(
        table,
        existing_df.join(rows, join_condition, "left_anti").union(rows),
        entries,
        old_files,
    )


def _stage(
    table: Table,
    rows: DataFrame,
    entries: Sequence[str] | None,
    old_files: Sequence[str],
) -> StagedWrite:
    spark = rows.sparkSession
    batch_id = uuid.uuid4().hex
    staging_table = replace(
        table, location=staging_folder(spark, table.location) / batch_id
    )
    count = staging_table.create(rows)
    new_files = list_table_files(spark, staging_table) if count or entries else []
    files_to_publish = (
        [*new_files, _SUCCESS_MARKER] if entries == WHOLE_TABLE else new_files
    )
    _files_written_here.update(f"{table.location}/{file}" for file in files_to_publish)
    return StagedWrite(
        table.location,
        len(table.partitions),
        batch_id,
        count,
        entries or new_files,
        new_files,
        old_files,
    )
