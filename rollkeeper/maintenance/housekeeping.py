"""Compact and archive tables to keep them small and fast to read. An interrupted run leaves them unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from rollkeeper.functions.times import timestamp_literal
from rollkeeper.plans.groups import with_key_aggregates
from rollkeeper.schemas import KEY_COLUMNS, STATUS_COLUMNS
from rollkeeper.sources.folders import Folder
from rollkeeper.sources.status_tables import ARCHIVE, HISTORY
from rollkeeper.sources.store import KEPT, STAGED, Receipt, Run, Store
from rollkeeper.sources.switch import replaced_folder, staging_folder
from rollkeeper.sources.tables import Table

DISTINCT_ROWS = "distinct_rows"


def compact_history(store: Store, run_id: str) -> Receipt:
    """Remove exact duplicates from the history. The saved ``distinct_rows`` hold each row's original count in ``copies``."""

    def deduplicate(run: Run) -> None:
        row_counts = (
            run.read_to_replace(HISTORY)
            .groupBy(*STATUS_COLUMNS)
            .agg(count("*").alias("copies"))
        )
        run.replace(HISTORY, run.stage(DISTINCT_ROWS, row_counts))

    return store.apply(f"compact {run_id!r}", deduplicate)


def mark_superseded(old_rows: DataFrame) -> DataFrame:
    """Add ``is_superseded``, which is true if ``old_rows`` contains a later row for the same member."""
    transaction_date = col("transaction_date")
    return (
        with_key_aggregates(old_rows, KEY_COLUMNS, last=F.max(transaction_date))
        .withColumn("is_superseded", transaction_date < col("last"))
        .drop("last")
    )


def archive_history(store: Store, cutoff: datetime, run_id: str) -> Receipt:
    """Archive the history rows that aren't needed to determine any member's status at or after ``cutoff``."""
    is_before_cutoff = isnotnull("transaction_date") & (
        col("transaction_date") < timestamp_literal(cutoff)
    )

    def archive(run: Run) -> None:
        history = run.read_to_replace(HISTORY)
        old_rows = run.stage(
            "old_rows", mark_superseded(history.filter(is_before_cutoff))
        )
        if run.add(ARCHIVE, old_rows.filter("is_superseded")):
            retained_rows = old_rows.filter(~col("is_superseded")).drop("is_superseded")
            run.replace(HISTORY, retained_rows.union(history.filter(~is_before_cutoff)))

    return store.apply(f"archive {run_id!r}", archive)


def list_unused_folders(store: Store) -> list[str]:
    """List the folders no table references: files replaced by earlier runs and staged data from interrupted runs.

    The library only deletes files written by the current process. The listed folders are safe to delete once no
    run is in progress or waiting to be restarted.
    """
    spark = store.spark
    tables = (
        table.inspected(spark)
        for table in [*store.tables.values(), *get_side_output_tables(store).values()]
    )
    locations = [table.location for table in tables if table.is_files]
    folders = [
        get_folder(spark, location)
        for location in locations
        for get_folder in (replaced_folder, staging_folder)
    ]
    staging_root = Folder(spark, store.journal_folder / STAGED)
    return [folder / name for folder in folders for name in folder.names()] + list(
        _list_saved_folders(staging_root).values()
    )


def get_side_output_tables(store: Store) -> dict[str, Table]:
    """Return each persisted side output folder as a table with an inferred schema."""
    folders = _list_saved_folders(Folder(store.spark, store.journal_folder / KEPT))
    return {name: Table(location, schema=None) for name, location in folders.items()}


def _list_saved_folders(root: Folder) -> dict[str, str]:
    return {
        name.replace("/", "-"): root / name
        for kind in root.names()
        for name in root.names(kind)
    }
