"""Maintenance queries that read from a data directory and run on working copies of the tables they modify."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollkeeper.dataset import Dataset
from rollkeeper.maintenance import housekeeping, recovery, retention
from rollkeeper.sources.status_tables import (
    ARCHIVE,
    CURRENT,
    HISTORY,
    create_working_copy,
)

RUN_ID = "maintenance-1"
ROLLBACK_CUTOFF = datetime(2023, 7, 1)
ARCHIVE_CUTOFF = datetime(2023, 1, 1)
RETENTION_CUTOFF = datetime(2022, 1, 1)


def rebuild_current_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current table from each member's latest history row and read it back."""
    store = create_working_copy(spark)
    recovery.rebuild_current(store, RUN_ID, Dataset(spark, data_dir).history)
    return store.read(CURRENT)


def reconcile_current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members whose current and history records are inconsistent."""
    dataset = Dataset(spark, data_dir)
    return recovery.reconcile(dataset.current, dataset.history)


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill current rows whose status is missing from the history, and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    store = create_working_copy(spark, history=dataset.history)
    return recovery.repair_history(store, RUN_ID, dataset.current).written_rows(HISTORY)


def rollback_to_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = ROLLBACK_CUTOFF
) -> DataFrame:
    """Return the current table after rolling back all writes at or after ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=dataset.current)
    return recovery.get_rolled_back_rows(
        recovery.roll_back(store, cutoff, RUN_ID, dataset.history)
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history and return each distinct row with its original count."""
    store = create_working_copy(spark, history=Dataset(spark, data_dir).history)
    return housekeeping.compact_history(store, RUN_ID).saved_rows(
        housekeeping.DISTINCT_ROWS
    )


def archive_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Return every history row with its storage ``tier`` (archive or active) after archiving."""
    store = create_working_copy(spark, history=Dataset(spark, data_dir).history)
    housekeeping.archive_history(store, cutoff, RUN_ID)
    archived = store.read(ARCHIVE).withColumn("tier", lit("archive"))
    return archived.union(store.read(HISTORY).withColumn("tier", lit("active")))


def redact_expired_members(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Return the history after redacting the account and member ids of members terminated before ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=dataset.current, history=dataset.history)
    retention.redact_expired(store, cutoff, RUN_ID)
    return store.read(HISTORY)
