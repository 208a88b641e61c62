"""Entry points that run individual steps of the status job on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollkeeper.dataset import Dataset
from rollkeeper.operators import reports, rows, status, writes
from rollkeeper.plans.scratch import materialize

EVENT_ID = "ev-1"
RUN_TIME = datetime(2024, 1, 1, 0, 0, 0, 750_000)


def derive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed record with the status derived from its flag and the stored status."""
    data = Dataset(spark, data_dir)
    return status.derive_status(data.feed, data.current)


def changed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's distinct derived statuses that are not already in the current table."""
    data = Dataset(spark, data_dir)
    return status.changed_status(data.feed, data.current)


def current_rows(
    spark: SparkSession,
    data_dir: str,
    event_id: str = EVENT_ID,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the changed records in the current table's schema, before deduplication by member."""
    data = Dataset(spark, data_dir)
    return rows.current_rows(
        status.get_changed_records(data.feed, data.current),
        rows.Stamp.of(event_id, run_time),
    )


def history_rows(
    spark: SparkSession,
    data_dir: str,
    event_id: str = EVENT_ID,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the changed records in the history table's schema, preserving their own audit values."""
    data = Dataset(spark, data_dir)
    return rows.history_rows(
        status.get_changed_records(data.feed, data.current),
        rows.Stamp.of(event_id, run_time),
    )


def one_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's queued write with the highest status precedence, and the candidate count."""
    return writes.deduplicate_by_precedence(Dataset(spark, data_dir).writes)


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records by stored status, derived status and whether the member is new."""
    data = Dataset(spark, data_dir)
    return reports.transition_counts(data.feed, data.current)


def status_job_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and row counts from a dry run of each sponsor's job."""
    data = Dataset(spark, data_dir)
    return reports.dry_run_counts(data.runs, data.feed, data.current)


def change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 changes and the total change count for each delivery."""
    data = Dataset(spark, data_dir)
    return reports.change_preview(data.feed, data.current)


def preview_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 stored rows and the total row count for each sponsor with a delivery."""
    data = Dataset(spark, data_dir)
    return reports.stored_preview(data.feed, data.current)


def sorted_status_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final status listing and read it back. Rows are sorted by platform id across files in name order."""
    data = Dataset(spark, data_dir)
    return materialize(
        reports.status_listing(data.feed, data.current), "status-listing"
    )
