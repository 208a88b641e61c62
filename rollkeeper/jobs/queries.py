"""Entry points that run the jobs on working copies of a data directory's tables. The directory is never modified."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollkeeper.audits.deliveries import TERMINATION_LIMIT
from rollkeeper.dataset import Dataset
from rollkeeper.jobs import backlog, drills, extract, intake, nightly, queue, status_job
from rollkeeper.maintenance.recovery import UNDO_ROWS, undo_run
from rollkeeper.plans.scratch import new_scratch_path
from rollkeeper.sources.status_tables import CURRENT, HISTORY, create_working_copy
from rollkeeper.sources.store import Receipt, Store
from rollkeeper.validation import require_arguments

SPONSOR_ID = "001"
EVENT_ID = "ev-1"
RUN_TIME = datetime(2024, 1, 1)
NIGHT_ID = "2024-01-01"


def _create_working_store(data: Dataset, by_sponsor: bool = False) -> Store:
    return create_working_copy(
        data.spark, by_sponsor=by_sponsor, current=data.current, history=data.history
    )


def _store_after_sponsor_job(
    data: Dataset, sponsor_id: str, event_id: str, run_time: datetime
) -> Store:
    require_arguments(sponsor_id=sponsor_id, event_id=event_id)
    delivery = data.feed.filter(col("delivered_by") == sponsor_id)
    store = _create_working_store(data, by_sponsor=True)
    status_job.run_sponsor_job(store, delivery, sponsor_id, event_id, run_time)
    return store


def sponsor_status_job(
    spark: SparkSession,
    data_dir: str,
    sponsor_id: str = SPONSOR_ID,
    event_id: str = EVENT_ID,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the full current table after applying one sponsor's delivery."""
    return _store_after_sponsor_job(
        Dataset(spark, data_dir), sponsor_id, event_id, run_time
    ).read(CURRENT)


def sponsor_status_job_history(
    spark: SparkSession,
    data_dir: str,
    sponsor_id: str = SPONSOR_ID,
    event_id: str = EVENT_ID,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the full history table after applying one sponsor's delivery."""
    return _store_after_sponsor_job(
        Dataset(spark, data_dir), sponsor_id, event_id, run_time
    ).read(HISTORY)


def _run_nightly_job(data: Dataset) -> Receipt:
    feed = data.feed
    return nightly.run_all_sponsors(
        _create_working_store(data), feed, data.runs, NIGHT_ID
    )


def all_sponsors_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after the nightly job, which quarantines invalid and cross-sponsor records."""
    return _run_nightly_job(Dataset(spark, data_dir)).store.read(CURRENT)


def all_sponsors_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome in the nightly job, with its received, quarantined and written row counts."""
    return _run_nightly_job(Dataset(spark, data_dir)).saved_rows(nightly.RUN_REPORTS)


def guarded_status_job(
    spark: SparkSession, data_dir: str, limit: float = TERMINATION_LIMIT
) -> DataFrame:
    """Return the current table after a nightly job that quarantines deliveries above the termination limit."""
    data = Dataset(spark, data_dir)
    feed = data.feed
    store = _create_working_store(data)
    nightly.run_all_sponsors(store, feed, data.runs, NIGHT_ID, termination_limit=limit)
    return store.read(CURRENT)


def status_job_concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after running the sponsors' jobs and the write queue concurrently."""
    data = Dataset(spark, data_dir)
    feed = data.feed
    store = _create_working_store(data, by_sponsor=True)
    nightly.run_with_queue(store, feed, data.runs, data.writes, NIGHT_ID)
    return store.read(CURRENT)


def eligibility_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members to add, reinstate, end or update downstream after the nightly job and the write queue."""
    data = Dataset(spark, data_dir)
    feed = data.feed
    store = create_working_copy(spark, current=data.current)
    nightly.run_all_sponsors(store, feed, data.runs, NIGHT_ID)
    queue.upsert_writes(store, data.writes, NIGHT_ID)
    return extract.eligibility_changes(data.current, store.read(CURRENT))


def status_job_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after rolling back a run that was followed by queued writes."""
    data = Dataset(spark, data_dir)
    feed = data.feed
    store = _create_working_store(data)
    receipt = status_job.run_feed_job(store, feed, EVENT_ID, RUN_TIME, undoable=True)
    queue.upsert_writes(store, data.writes, NIGHT_ID)
    undo_run(store, receipt.saved_rows(UNDO_ROWS), EVENT_ID)
    return store.read(CURRENT)


def status_job_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shared catalog table, read by name, after two runs with an external write between them."""
    data = Dataset(spark, data_dir)
    run_times = {EVENT_ID: RUN_TIME, "ev-2": datetime(2024, 3, 1)}
    return drills.shared_table_drill(
        data.current, data.history, data.feed, data.writes, run_times
    )


def status_job_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table that an initial load creates from the feed alone."""
    store = create_working_copy(spark)
    status_job.run_feed_job(store, Dataset(spark, data_dir).feed, EVENT_ID, RUN_TIME)
    return store.read(CURRENT)


def status_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tables' row counts per sponsor and status after restarting an interrupted run."""
    data = Dataset(spark, data_dir)
    feed = data.feed
    return drills.restart_drill(_create_working_store(data), feed, EVENT_ID, RUN_TIME)


def status_job_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members whose status changes again when the same feed is applied a second time."""
    data = Dataset(spark, data_dir)
    feed = data.feed
    return drills.redelivery_drill(
        _create_working_store(data), feed, (EVENT_ID, "ev-2"), RUN_TIME
    )


def _history_added_from_files(
    data: Dataset, lines: DataFrame, line_format: str
) -> DataFrame:
    folder = new_scratch_path(data.spark, f"{line_format}-files")
    lines.select("line_text").write.text(folder)
    return status_job.run_file_job(
        _create_working_store(data), folder, line_format, EVENT_ID, RUN_TIME
    ).written_rows(HISTORY)


def status_job_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows appended by running the job on a folder of raw CSV files."""
    data = Dataset(spark, data_dir)
    return _history_added_from_files(data, data.csv_lines, "csv")


def status_job_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows appended by running the job on a folder of raw JSON Lines files."""
    data = Dataset(spark, data_dir)
    return _history_added_from_files(data, data.json_lines, "json")


def backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after applying every backlog delivery in date order."""
    data = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=data.current)
    backlog.replay_backlog(store, data.backlog)
    return store.read(CURRENT)


def backlog_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows appended by replaying the backlog, each with its batch date."""
    data = Dataset(spark, data_dir)
    receipts = backlog.replay_backlog(_create_working_store(data), data.backlog)
    batch_dfs = [receipt.saved_rows(backlog.BATCH_ROWS) for receipt in receipts]
    empty_df = data.history.limit(0).withColumn("batch_date", lit(None).cast("date"))
    return reduce(DataFrame.union, batch_dfs, empty_df)


def upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after upserting each member's latest queued write."""
    data = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=data.current)
    queue.upsert_writes(store, data.writes, NIGHT_ID)
    return store.read(CURRENT)


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after appending the queued writes, deduplicated by event."""
    data = Dataset(spark, data_dir)
    store = create_working_copy(spark, history=data.history)
    queue.append_writes(store, data.writes, NIGHT_ID)
    return store.read(HISTORY)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined feed records with their rejection reason."""
    routed = intake.quarantine_invalid_records(
        Dataset(spark, data_dir).feed, new_scratch_path(spark, "screened-feed")
    )
    return routed.filter(col("route") == intake.QUARANTINE).drop("route")


def _run_ingestion(lines: DataFrame, line_format: str) -> DataFrame:
    folder = new_scratch_path(lines.sparkSession, f"{line_format}-records")
    return intake.ingest_lines(lines, line_format, folder).drop(
        "file_name", "line_text", "route"
    )


def read_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV line into a typed record, or mark it invalid and quarantine it."""
    return _run_ingestion(Dataset(spark, data_dir).csv_lines, "csv")


def read_feed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON line into a typed record, or mark it invalid and quarantine it."""
    return _run_ingestion(Dataset(spark, data_dir).json_lines, "json")
