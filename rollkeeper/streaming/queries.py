"""Queries that run the streaming jobs against the tables in a data directory.

Each job is stopped once halfway through and resumed from its checkpoint. Its output is then read back and returned.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, xxhash64

from rollkeeper.dataset import Dataset
from rollkeeper.plans.scratch import new_scratch_path
from rollkeeper.schemas import KEY_COLUMNS
from rollkeeper.sources.status_tables import CURRENT, import_tables, create_working_copy
from rollkeeper.streaming import alerts, feeds, status
from rollkeeper.streaming.inbox import MAX_BATCH_BYTES, Replay, run_replays


def _backlog_replay(
    dataset: Dataset, columns: Sequence[str] = ("*",), **options: int | None
) -> Replay:
    """Build a replay of the backlog, oldest first. Deliveries stay whole unless ``max_bytes`` splits them."""
    return Replay(dataset.backlog.select(*columns), col("batch_date"), **options)


def _writes_replay(
    dataset: Dataset, columns: Sequence[str] = ("*",), **options: int | None
) -> Replay:
    """Build a replay of all queued writes in two arbitrary halves, since the queue does not guarantee ordering."""
    return Replay(
        dataset.writes.select(*columns),
        xxhash64("write_id") < 0,
        max_bytes=MAX_BATCH_BYTES,
        **options
    )


def stream_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog through the status job and return the current table."""
    dataset = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=dataset.current, history=dataset.history)
    run_replays(
        partial(status.start_status_job, store=store),
        _backlog_replay(dataset, status.JOB_COLUMNS),
    )
    return store.read(CURRENT)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change notices generated by the backlog, with old and new status."""
    dataset = Dataset(spark, data_dir)
    store = status.notice_store(spark, new_scratch_path(spark, "change-notices"))
    import_tables(store, current=dataset.current)
    run_replays(
        partial(status.start_change_notices, store=store),
        _backlog_replay(dataset, status.NOTICE_COLUMNS),
    )
    return store.read(status.NOTICES)


def stream_upsert_latest(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Upsert the queued writes without overwriting newer rows and return the current table."""
    dataset = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=dataset.current)
    run_replays(
        partial(status.start_latest_writes, store=store),
        _writes_replay(dataset, state_partitions=state_partitions),
    )
    return store.read(CURRENT)


def stream_feed_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each delivery by route: rejected, new, changed or unchanged."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "routed-feed")
    run_replays(
        partial(feeds.start_routing, current=dataset.current, folder=output_dir),
        _backlog_replay(dataset, max_bytes=MAX_BATCH_BYTES),
    )
    by_route = feeds.read_routed_records(spark, output_dir).groupBy(
        "batch_date", "delivered_by", "route"
    )
    return by_route.agg(count("*").alias("row_count"))


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the backlog and return each distinct record with its first-seen date."""
    store = feeds.first_records_store(spark, new_scratch_path(spark, "first-records"))
    run_replays(
        partial(feeds.start_deduplication, store=store),
        _backlog_replay(Dataset(spark, data_dir)),
    )
    return store.read(feeds.FIRST_RECORDS).drop("fingerprint")


def stream_feed_daily_counts(
    spark: SparkSession, data_dir: str, state_partitions: int = 8
) -> DataFrame:
    """Count records, terminations, missing flags and late arrivals per sponsor and day.

    The state holds one row per sponsor and day regardless of input volume, so a few partitions are enough.
    """
    dataset = Dataset(spark, data_dir)
    store = feeds.daily_counts_store(spark, new_scratch_path(spark, "daily-counts"))
    deliveries = _backlog_replay(
        dataset,
        feeds.COUNTED_COLUMNS,
        max_bytes=MAX_BATCH_BYTES,
        state_partitions=state_partitions,
    )
    run_replays(partial(feeds.start_daily_counts, store=store), deliveries)
    return store.read(feeds.DAILY_COUNTS)


def stream_claims_after_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims made within 30 days after the sponsor reported the member as terminated."""
    dataset = Dataset(spark, data_dir)
    store = alerts.alert_store(spark, new_scratch_path(spark, "claim-alerts"))
    writes = _writes_replay(
        dataset, ["write_id", *KEY_COLUMNS, "transaction_date", "status"]
    )
    deliveries = _backlog_replay(
        dataset,
        ["batch_date", *KEY_COLUMNS, "transaction_date", "is_terminated"],
        max_bytes=MAX_BATCH_BYTES,
    )
    run_replays(partial(alerts.start_claim_alerts, store=store), writes, deliveries)
    return store.read(alerts.ALERTS)
