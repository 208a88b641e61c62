"""Simulate operational failure scenarios on a copy of the tables."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from rollkeeper.jobs.status_job import run_feed_job
from rollkeeper.operators.writes import deduplicate_by_write_id
from rollkeeper.plans.scratch import materialize, materialized, new_scratch_path
from rollkeeper.plans.threads import run_concurrently
from rollkeeper.schemas import KEY_COLUMNS
from rollkeeper.sources.status_tables import CURRENT, HISTORY, status_store
from rollkeeper.sources.store import Store
from rollkeeper.sources.tables import Table

log = logging.getLogger(__name__)


class OutageError(OSError):
    """Raised when a table is temporarily unavailable for writes."""


@dataclass(frozen=True)
class _ReadOnlyTable(Table):
    def create(self, df: DataFrame) -> int:
        raise OutageError(f"{self} is closed for writing")

    def send(self, df: DataFrame) -> None:
        raise OutageError(f"{self} is closed for writing")


def with_outage(store: Store, table_name: str) -> Store:
    """Return an equivalent store in which writing to the given table raises OutageError."""
    return Store(
        store.spark,
        store.journal,
        {**store.tables, table_name: _ReadOnlyTable(**vars(store.tables[table_name]))},
    )


def restart_drill(
    store: Store, feed: DataFrame, event_id: str, run_time: datetime
) -> DataFrame:
    """Fail a run between its two writes, restart it, rerun it to check idempotency, and count both tables' rows.

    Attempts share only persisted state. The counts per table, sponsor and status must match
    those of a single uninterrupted run.
    """
    try:
        run_feed_job(with_outage(store, CURRENT), feed, event_id, run_time)
    except OutageError as error:
        log.warning("Run %s stopped after writing the history: %s", event_id, error)
    run_feed_job(store, feed, event_id, run_time)
    if (
        not run_feed_job(store, feed, event_id, run_time).is_repeat
        and not feed.isEmpty()
    ):
        raise RuntimeError(f"The finished run {event_id} was applied again")

    current, history = (
        store.read(name).withColumn("target", lit(name)) for name in (CURRENT, HISTORY)
    )
    return (
        current.union(history)
        .groupBy("target", "sponsor_id", "status")
        .agg(count("*").alias("row_count"))
    )


def redelivery_drill(
    store: Store, feed: DataFrame, event_ids: tuple[str, str], run_time: datetime
) -> DataFrame:
    """Apply the same feed twice and return the members that the second run changes again.

    These members have conflicting records, so their status flips with every delivery.
    """
    run_feed_job(store, feed, event_ids[0], run_time)
    first_statuses = materialize(
        store.read(CURRENT).select(*KEY_COLUMNS, col("status").alias("first_status")),
        "statuses",
    )
    rewritten = run_feed_job(store, feed, event_ids[1], run_time).written_rows(CURRENT)
    return first_statuses.join(
        rewritten.select(*KEY_COLUMNS, col("status").alias("second_status")),
        list(KEY_COLUMNS),
    )


def shared_table_drill(
    current: DataFrame,
    history: DataFrame,
    feed: DataFrame,
    writes: DataFrame,
    run_times: dict[str, datetime],
) -> DataFrame:
    """Run the job on named catalog tables while a simulated external system upserts ``writes`` between runs.

    ``run_times`` maps each event id to its run time. The tables are plain copies under new names. The external
    writes and the final read access them by name through Spark alone. They remain in the session's catalog.
    """
    spark = current.sparkSession
    namespace = spark.catalog.currentDatabase()
    suffix = uuid.uuid4().hex
    tables = {
        name: Table.named(namespace, f"status_{name}_{suffix}")
        for name in (CURRENT, HISTORY)
    }
    copy_tasks = [
        partial(
            df.write.saveAsTable,
            tables[name].name,
            "parquet",
            path=new_scratch_path(spark, name),
        )
        for name, df in {CURRENT: current, HISTORY: history}.items()
    ]
    run_concurrently(spark, copy_tasks)

    store = status_store(spark, new_scratch_path(spark, "status-store"), **tables)
    for run_index, (event_id, run_time) in enumerate(run_times.items()):
        if run_index:
            _simulate_external_upsert(tables[CURRENT].name, writes)
        run_feed_job(store, feed, event_id, run_time)
    return spark.table(tables[CURRENT].name)


def _simulate_external_upsert(table_name: str, writes: DataFrame) -> None:
    stored = writes.sparkSession.table(table_name)
    latest = deduplicate_by_write_id(writes).select(*stored.columns)
    with materialized(
        stored.join(latest, list(KEY_COLUMNS), "left_anti").unionByName(latest),
        "merged",
    ) as merged:
        merged.write.insertInto(table_name, overwrite=True)
