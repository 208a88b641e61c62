"""Streaming jobs that keep member statuses up to date as deliveries and writes arrive."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, max_by
from pyspark.sql.streaming import StreamingQuery

from rollkeeper.functions.status import has_key
from rollkeeper.jobs import backlog
from rollkeeper.jobs.backlog import LATE_RECORDS, BatchHandler, RunLimits
from rollkeeper.jobs.queue import KEYLESS_WRITES
from rollkeeper.operators.backlog import get_batch_sizes, change_notices
from rollkeeper.operators.writes import deduplicate_by_time
from rollkeeper.schemas import (
    AUDIT_COLUMNS,
    DATE,
    BOOLEAN,
    KEY_COLUMNS,
    REQUIRED_FEED_COLUMNS,
    STRING,
    layout,
)
from rollkeeper.sources.status_tables import CURRENT
from rollkeeper.sources.store import Run, Store
from rollkeeper.sources.tables import Table
from rollkeeper.streaming.sinks import start_foreach_batch, start_update_runs

NOTICES = "notices"

# Delivery columns used by the status job and the change notices.
JOB_COLUMNS = (*REQUIRED_FEED_COLUMNS, *AUDIT_COLUMNS, "batch_date")
NOTICE_COLUMNS = (*REQUIRED_FEED_COLUMNS, "batch_date")

_KEY_SCHEMA = layout(platform_id=STRING, sponsor_id=STRING)
NOTICE_SCHEMA = layout(
    _KEY_SCHEMA, batch_date=DATE, old_status=STRING, new_status=STRING, is_new=BOOLEAN
)


def start_status_job(
    deliveries: DataFrame,
    store: Store,
    run_size: RunLimits = RunLimits(),
    **trigger: object,
) -> StreamingQuery:
    """Apply each incoming ``batch_date`` to the current and history tables as one run of the status job.

    Any backlog is processed in groups of whole dates, limited by ``run_size``, and each group is published before
    the next is read. The store tracks applied dates, so replaying a micro-batch or backfilling the same dates is
    a no-op. Each date must arrive complete and in order: records that arrive after their date or a later one has
    been applied are quarantined in ``late_records`` for redelivery under a new date.
    """
    records_df = deliveries.select(
        *(name for name in deliveries.columns if name in JOB_COLUMNS)
    )
    return _start_dated_runs(
        records_df, store, "status-job", backlog.write_batches, run_size, trigger
    )


def _start_dated_runs(
    records_df: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    run_size: RunLimits,
    trigger: Mapping[str, object],
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_sizes = get_batch_sizes(batch_df)

        def quarantine_late_records(run: Run) -> None:
            applied_dates = backlog.applied_dates(store)
            if late_dates := [
                batch_date
                for batch_date in batch_sizes
                if backlog.is_overtaken(batch_date, applied_dates)
            ]:
                run.keep(
                    LATE_RECORDS, backlog.filter_by_batch_dates(batch_df, late_dates)
                )

        # Check for late records first and only once, or a replayed batch would treat its own dates as late.
        store.apply(f"{name} {batch_id}", quarantine_late_records)
        for _ in backlog.apply_new_batches(
            store, batch_df, batch_sizes, handler, run_size
        ):
            store.discard_staged()

    return start_foreach_batch(
        records_df.writeStream, store, name, process_batch, trigger
    )


def notice_store(spark: SparkSession, folder: str) -> Store:
    """Return a store of sent ``notices`` and each member's ``current`` status. Import ``current`` before starting."""
    tables = {
        CURRENT: Table(
            f"{folder}/{CURRENT}",
            schema=layout(_KEY_SCHEMA, status=STRING),
            key=KEY_COLUMNS,
        ),
        NOTICES: Table(f"{folder}/{NOTICES}", schema=NOTICE_SCHEMA),
    }
    return Store(spark, f"{folder}/journal", tables)


def start_change_notices(
    deliveries: DataFrame,
    store: Store,
    run_size: RunLimits = RunLimits(),
    **trigger: object,
) -> StreamingQuery:
    """Append one notice to a ``notice_store`` for each ``batch_date`` and member whose status changes."""

    def write_notices(
        run: Run, records_df: DataFrame, batch_sizes: Mapping[date, int]
    ) -> None:
        if run.add(
            NOTICES, change_notices(records_df, run.read(CURRENT), list(batch_sizes))
        ):
            notices_by_member = run.receipt.written_rows(NOTICES).groupBy(*KEY_COLUMNS)
            run.add(
                CURRENT,
                notices_by_member.agg(
                    max_by("new_status", "batch_date").alias("status")
                ),
            )

    return _start_dated_runs(
        deliveries.select(*NOTICE_COLUMNS),
        store,
        "notices",
        write_notices,
        run_size,
        trigger,
    )


def start_latest_writes(
    writes: DataFrame, store: Store, **trigger: object
) -> StreamingQuery:
    """Upsert queued writes into the current table, keeping the row with the latest ``transaction_date``.

    The streaming state holds each member's latest write, so ties are broken by ``write_id`` across batches.
    That write replaces the stored row unless the row has a later date, so writes may be late, duplicated or
    out of order. Writes with an incomplete key bypass the state and are quarantined in ``keyless_writes``.
    """

    def upsert_batch(run: Run, batch_df: DataFrame) -> None:
        run.keep(KEYLESS_WRITES, batch_df.filter(~has_key()))
        valid_df = batch_df.filter(has_key())
        stored_df = (
            run.read(CURRENT)
            .select(*KEY_COLUMNS, col("transaction_date").alias("stored_date"))
            .dropna()
        )
        is_stale = isnull("transaction_date") | (
            col("transaction_date") < col("stored_date")
        )
        # Unlike a left join, an inner join plus an anti join lets Spark broadcast a small batch and avoid shuffling the table.
        stale_keys_df = (
            stored_df.join(valid_df, list(KEY_COLUMNS))
            .filter(is_stale)
            .select(*KEY_COLUMNS)
        )
        run.add(CURRENT, valid_df.join(stale_keys_df, list(KEY_COLUMNS), "left_anti"))

    updates_df = deduplicate_by_time(writes).union(writes.filter(~has_key()))
    return start_update_runs(updates_df, store, "latest-writes", upsert_batch, trigger)
