"""Tests for streaming queries across restarts: late data, duplicate input and replayed micro-batches."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from rollkeeper.jobs.backlog import RunLimits
from rollkeeper.maintenance.housekeeping import list_unused_folders
from rollkeeper.schemas import BACKLOG_SCHEMA, WRITE_SCHEMA
from rollkeeper.sources.status_tables import CURRENT, HISTORY
from rollkeeper.streaming import alerts, feeds, status
from rollkeeper.streaming.inbox import read_file_stream
from tests.support import (
    arrow_table,
    row_multiset,
    feed_record,
    status_by_id,
    status_row,
)

MONDAY = date(2024, 1, 8)
NEXT_MONDAY = date(2024, 1, 15)
NOON = datetime(2024, 1, 5, 12)


class Inbox:
    """A file stream source directory that tests populate with Parquet files."""

    def __init__(self, spark, folder, schema):
        self.folder, self.schema = folder, schema
        folder.mkdir()
        self.stream = read_file_stream(spark, str(folder), schema)

    def add(self, *rows):
        pq.write_table(
            arrow_table(list(rows), self.schema),
            self.folder / f"{len(os.listdir(self.folder))}.parquet",
        )


@pytest.fixture
def deliveries(spark, tmp_path):
    return Inbox(spark, tmp_path / "deliveries", BACKLOG_SCHEMA)


@pytest.fixture
def writes(spark, tmp_path):
    return Inbox(spark, tmp_path / "writes", WRITE_SCHEMA)


def run_available_now(start_query, *args):
    start_query(*args, availableNow=True).awaitTermination()


def drop_last_batch_commit(tmp_path):
    """Delete the checkpoint's latest commit file to simulate a crash just before the batch commits."""
    [commits_dir] = tmp_path.rglob("commits")
    last_batch_id = max((file.name for file in commits_dir.glob("[0-9]*")), key=int)
    for file_name in (last_batch_id, f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def test_status_job_is_idempotent_on_batch_replay(new_store, deliveries, tmp_path):
    store = new_store([status_row("a", "claimed")])
    deliveries.add(
        feed_record("a", "true", batch_date=MONDAY),
        feed_record("a", None, batch_date=MONDAY),
    )
    run_available_now(status.start_status_job, deliveries.stream, store)
    files_before = [store.read(table).inputFiles() for table in (CURRENT, HISTORY)]

    drop_last_batch_commit(tmp_path)
    run_available_now(status.start_status_job, deliveries.stream, store)
    assert [
        store.read(table).inputFiles() for table in (CURRENT, HISTORY)
    ] == files_before
    assert status_by_id(store.read(CURRENT)) == {"a": "terminated"}
    assert row_multiset(store.read(HISTORY), "status") == {
        ("terminated",): 2,
        (None,): 2,
    }


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("copies", [2, 60], ids=["even keys", "hot key"])
def test_status_job_scans_batch_only_for_sizing_change_detection_and_join(
    new_store, deliveries, copies
):
    store = new_store([status_row("a", "claimed"), status_row("b", "claimed")])
    records = [feed_record("a", "true", batch_date=MONDAY)] * copies
    records += [
        feed_record(platform_id, "false", batch_date=NEXT_MONDAY)
        for platform_id in ("b", "", None)
    ]
    deliveries.add(*records)
    query = status.start_status_job(deliveries.stream, store, availableNow=True)
    query.awaitTermination()

    assert sum(
        progress["numInputRows"] for progress in query.recentProgress
    ) == 3 * len(records)
    assert status_by_id(store.read(CURRENT)) == {
        "a": "terminated",
        "b": "claimed",
        "": "unclaimed",
    }
    assert row_multiset(store.read(HISTORY), "platform_id") == {
        ("a",): copies,
        ("",): 1,
    }


def test_late_records_are_written_to_side_output(
    spark, new_store, deliveries, tmp_path
):
    store = new_store()
    deliveries.add(feed_record("on time", "false", batch_date=MONDAY))
    run_available_now(status.start_status_job, deliveries.stream, store)
    deliveries.add(
        feed_record("late", "false", batch_date=MONDAY),
        feed_record("next", "false", batch_date=NEXT_MONDAY),
    )
    run_available_now(status.start_status_job, deliveries.stream, store)
    drop_last_batch_commit(tmp_path)
    run_available_now(status.start_status_job, deliveries.stream, store)

    assert status_by_id(store.read(CURRENT)) == {
        "on time": "unclaimed",
        "next": "unclaimed",
    }
    assert row_multiset(
        spark.read.parquet(f"{store.side_output(status.LATE_RECORDS)}/*"), "platform_id"
    ) == {("late",): 1}


def test_change_notices_track_previous_status_across_restart(
    spark, deliveries, tmp_path
):
    store = status.notice_store(spark, str(tmp_path / "notices"))
    deliveries.add(feed_record("a", "false", batch_date=MONDAY))
    run_available_now(status.start_change_notices, deliveries.stream, store)
    drop_last_batch_commit(tmp_path)
    deliveries.add(feed_record("a", "TRUE", batch_date=NEXT_MONDAY))
    run_available_now(status.start_change_notices, deliveries.stream, store)
    assert row_multiset(
        store.read(status.NOTICES), "batch_date", "old_status", "new_status", "is_new"
    ) == {
        (MONDAY, None, "unclaimed", True): 1,
        (NEXT_MONDAY, "unclaimed", "terminated", False): 1,
    }


def test_status_job_respects_run_limits_and_cleans_up_staging(
    spark, new_store, deliveries, tmp_path
):
    store = new_store([status_row("a", "claimed")])
    for weeks in ([0, 1], [2]):
        deliveries.add(
            *(
                feed_record(
                    f"p{week}", "false", batch_date=MONDAY + timedelta(weeks=week)
                )
                for week in weeks
            )
        )
        run_available_now(
            status.start_status_job, deliveries.stream, store, RunLimits(records=1)
        )
        assert list_unused_folders(store) == []
    assert (
        len(list(tmp_path.glob("store/journal/runs/*/write-history")))
        == store.read(HISTORY).count()
        == 3
    )


def test_state_store_uses_configured_partitions_and_excludes_null_keys(
    spark, new_store, writes
):
    conf_before = spark.conf.getAll
    writes.add(
        status_row("a", "claimed", write_id=1),
        *(status_row(None, "x", write_id=write_id) for write_id in (2, 3)),
    )
    store = new_store()
    stream = read_file_stream(
        spark, str(writes.folder), WRITE_SCHEMA, state_partitions=3
    )
    query = status.start_latest_writes(stream, store, availableNow=True)
    query.awaitTermination()

    [state_metrics] = query.lastProgress["stateOperators"]
    assert (state_metrics["numShufflePartitions"], state_metrics["numRowsTotal"]) == (
        3,
        1,
    )
    assert (
        spark.read.parquet(f"{store.side_output(status.KEYLESS_WRITES)}/*").count() == 2
    )
    assert spark.conf.getAll == conf_before


def test_batch_prunes_week_partitions_that_cannot_match(
    spark, deliveries, writes, tmp_path
):
    dedup_store = feeds.first_records_store(spark, str(tmp_path / "first"))
    alert_store = alerts.alert_store(spark, str(tmp_path / "alerts"))
    for index, event_time in enumerate([NOON - timedelta(365), NOON]):
        deliveries.add(
            feed_record("a", "true", batch_date=MONDAY, transaction_date=event_time)
        )
        writes.add(status_row("a", "claimed", event_time, write_id=index))
        run_available_now(feeds.start_deduplication, deliveries.stream, dedup_store)
        run_available_now(
            alerts.start_claim_alerts, writes.stream, deliveries.stream, alert_store
        )
        assert len(list(tmp_path.glob("*/*/week=*"))) == 3 * (index + 1)
        # Deliberately corrupt the previous year's files so that any attempt to scan them fails.
        for file in tmp_path.glob("*/*/week=2023-*/*.parquet"):
            file.write_bytes(b"not Parquet")


def test_late_writes_do_not_overwrite_newer_rows(new_store, writes):
    store = new_store(
        [status_row("newer", "stored", NOON), status_row("tied", "stored", NOON)]
    )
    writes.add(
        status_row("tied", "second", NOON, write_id=2),
        status_row("new", "dated", NOON, write_id=3),
    )
    run_available_now(status.start_latest_writes, writes.stream, store)
    writes.add(
        status_row("tied", "first", NOON, write_id=1),
        status_row("new", "undated", write_id=4),
        status_row("newer", "older", NOON - timedelta(microseconds=1), write_id=5),
        status_row(None, "keyless", NOON, write_id=6),
    )
    run_available_now(status.start_latest_writes, writes.stream, store)
    assert status_by_id(store.read(CURRENT)) == {
        "newer": "stored",
        "tied": "second",
        "new": "dated",
    }


def test_daily_counts_include_late_data_without_double_counting(
    spark, deliveries, tmp_path
):
    store = feeds.daily_counts_store(spark, str(tmp_path / "counts"))
    deliveries.add(feed_record("a", "true", batch_date=MONDAY, transaction_date=NOON))
    run_available_now(feeds.start_daily_counts, deliveries.stream, store)
    drop_last_batch_commit(tmp_path)
    deliveries.add(
        feed_record("a", None, batch_date=NEXT_MONDAY, transaction_date=NOON)
    )
    run_available_now(feeds.start_daily_counts, deliveries.stream, store)
    assert row_multiset(store.read(feeds.DAILY_COUNTS)) == {
        ("s1", NOON.date(), 2, 1, 1, 1): 1
    }


def test_deduplication_removes_only_exact_duplicates(spark, deliveries, tmp_path):
    store = feeds.first_records_store(spark, str(tmp_path / "first"))
    variants = [
        {},
        {"member_id": ""},
        {"sub_client": ""},
        {"member_id": "-"},
        {"remarks": "x" * 30_000 + "y"},
    ]
    variants += [
        {"remarks": "x" * 30_000 + "z"},
        {"transaction_date": NOON + timedelta(microseconds=1)},
    ]
    deliveries.add(
        *(
            feed_record("a", "true", batch_date=MONDAY, **overrides)
            for overrides in variants[:5] * 2
        )
    )
    run_available_now(feeds.start_deduplication, deliveries.stream, store)
    drop_last_batch_commit(tmp_path)
    deliveries.add(
        *(
            feed_record("a", "true", batch_date=NEXT_MONDAY, **overrides)
            for overrides in variants
        )
    )
    run_available_now(feeds.start_deduplication, deliveries.stream, store)
    assert row_multiset(store.read(feeds.FIRST_RECORDS), "batch_date") == {
        (MONDAY,): 5,
        (NEXT_MONDAY,): 2,
    }


def test_routing_is_idempotent_on_batch_replay(spark, new_store, deliveries, tmp_path):
    current_df = new_store([status_row("a", "claimed")]).read(CURRENT)
    output_dir = str(tmp_path / "routed")
    deliveries.add(
        feed_record("a", "true", batch_date=MONDAY),
        feed_record("b", "true", batch_date=MONDAY),
    )
    run_available_now(feeds.start_routing, deliveries.stream, current_df, output_dir)
    drop_last_batch_commit(tmp_path)
    run_available_now(feeds.start_routing, deliveries.stream, current_df, output_dir)
    assert row_multiset(
        feeds.read_routed_records(spark, output_dir), "platform_id", "route"
    ) == {("a", "changed"): 1, ("b", "new"): 1}


def test_late_termination_notice_closer_to_claim_updates_alert(
    spark, deliveries, writes, tmp_path
):
    store = alerts.alert_store(spark, str(tmp_path / "alerts"))
    writes.add(
        status_row("a", "claimed", NOON, write_id=1),
        status_row("b", "claimed", NOON, write_id=2),
    )
    window_start = NOON - timedelta(30)
    before_window = NOON - timedelta(30, microseconds=1)
    deliveries.add(
        feed_record("a", "true", transaction_date=window_start),
        feed_record("b", "true", transaction_date=before_window),
    )
    run_available_now(
        alerts.start_claim_alerts, writes.stream, deliveries.stream, store
    )
    assert row_multiset(store.read(alerts.ALERTS), "write_id", "notice_at") == {
        (1, window_start): 1
    }

    deliveries.add(feed_record("a", "true", transaction_date=NOON))
    run_available_now(
        alerts.start_claim_alerts, writes.stream, deliveries.stream, store
    )
    assert row_multiset(store.read(alerts.ALERTS), "write_id", "notice_at") == {
        (1, NOON): 1
    }
