"""Tests that replaying a backlog is equivalent to running the job once per batch date."""

from datetime import date, datetime, time

import pytest
from pyspark.sql.functions import col

from rollkeeper.dataset import Dataset
from rollkeeper.jobs.backlog import LATE_RECORDS, RunLimits, replay_backlog
from rollkeeper.jobs.status_job import run_feed_job
from rollkeeper.operators.backlog import get_batch_dates, change_notices
from rollkeeper.schemas import BACKLOG_SCHEMA
from rollkeeper.sources.status_tables import CURRENT, HISTORY, create_working_copy
from tests.odd_tables import BATCH_DATES
from tests.support import (
    row_multiset,
    with_scan_counter,
    get_file_mtimes,
    make_df,
    read_rows,
    feed_record,
    session_settings,
    status_by_id,
    status_row,
)


def test_replay_matches_sequential_runs(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    replay_store, sequential_store = (
        create_working_copy(spark, current=dataset.current) for _ in range(2)
    )
    assert len(replay_backlog(replay_store, dataset.backlog, RunLimits(dates=3))) == 2
    for batch_date in BATCH_DATES:
        batch_df = dataset.backlog.filter(col("batch_date") == batch_date)
        run_feed_job(
            sequential_store,
            batch_df,
            f"ev-{batch_date}",
            datetime.combine(batch_date, time()),
        )
    for table in (CURRENT, HISTORY):
        assert row_multiset(replay_store.read(table)) == row_multiset(
            sequential_store.read(table)
        )


def test_semi_join_prefilter_preserves_change_notices_for_small_backlog(
    spark, data_root, capsys
):
    dataset = Dataset(spark, f"{data_root}/sf0.01")
    records = [
        row
        for row in read_rows(dataset.folder, "feed_backlog")
        if row["delivered_by"] == "o'brel-02"
    ][:15]
    backlog_df = make_df(spark, BACKLOG_SCHEMA, records)
    expected = row_multiset(
        change_notices(backlog_df, dataset.current, get_batch_dates(backlog_df))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5kb"}):
        notices_df = change_notices(
            backlog_df, dataset.current, get_batch_dates(backlog_df)
        )
        notices_df.explain()
        assert row_multiset(notices_df) == expected != {}
    assert "LeftSemi" in capsys.readouterr().out


@pytest.mark.usefixtures("small_keys_are_hot")
def test_change_detection_finds_hot_keys_including_unchanged_members(
    spark, new_store, hot_keys_found
):
    first_date = date(2024, 1, 8)
    second_date = date(2024, 1, 15)
    records = [
        feed_record(key, "false", batch_date=first_date)
        for key in ("ended", "unchanged", None)
    ] * 40
    records += [feed_record("ended", "true", batch_date=second_date)] * 30 + [
        feed_record("rare", None, batch_date=second_date)
    ]
    backlog_df, scan_count = with_scan_counter(make_df(spark, BACKLOG_SCHEMA, records))
    store = new_store(
        [status_row("ended", "claimed"), status_row("unchanged", "claimed")]
    )
    [receipt] = replay_backlog(store, backlog_df)

    assert scan_count.value == 3
    [hot_keys] = hot_keys_found
    assert row_multiset(backlog_df.filter(hot_keys.is_hot()), "platform_id") == {
        ("ended",): 70,
        ("unchanged",): 40,
    }
    assert receipt.report == {"history_rows": 31, "current_rows": 2}
    assert status_by_id(store.read(CURRENT)) == {
        "ended": "terminated",
        "unchanged": "claimed",
        "rare": None,
    }


def test_replay_skips_already_applied_batch_dates(spark, new_store, tmp_path):
    # A batch containing both flags flips the status every time it is applied.
    first_date = date(2024, 1, 8)
    second_date = date(2024, 1, 15)
    records = [
        feed_record("a", flag, batch_date=day)
        for day in (first_date, second_date)
        for flag in ("true", None)
    ]
    backlog_df = make_df(spark, BACKLOG_SCHEMA, records)
    store = new_store()

    replay_backlog(store, backlog_df.filter(col("batch_date") == first_date))
    assert status_by_id(store.read(CURRENT)) == {"a": "terminated"}
    replay_backlog(store, backlog_df)
    assert status_by_id(store.read(CURRENT)) == {"a": None}

    mtimes_before = get_file_mtimes(tmp_path)
    assert replay_backlog(store, backlog_df) == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_batch_does_not_overwrite_newer_batch(spark, new_store):
    store = new_store()
    replay_backlog(
        store,
        make_df(
            spark,
            BACKLOG_SCHEMA,
            [feed_record("a", "true", batch_date=date(2024, 1, 15))],
        ),
    )
    [receipt] = replay_backlog(
        store,
        make_df(
            spark, BACKLOG_SCHEMA, [feed_record("a", None, batch_date=date(2024, 1, 8))]
        ),
    )
    assert row_multiset(store.read(CURRENT), "status", "event_id") == {
        ("terminated", "ev-2024-01-15"): 1
    }
    assert row_multiset(receipt.saved_rows(LATE_RECORDS), "batch_date") == {
        (date(2024, 1, 8),): 1
    }


def test_run_limits_group_batch_dates_without_splitting_them():
    counts_by_date = {
        date(2024, 1, day): count
        for day, count in enumerate([4, 6, 1, 50, 1, 1, 1, 1], 1)
    }
    groups = RunLimits(dates=3, records=10).groups(counts_by_date)
    assert [[batch_date.day for batch_date in group] for group in groups] == [
        [1, 2],
        [3],
        [4],
        [5, 6, 7],
        [8],
    ]


def test_replay_rejects_record_without_batch_date(spark, new_store):
    with pytest.raises(ValueError, match="needs a batch_date"):
        replay_backlog(
            new_store(), make_df(spark, BACKLOG_SCHEMA, [feed_record("a", "true")])
        )
