"""Recovery and housekeeping operations produce the expected tables and are idempotent."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rollkeeper.jobs.drills import OutageError, with_outage
from rollkeeper.jobs.queue import append_writes, upsert_writes
from rollkeeper.jobs.status_job import run_feed_job
from rollkeeper.maintenance.housekeeping import archive_history, compact_history
from rollkeeper.maintenance.recovery import (
    UNDO_ROWS,
    rebuild_current,
    reconcile,
    repair_history,
    roll_back,
    undo_run,
)
from rollkeeper.maintenance.retention import redact_expired
from rollkeeper.plans.scratch import materialize
from rollkeeper.sources.status_tables import ARCHIVE, CURRENT, HISTORY
from tests.support import (
    RUN_TIME,
    row_multiset,
    make_feed_df,
    feed_record,
    status_by_id,
    status_row,
    make_status_df,
    make_writes_df,
)

SPRING = datetime(2023, 4, 1)
SUMMER = datetime(2023, 7, 1)
WINTER = datetime(2023, 12, 1)
HISTORY_ROWS = [
    status_row("a", "unclaimed", SPRING),
    status_row("a", "unclaimed", SPRING),
    status_row("a", "claimed", SUMMER),
    status_row("a", "terminated", WINTER),
    status_row("b", "claimed"),
]


def test_repair_history_is_idempotent(new_store):
    store = new_store(
        [
            status_row("a", "terminated"),
            status_row("b", None),
            status_row("c", "claimed"),
        ],
        HISTORY_ROWS,
    )
    assert status_by_id(repair_history(store, "first").written_rows(HISTORY)) == {
        "b": None,
        "c": "claimed",
    }
    files = store.read(HISTORY).inputFiles()
    assert repair_history(store, "second").report == {"history_rows": 0}
    assert store.read(HISTORY).inputFiles() == files


def test_rebuilt_current_table_matches_history(new_store):
    store = new_store([status_row("gone", "claimed")], HISTORY_ROWS)
    rebuild_current(store, "rebuild")
    assert status_by_id(store.read(CURRENT)) == {"a": "terminated", "b": "claimed"}
    assert reconcile(store.read(CURRENT), store.read(HISTORY)).isEmpty()


def test_rollback_restores_deletes_and_retains_rows(new_store):
    recent_rows = [
        status_row("a", "terminated", WINTER),
        status_row("b", "claimed", WINTER),
    ]
    store = new_store([*recent_rows, status_row("c", "claimed")], HISTORY_ROWS)
    report = roll_back(store, WINTER, "rollback").report
    assert status_by_id(store.read(CURRENT)) == {"a": "claimed", "c": "claimed"}
    assert (report["kept_rows"], report["restored_rows"]) == (1, 1)


def test_undo_run_preserves_later_writes_and_other_sponsors(spark, new_store):
    store = new_store(
        [
            status_row(platform_id, "claimed", SPRING, cw_user_id="user")
            for platform_id in ("wronged", "helped since")
        ]
    )
    before = row_multiset(store.read(CURRENT).filter("platform_id = 'wronged'"))
    records = [
        feed_record(platform_id, "true")
        for platform_id in ("wronged", "helped since", "invented")
    ]
    feed_df = make_feed_df(spark, *records, feed_record("other", "true", "s2"))
    undo_df = run_feed_job(store, feed_df, "ev-1", RUN_TIME, undoable=True).saved_rows(
        UNDO_ROWS
    )
    upsert_writes(
        store,
        make_writes_df(spark, status_row("helped since", "unclaimed", write_id=1)),
        "desk",
    )

    undo_run(store, undo_df, "first", "s1")
    expected = {
        "wronged": "claimed",
        "helped since": "unclaimed",
        "other": "terminated",
    }
    assert status_by_id(store.read(CURRENT)) == expected
    assert row_multiset(store.read(CURRENT).filter("platform_id = 'wronged'")) == before
    assert undo_run(store, undo_df, "second", "s1").report == {"undone_rows": 0}


def test_undo_keeps_tables_consistent_and_survives_rebuild(spark, new_store):
    claimed_row = status_row("wronged", "claimed", SPRING, cw_user_id="user")
    store = new_store([claimed_row], [claimed_row])
    before = row_multiset(store.read(CURRENT))
    feed_df = make_feed_df(
        spark,
        *(
            feed_record(platform_id, "true", transaction_date=SUMMER)
            for platform_id in ("wronged", "invented")
        ),
    )
    bad_run = run_feed_job(store, feed_df, "ev-1", RUN_TIME, undoable=True)
    archive_history(store, WINTER, "monthly")

    undo_run(store, bad_run.saved_rows(UNDO_ROWS), "undo")
    assert row_multiset(store.read(HISTORY)) == before and store.read(ARCHIVE).isEmpty()
    assert reconcile(store.read(CURRENT), store.read(HISTORY)).isEmpty()
    rebuild_current(store, "rebuild")
    assert row_multiset(store.read(CURRENT)) == before


def test_interrupted_compaction_loses_no_rows(new_store):
    store = new_store(history=HISTORY_ROWS)
    before = row_multiset(store.read(HISTORY))
    with pytest.raises(OutageError):
        compact_history(with_outage(store, HISTORY), "compact")
    assert row_multiset(store.read(HISTORY)) == before
    compact_history(store, "compact")
    assert row_multiset(store.read(HISTORY)) == dict.fromkeys(before, 1)


def test_archiving_moves_rows_exactly_once_after_interruption(new_store):
    store = new_store(history=HISTORY_ROWS)
    before = row_multiset(store.read(HISTORY))
    with pytest.raises(OutageError):
        archive_history(with_outage(store, HISTORY), WINTER, "first")
    assert store.read(ARCHIVE).isEmpty()

    archive_history(store, WINTER, "first")
    assert archive_history(store, WINTER, "second").report == {"archive_rows": 0}
    assert row_multiset(store.read(ARCHIVE), "status") == {("unclaimed",): 2}
    assert (
        row_multiset(store.read(ARCHIVE)) + row_multiset(store.read(HISTORY)) == before
    )


def test_redaction_covers_all_tables_and_skips_recent_members(new_store):
    def make_member_rows(platform_id, *events):
        return [
            status_row(platform_id, status, time, member_id="m", cw_user_uuid="u")
            for status, time in events
        ]

    claim = ("claimed", SPRING)
    termination = ("terminated", SUMMER)
    current_rows = (
        make_member_rows("expired", termination)
        + make_member_rows("heard of since", termination)
        + make_member_rows("live", claim)
    )
    store = new_store(
        current_rows,
        make_member_rows("expired", claim, termination)
        + make_member_rows("heard of since", ("claimed", WINTER)),
    )
    archive_history(store, WINTER, "archive")
    snapshots = {name: materialize(store.read(name), name) for name in store.tables}

    assert redact_expired(store, SUMMER, "too early").report["expired_members"] == 0
    assert redact_expired(store, WINTER, "in time").report["expired_members"] == 1
    for table in (CURRENT, HISTORY, ARCHIVE):
        before_df = snapshots[table]
        after_df = store.read(table)
        assert row_multiset(after_df.drop("member_id", "cw_user_uuid")) == row_multiset(
            before_df.drop("member_id", "cw_user_uuid")
        )
        changed_df = after_df.exceptAll(before_df)
        assert row_multiset(changed_df, "platform_id", "member_id", "cw_user_uuid") == {
            ("expired", None, None): 1
        }


def test_redaction_leaves_ids_only_in_external_files_and_reports_their_folders(
    spark, new_store, tmp_path
):
    expired_row = status_row("expired", "terminated", SPRING, member_id="forget me")
    make_status_df(spark, expired_row).write.parquet(str(tmp_path / "store" / HISTORY))
    store = new_store()
    writes_df = make_writes_df(spark, {**expired_row, "write_id": 1})
    upsert_writes(store, writes_df, "staged copy")
    assert (
        append_writes(store, writes_df, "quarantine").report["unrecordable_writes"] == 1
    )

    [reported_folder] = redact_expired(store, WINTER, "yearly").report[
        "folders_to_delete"
    ]
    unredacted_files = (
        file
        for file in tmp_path.rglob("part-*.parquet")
        if "forget me" in str(pq.read_table(file).to_pylist())
    )
    assert [f"file:{file.parent}" for file in unredacted_files] == [reported_folder]


def test_archived_event_is_not_appended_again(spark, new_store):
    old_row = status_row("a", "unclaimed", SPRING, event_id="e1")
    store = new_store(history=[old_row, status_row("a", "claimed", SUMMER)])
    assert archive_history(store, WINTER, "monthly").report["archive_rows"] == 1
    assert (
        append_writes(
            store, make_writes_df(spark, {**old_row, "write_id": 1}), "again"
        ).report["history_rows"]
        == 0
    )
