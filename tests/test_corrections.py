"""Tests that corrections apply only to unambiguous cases and are idempotent."""

from datetime import datetime, timedelta

import pytest

from rollkeeper.corrections.feed import correct_feed, mended_records
from rollkeeper.corrections.job import refresh_attributes, reinstate, terminate_omitted
from rollkeeper.maintenance.housekeeping import archive_history
from rollkeeper.sources.status_tables import CURRENT, HISTORY
from tests.support import (
    RUN_TIME,
    row_multiset,
    make_feed_df,
    feed_record,
    status_by_id,
    status_row,
    make_status_df,
)

SPRING, SUMMER, AUTUMN, WINTER = (datetime(2023, month, 1) for month in (4, 7, 10, 12))


def test_corrects_only_unambiguous_keys_and_flags(spark):
    member_ids = {
        "007": "bond",
        "pa": "m1",
        "PA": "m1",
        "pb": "m2",
        "0": "m3",
        "pc": "",
    }
    current_df = make_status_df(
        spark,
        *(
            status_row(key, "claimed", member_id=member_id)
            for key, member_id in member_ids.items()
        ),
    )
    feed_df = make_feed_df(
        spark,
        feed_record("7", "false", "s1 ", member_id="bond"),
        feed_record("7", "false", member_id="somebody else"),
        feed_record("Pa", "false", member_id="m1"),
        feed_record("pb", " Yes", member_id="m2"),
        feed_record("00", "TRUE", member_id="m3"),
        feed_record("PC", None, member_id=""),
        feed_record(None, "maybe"),
    )
    corrected_df = correct_feed(feed_df, current_df)
    assert row_multiset(
        mended_records(corrected_df).drop("delivered_by", "member_id")
    ) == {
        ("007", "s1", "false", "7", "s1 ", "false"): 1,
        ("pb", "s1", "true", "pb", "s1", " Yes"): 1,
    }
    assert (
        row_multiset(corrected_df, *feed_df.columns) & row_multiset(feed_df)
    ).total() == 5


def test_reinstate_restores_latest_claim(spark, new_store):
    platform_ids = [
        "had claimed",
        "gave it up",
        "stale record",
        "misspelled",
        "disputed",
        "foreign",
    ]
    history_rows = [
        status_row("had claimed", "claimed", SPRING, cw_user_uuid="old"),
        status_row("had claimed", "claimed", SUMMER, cw_user_uuid="new"),
        status_row("had claimed", "terminated", AUTUMN),
        status_row("gave it up", "claimed", SPRING, cw_user_uuid="gone"),
        status_row("gave it up", "unclaimed", SUMMER),
    ]
    store = new_store(
        [status_row(key, "terminated", AUTUMN) for key in platform_ids], history_rows
    )
    feed_df = make_feed_df(
        spark,
        feed_record("had claimed", "false", transaction_date=WINTER),
        feed_record("gave it up", "N", transaction_date=WINTER),
        feed_record("stale record", "false", transaction_date=AUTUMN),
        feed_record("misspelled", "True", transaction_date=WINTER),
        feed_record("disputed", "false", transaction_date=WINTER),
        feed_record("disputed", None, transaction_date=WINTER),
        feed_record("foreign", "false", transaction_date=WINTER, delivered_by="s2"),
    )
    receipt = reinstate(store, feed_df, "fix-1", RUN_TIME)

    expected = {
        ("had claimed", "claimed", "new", "fix-1"): 1,
        ("gave it up", "unclaimed", "", "fix-1"): 1,
    }
    for df in (
        store.read(CURRENT).filter("status != 'terminated'"),
        receipt.written_rows(HISTORY),
    ):
        assert (
            row_multiset(df, "platform_id", "status", "cw_user_uuid", "event_id")
            == expected
        )
    assert reinstate(store, feed_df, "fix-2", RUN_TIME).report == {"history_rows": 0}


def test_reinstate_restores_archived_claim(spark, new_store):
    terminated_row = status_row("a", "terminated", SUMMER)
    store = new_store(
        [terminated_row],
        [status_row("a", "claimed", SPRING, cw_user_uuid="account"), terminated_row],
    )
    assert archive_history(store, AUTUMN, "monthly").report["archive_rows"] == 1
    reinstate(
        store,
        make_feed_df(spark, feed_record("a", "false", transaction_date=WINTER)),
        "fix-1",
        RUN_TIME,
    )
    assert row_multiset(store.read(CURRENT), "status", "cw_user_uuid") == {
        ("claimed", "account"): 1
    }


def test_terminate_omitted_skips_members_enrolled_after_feed_timestamp(
    spark, new_store
):
    enrollment_times = {
        "listed": SPRING,
        "at the instant": SUMMER,
        "just after": SUMMER + timedelta(microseconds=1),
    }
    store = new_store(
        [status_row(key, "claimed", time) for key, time in enrollment_times.items()]
    )
    terminate_omitted(
        store,
        make_feed_df(spark, feed_record("listed", "false", transaction_date=SUMMER)),
        "fix",
        RUN_TIME,
        0.5,
    )
    assert status_by_id(store.read(CURRENT).filter("status != 'claimed'")) == {
        "at the instant": "terminated"
    }


def test_terminate_omitted_requires_nearly_complete_feed(spark, new_store):
    current_rows = [
        status_row(f"{sponsor}{i}", "claimed", sponsor_id=sponsor, cw_user_id="user")
        for sponsor in ("full", "short", "silent")
        for i in range(4)
    ]
    records = [feed_record(key, None, "full") for key in ("full0", "FULL1 ")]
    records += [
        feed_record("full2", None, None, delivered_by="full"),
        feed_record("full3", None, "full", delivered_by="short"),
    ]
    records += [feed_record(key, "false", "short") for key in ("short0", "short1")]
    store = new_store(current_rows)
    feed_df = make_feed_df(spark, *records)

    terminate_omitted(store, feed_df, "fix-1", RUN_TIME, limit=0.25)
    assert row_multiset(store.read(HISTORY), "platform_id", "status", "cw_user_id") == {
        ("full3", "terminated", "user"): 1
    }
    assert status_by_id(store.read(CURRENT).filter("status != 'claimed'")) == {
        "full3": "terminated"
    }
    assert terminate_omitted(store, feed_df, "fix-2", RUN_TIME, limit=0.25).report == {
        "history_rows": 0
    }
    with pytest.raises(ValueError, match="less than 1"):
        terminate_omitted(store, feed_df, "fix-3", RUN_TIME, limit=1)


def test_refresh_preserves_status_and_account_and_skips_conflicting_values(
    spark, new_store
):
    original_attributes = {"member_id": "m", "sub_client": "old", "cw_user_id": "user"}
    store = new_store(
        [
            status_row(key, "claimed", **original_attributes)
            for key in ("moved", "blank", "disputed")
        ]
    )
    feed_df = make_feed_df(
        spark,
        feed_record("moved", "false", sub_client="new"),
        feed_record("moved", "true", sub_client=""),
        feed_record("blank", "false", member_id=""),
        feed_record("disputed", "false", sub_client="one"),
        feed_record("disputed", "false", sub_client="another"),
    )
    assert refresh_attributes(store, feed_df, "fix-1", RUN_TIME).report == {
        "current_rows": 1
    }
    updated_df = store.read(CURRENT).filter("platform_id = 'moved'")
    assert row_multiset(updated_df, "status", *original_attributes) == {
        ("claimed", "m", "new", "user"): 1
    }
    assert store.read(HISTORY).isEmpty()
    assert refresh_attributes(store, feed_df, "fix-2", RUN_TIME).report == {
        "current_rows": 0
    }
