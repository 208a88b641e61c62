"""Tests for the audits, using small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

from rollkeeper.audits import deliveries, impact, quality
from rollkeeper.audits.queue import find_suspicious_writes
from rollkeeper.schemas import BACKLOG_SCHEMA
from tests.support import (
    assert_rows,
    make_feed_df,
    make_df,
    feed_record,
    status_row,
    make_status_df,
    make_writes_df,
)

NOON = datetime(2023, 6, 1, 12)
TICK = timedelta(microseconds=1)


def test_profile_distinguishes_null_blank_and_padded_values(spark):
    feed_df = make_feed_df(
        spark,
        *(
            feed_record("p", "x", member_id=value)
            for value in [None, "", "  ", " é", "é", "é"]
        )
    )
    assert_rows(
        quality.profile_columns(feed_df).filter("column_name = 'member_id'"),
        ("s1", "member_id", 6, 1, 2, 1, 4, 2),
    )


def test_conflicting_records_fan_out_once_per_change(spark):
    flags_by_id = {
        "disputed": ["true", "true", None, "false"],
        "repeated": ["false", "false"],
        "single": ["true"],
    }
    feed_df = make_feed_df(
        spark,
        *(
            feed_record(key, flag)
            for key, flags in flags_by_id.items()
            for flag in flags
        )
    )
    current_df = make_status_df(
        spark, *(status_row(key, "claimed") for key in flags_by_id)
    )
    assert_rows(
        quality.find_key_conflicts(feed_df, current_df),
        ("disputed", "s1", 4, 3, 3, 8),
        ("repeated", "s1", 2, 1, 1, 0),
    )


def test_unrecognized_termination_flag_spelling_is_marked_suspect(spark):
    feed_df = make_feed_df(
        spark,
        *(
            feed_record(*pair)
            for pair in [("a", "True"), ("a", "True"), ("b", "TRUE"), ("a", None)]
        )
    )
    assert_rows(
        quality.audit_flag_spellings(
            feed_df,
            make_status_df(
                spark, status_row("a", "claimed"), status_row("b", "terminated")
            ),
        ),
        ("s1", "True", "not_terminated", True, 2, 1),
        ("s1", "TRUE", "terminated", False, 1, 0),
        ("s1", None, "unknown", False, 1, 1),
    )


def test_near_miss_keys_match_stored_keys_only_after_normalization(spark):
    current_df = make_status_df(
        spark, *(status_row(key, "claimed") for key in ("007", "07", "pa"))
    )
    feed_df = make_feed_df(
        spark, *(feed_record(key, "false") for key in ("7", "07", "PA ", "70"))
    )
    assert_rows(
        quality.find_near_miss_keys(feed_df, current_df),
        ("7", "s1", 2, "007", "s1"),
        ("PA ", "s1", 1, "pa", "s1"),
    )


def test_cross_sponsor_overwrite_is_reported_only_when_status_differs(spark):
    current_df = make_status_df(
        spark, status_row("a", "claimed"), status_row("b", "unclaimed")
    )
    feed_df = make_feed_df(
        spark,
        *(feed_record(key, "false", delivered_by="s2") for key in "aabc"),
        feed_record("a", "true")
    )
    assert_rows(
        impact.find_cross_sponsor_overwrites(feed_df, current_df),
        ("s2", "a", "s1", "claimed", "unclaimed", 2),
    )


def test_missing_members_are_reported_only_for_sponsors_with_a_delivery(spark):
    current_rows = [
        ("listed", "claimed", None, "s1"),
        ("gone", "unclaimed", None, "s1"),
        ("ended", "terminated", None, "s1"),
    ]
    current_df = make_status_df(
        spark,
        *(status_row(*row) for row in current_rows),
        status_row("silent", "claimed", None, "s2")
    )
    feed_df = make_feed_df(
        spark,
        feed_record("listed", None),
        feed_record("gone", "false", delivered_by="s3"),
    )
    assert_rows(
        impact.find_missing_members(feed_df, current_df).select("platform_id"),
        ("gone",),
    )


def test_blocked_reinstatement_is_reported_when_all_records_are_active(spark):
    current_df = make_status_df(
        spark,
        *(status_row(key, "terminated", NOON) for key in ("newer", "tied", "disputed"))
    )
    feed_rows = [("newer", "false", NOON + TICK), ("tied", "no", NOON)]
    feed_rows += [("disputed", "false", NOON), ("disputed", None, NOON)]
    feed_df = make_feed_df(
        spark,
        *(
            feed_record(key, flag, transaction_date=time)
            for key, flag, time in feed_rows
        )
    )
    blocked_df = impact.find_blocked_reinstatements(feed_df, current_df)
    assert_rows(
        blocked_df.select("platform_id", blocked_df.columns[-1]),
        ("newer", True),
        ("tied", False),
    )


def test_destructive_changes_report_status_or_account_loss(spark):
    accounts = {"account": "u1", "status": "", "nothing": "", "unchanged": "u2"}
    current_df = make_status_df(
        spark,
        *(
            status_row(key, "claimed", cw_user_id=user_id)
            for key, user_id in accounts.items()
        )
    )
    feed_df = make_feed_df(
        spark,
        *(feed_record(*pair) for pair in zip(accounts, ["true", None, "true", "false"]))
    )
    assert_rows(
        impact.find_destructive_changes(feed_df, current_df),
        ("account", "s1", "claimed", "terminated", False, True),
        ("status", "s1", "claimed", None, True, False),
    )


def test_attribute_drift_excludes_members_with_status_change_or_matching_record(spark):
    current_df = make_status_df(
        spark, *(status_row(key, "claimed", member_id="old") for key in "abc")
    )
    feed_rows = [
        ("a", "false", "y"),
        ("a", "false", "x"),
        ("b", "true", "x"),
        ("c", "false", "x"),
        ("c", "false", "old"),
    ]
    feed_df = make_feed_df(
        spark,
        *(
            feed_record(key, flag, member_id=member_id)
            for key, flag, member_id in feed_rows
        )
    )
    assert_rows(
        impact.find_attribute_drift(feed_df, current_df),
        ("a", "s1", "old", None, "x", None),
    )


def test_delivery_is_compared_only_with_previous_delivery(spark):
    first_date, second_date, third_date = (date(2024, 1, day) for day in (1, 8, 22))
    flags_by_date = {
        first_date: {"stays": "false", "pauses": "false", "recovers": "true"},
        second_date: {"stays": "true", "recovers": "True", "joins": None, None: "true"},
        third_date: {"pauses": "true"},
    }
    records = [
        feed_record(key, flag, batch_date=day)
        for day, flags in flags_by_date.items()
        for key, flag in flags.items()
    ]
    assert_rows(
        deliveries.compare_deliveries(make_df(spark, BACKLOG_SCHEMA, records * 2)),
        ("s1", second_date, first_date, 1, 1, 2, 1, 1),
        ("s1", third_date, second_date, 1, 3, 0, 0, 0),
    )


def test_suspicious_write_reports_first_failed_check(spark):
    current_df = make_status_df(
        spark,
        status_row("a", "claimed", NOON, cw_user_uuid="u1"),
        status_row("z", "terminated"),
    )
    cases = [
        (status_row(None, "pending"), "null_key"),
        (status_row("new", "Claimed"), "unknown_status"),
        (status_row("new", "claimed"), "unknown_member"),
        (status_row("z", "unclaimed"), "revives_terminated"),
        (status_row("a", "claimed", NOON - TICK, cw_user_uuid="u2"), "other_account"),
        (status_row("a", "claimed", NOON - TICK, cw_user_uuid=""), "older_than_stored"),
        (status_row("a", "terminated", NOON, cw_user_uuid="u1"), None),
    ]
    writes_df = make_writes_df(
        spark,
        *[{**write, "write_id": write_id} for write_id, (write, _) in enumerate(cases)]
        * 2
    )
    expected = [
        (write_id, problem) for write_id, (_, problem) in enumerate(cases) if problem
    ]
    assert_rows(
        find_suspicious_writes(writes_df, current_df).select("write_id", "problem"),
        *expected
    )
