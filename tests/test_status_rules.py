"""Tests for status derivation rules and the current and history rows produced by a status change."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from rollkeeper.operators.rows import (
    Stamp,
    current_rows,
    history_rows,
    select_one_change_per_member,
)
from rollkeeper.operators.status import (
    get_changed_records,
    changed_status,
    derive_status,
)
from rollkeeper.schemas import STATUS_SCHEMA
from tests.support import (
    RUN_TIME,
    row_multiset,
    make_feed_df,
    feed_record,
    status_by_id,
    status_row,
    make_status_df,
)

NO_ROW = "no row"
STORED_STATUSES = [NO_ROW, "claimed", "unclaimed", "terminated", "Claimed", None]
EXPECTED_WHEN_ACTIVE = ["unclaimed", "claimed", "unclaimed", "terminated", None, None]
TRUTH_TABLE = {
    "true": ["terminated"] * 6,
    "TRUE": ["terminated"] * 6,
    "false": EXPECTED_WHEN_ACTIVE,
    "True": EXPECTED_WHEN_ACTIVE,
    " true": EXPECTED_WHEN_ACTIVE,
    "": EXPECTED_WHEN_ACTIVE,
    None: [None] * 6,
}


def stored_rows(spark, stored_by_id):
    return make_status_df(
        spark,
        *(
            status_row(key, status)
            for key, status in stored_by_id.items()
            if status != NO_ROW
        ),
    )


def test_derive_status_matches_truth_table(spark):
    cases = {
        f"{flag!r} {stored!r}": (flag, stored, expected)
        for flag, expected_statuses in TRUTH_TABLE.items()
        for stored, expected in zip(STORED_STATUSES, expected_statuses)
    }
    feed_df = make_feed_df(
        spark, *(feed_record(key, flag) for key, (flag, _, _) in cases.items())
    )
    current_df = stored_rows(
        spark, {key: stored for key, (_, stored, _) in cases.items()}
    )
    assert status_by_id(derive_status(feed_df, current_df)) == {
        key: expected for key, (_, _, expected) in cases.items()
    }


def test_change_set_equals_derived_minus_stored_statuses(spark):
    flag_combinations = [
        flags
        for size in (1, 2, 3)
        for flags in combinations(["true", "false", None], size)
    ]
    cases = {
        f"{flags} {stored!r}": (flags, stored)
        for flags in flag_combinations
        for stored in STORED_STATUSES
    }
    records = [
        feed_record(key, flag)
        for key, (flags, _) in cases.items()
        for flag in flags * 2
    ]
    feed_df = make_feed_df(
        spark,
        *records,
        feed_record(None, "false"),
        feed_record(None, "false"),
        feed_record("a", None, None),
    )
    current_df = stored_rows(spark, {key: stored for key, (_, stored) in cases.items()})

    columns = ["platform_id", "sponsor_id", "status"]
    expected_df = (
        derive_status(feed_df, current_df)
        .select(columns)
        .subtract(current_df.select(columns))
    )
    assert row_multiset(changed_status(feed_df, current_df)) == row_multiset(
        expected_df
    )


def test_each_change_joins_to_all_feed_records_for_member(spark):
    feed_df = make_feed_df(
        spark,
        feed_record("a", "true", member_id="1"),
        feed_record("a", None, member_id="2"),
        feed_record("a", "false", member_id="3"),
        feed_record("unchanged", "false"),
        feed_record(None, "true"),
    )
    changed_df = get_changed_records(
        feed_df, stored_rows(spark, {"a": "claimed", "unchanged": "claimed"})
    )
    expected = Counter(
        ("a", member_id, status)
        for member_id in "123"
        for status in ("terminated", None)
    )
    assert row_multiset(changed_df, "platform_id", "member_id", "status") == expected


def test_selects_highest_priority_status_and_min_member_id_sub_client_pair(spark):
    feed_df = make_feed_df(
        spark,
        feed_record("a", None, member_id=None, sub_client="0"),
        feed_record("a", "false", member_id="m", sub_client=None),
        feed_record("a", "false", member_id="m", sub_client="z"),
        feed_record("a", "true", member_id="n", sub_client="a"),
    )
    selected_df = select_one_change_per_member(
        get_changed_records(feed_df, make_status_df(spark))
    )
    assert row_multiset(selected_df, "status", "member_id", "sub_client") == {
        ("terminated", "m", "z"): 1
    }


def test_audit_columns_come_from_run_for_current_and_from_feed_for_history(spark):
    written_at = datetime(2023, 12, 30, 1, 2, 3, 456)
    feed_df = make_feed_df(
        spark,
        feed_record(
            "a",
            "true",
            created_by="loader",
            cw_user_id="u1",
            transaction_date=written_at,
        ),
    )
    changed_df = get_changed_records(feed_df, make_status_df(spark))
    run_time = datetime(2024, 1, 1, 2, 0, 0, 999_999, timezone(timedelta(hours=2)))
    stamp = Stamp.of("ev'1", run_time)
    audit_columns = ("created_by", "cw_user_id", "event_id", "transaction_date")

    assert (
        current_rows(changed_df, stamp).columns
        == history_rows(changed_df, stamp).columns
        == STATUS_SCHEMA.names
    )
    assert row_multiset(current_rows(changed_df, stamp), *audit_columns) == {
        ("process_engine", "", "ev'1", RUN_TIME): 1
    }
    assert row_multiset(history_rows(changed_df, stamp), *audit_columns) == {
        ("loader", "u1", None, written_at): 1
    }
    default_audit_df = history_rows(changed_df.drop(*audit_columns), stamp)
    assert row_multiset(default_audit_df, *audit_columns) == {
        ("process_engine", "", "ev'1", RUN_TIME): 1
    }


def test_numeric_and_boolean_columns_are_compared_as_strings(spark):
    schema = "platform_id long, sponsor_id int, is_terminated boolean, member_id long, sub_client string"
    feed_df = spark.createDataFrame(
        [(1, 7, False, 5, "g"), (2, 7, False, 5, "g"), (3, 7, True, 5, "g")], schema
    )
    current_df = make_status_df(
        spark,
        *(
            status_row(key, "claimed", sponsor_id="7")
            for key in ("01", "2", "not a number")
        ),
    )
    assert status_by_id(derive_status(feed_df, current_df)) == {
        "1": "unclaimed",
        "2": "claimed",
        "3": "terminated",
    }


@pytest.mark.parametrize("name", ["status", "Status"])
def test_existing_status_column_in_feed_is_replaced(spark, name):
    feed_df = make_feed_df(spark, feed_record("a", "true")).selectExpr(
        f"'claimed' AS {name}", "*"
    )
    derived_df = derive_status(feed_df, make_status_df(spark))
    assert [column.lower() for column in derived_df.columns].count("status") == 1
    assert status_by_id(derived_df) == {"a": "terminated"}


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="is_terminated, sub_client"):
        derive_status(
            make_feed_df(spark).drop("is_terminated", "sub_client"),
            make_status_df(spark),
        )


def test_per_delivery_treats_member_of_another_sponsor_as_new(spark):
    feed_df = make_feed_df(spark, feed_record("a", "false", delivered_by="s2"))
    current_df = stored_rows(spark, {"a": "claimed"})
    assert status_by_id(derive_status(feed_df, current_df)) == {"a": "claimed"}
    assert status_by_id(derive_status(feed_df, current_df, per_delivery=True)) == {
        "a": "unclaimed"
    }
