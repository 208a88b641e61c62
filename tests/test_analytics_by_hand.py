"""Tests for analytics boundary conditions and ties, using small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from rollkeeper.analytics import billing, census, lifecycle, sponsors, timeline
from rollkeeper.models.forecast import count_monthly_transitions, forecast_members
from rollkeeper.schemas import BACKLOG_SCHEMA
from tests.support import assert_rows, make_df, feed_record, status_row, make_status_df

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset):
    """Return midnight `offset` days after 1 January 2023."""
    return datetime(2023, 1, 1) + timedelta(offset)


def make_history(spark, **members):
    """Build a status history DataFrame from each member's (status, time) pairs."""
    return make_status_df(
        spark,
        *(
            status_row(key, *entry)
            for key, entries in members.items()
            for entry in entries
        ),
    )


def test_periods_merge_repeated_statuses_and_prefer_termination_on_timestamp_tie(spark):
    entries = [
        ("unclaimed", day(0)),
        ("unclaimed", day(1)),
        ("claimed", day(40)),
        ("terminated", day(40)),
    ]
    history_df = make_history(spark, a=[*entries, (None, None)])
    assert_rows(
        timeline.status_periods(history_df),
        ("a", "s1", 1, "unclaimed", day(0), day(40)),
        ("a", "s1", 2, "terminated", day(40), None),
    )
    assert_rows(
        timeline.monthly_transitions(history_df),
        ("s1", JANUARY, True, None, "unclaimed", 1, None),
        ("s1", FEBRUARY, False, "unclaimed", "terminated", 1, 40.0),
    )


def test_flapping_window_is_inclusive(spark):
    def make_flapping_entries(last_time):
        return list(
            zip(
                ["claimed", "terminated"] * 3,
                [day(-9), day(0), day(1), day(2), last_time],
            )
        )

    history_df = make_history(
        spark,
        within=make_flapping_entries(day(60)),
        beyond=make_flapping_entries(day(60) + ONE_MICROSECOND),
    )
    assert_rows(
        timeline.find_flapping_members(history_df, 4, timedelta(60)),
        ("within", "s1", 4, 4, day(60)),
    )


def test_as_of_lookup_is_inclusive_and_flags_only_records_superseded_before_arrival(
    spark,
):
    history_df = make_history(spark, a=[("unclaimed", day(0)), ("claimed", day(31))])
    cases = [
        (day(0) - ONE_MICROSECOND, JANUARY),
        (day(0), FEBRUARY),
        (day(1), MARCH),
        (None, MARCH),
    ]
    records = [
        feed_record("a", "false", transaction_date=time, batch_date=batch_date)
        for time, batch_date in cases
    ]
    as_of_df = timeline.status_as_of(
        make_df(spark, BACKLOG_SCHEMA, records), history_df
    )
    assert_rows(
        as_of_df.select("transaction_date", "status_then", "is_overtaken"),
        (day(0) - ONE_MICROSECOND, None, False),
        (day(0), "unclaimed", False),
        (day(1), "unclaimed", True),
        (None, None, False),
    )


def test_census_uses_end_of_day_and_end_of_month_status(spark):
    history_df = make_history(
        spark,
        last_instant=[("claimed", day(-5)), ("terminated", day(31) - ONE_MICROSECOND)],
        twice=[("claimed", day(29)), ("terminated", day(33)), ("unclaimed", day(54))],
    )
    assert_rows(
        census.count_members_at_month_end(history_df, JANUARY, FEBRUARY),
        ("s1", JANUARY, "terminated", 1),
        ("s1", JANUARY, "claimed", 1),
        ("s1", FEBRUARY, "terminated", 1),
        ("s1", FEBRUARY, "unclaimed", 1),
    )
    assert_rows(
        census.eligible_member_days(history_df, JANUARY, date(2023, 2, 28)),
        ("s1", JANUARY, 30 + 2, 2, 32 / 31),
        ("s1", FEBRUARY, 2 + 5, 1, 0.25),
    )


def test_claim_cohort_windows_are_inclusive(spark):
    claim_times = {
        "a": day(0),
        "b": day(7),
        "c": day(7) + ONE_MICROSECOND,
        "d": day(90),
        "e": day(90) + ONE_MICROSECOND,
        "before": day(-1),
    }
    history_df = make_history(
        spark,
        **{
            key: [("unclaimed", day(0)), ("claimed", time)]
            for key, time in claim_times.items()
        },
    )
    assert_rows(lifecycle.claim_cohorts(history_df), ("s1", JANUARY, 6, 2, 3, 4, 5))


def test_survival_censors_at_the_horizon(spark):
    history_df = make_history(
        spark,
        early=[("claimed", day(0)), ("terminated", day(11) - ONE_MICROSECOND)],
        censored=[("claimed", day(85)), ("terminated", day(100))],
        late=[("claimed", day(0)), ("terminated", day(20))],
        tied=[("claimed", day(0)), ("terminated", day(0))],
    )
    assert_rows(
        lifecycle.coverage_survival(history_df, day(100)),
        ("s1", 10, 4, 1, 0.75),
        ("s1", 20, 2, 1, 0.375),
    )


def test_sponsor_move_window_includes_both_bounds(spark):
    enrollment_times = {
        "at once": day(0),
        "last instant": day(90),
        "too late": day(90) + ONE_MICROSECOND,
        "before": day(0) - ONE_MICROSECOND,
    }
    history_df = make_history(
        spark,
        **{
            key: [("terminated", day(0)), ("claimed", time, "s2")]
            for key, time in enrollment_times.items()
        },
    )
    assert_rows(
        sponsors.sponsor_moves(history_df, timedelta(90)),
        ("at once", "s1", "s2", day(0), day(0)),
        ("last instant", "s1", "s2", day(0), day(90)),
    )


def test_overlap_and_rollup_count_active_members(spark):
    current_df = make_history(
        spark,
        both=[("claimed", None, "s1"), ("unclaimed", None, "s2")],
        left=[("unclaimed", None, "s1"), ("terminated", None, "s2")],
        odd=[("Claimed", None, "s3")],
    )
    assert_rows(sponsors.sponsor_overlap(current_df), ("s1", "s2", 1, 2, 1, 0.5))
    totals_df = sponsors.status_rollup(current_df).filter("grain != 'group'")
    assert_rows(
        totals_df.select("sponsor_id", "members", "n_other", "claim_rate"),
        ("s1", 2, 0, 0.5),
        ("s2", 2, 0, 0.0),
        ("s3", 1, 1, None),
        (None, 5, 1, 1 / 3),
    )


def test_excess_days_span_earliest_termination_notice_to_delivery(spark):
    notices = [
        ("late", day(21)),
        ("late", day(30)),
        ("prompt", day(31)),
        ("ahead", day(40)),
        ("undated", None),
    ]
    records = [
        feed_record(key, "true", batch_date=FEBRUARY, transaction_date=time)
        for key, time in notices
    ]
    records += [
        feed_record(key, "true", batch_date=MARCH, transaction_date=day(0))
        for key in ("late", "unstored")
    ]
    current_df = make_history(spark, **{key: [("claimed",)] for key, _ in notices})
    backlog_df = make_df(spark, BACKLOG_SCHEMA, records)
    assert_rows(
        billing.late_terminations(backlog_df, current_df),
        ("s1", FEBRUARY, 4, 1, 1, 10, 10),
    )


def test_duplicate_memberships_keeps_latest_claim(spark):
    members = [
        ("a", "unclaimed", day(9)),
        ("b", "claimed", None),
        ("c", "claimed", day(1)),
        ("d", "claimed", day(1)),
    ]
    members += [("e", "terminated"), ("f", "claimed", None, "s2")]
    rows = [status_row(*member, member_id="m") for member in members]
    rows += [status_row(key, "claimed", member_id="") for key in "gh"]
    duplicates_df = billing.duplicate_memberships(make_status_df(spark, *rows))
    assert_rows(
        duplicates_df.select("platform_id", "kept_platform_id", "memberships"),
        *((key, "c", 4) for key in "abd"),
    )


def test_forecast_compounds_monthly_transition_rates(spark):
    # Of the four monthly transitions from unclaimed, three stay and one goes to claimed. No other state has observed exits.
    history_df = make_history(
        spark,
        stays=[("unclaimed", day(0))],
        claims=[("unclaimed", day(0)), ("claimed", day(60))],
    )
    current_df = make_history(
        spark, **{f"p{i}": [("unclaimed",)] for i in range(16)}, odd=[(None,)]
    )
    forecast_df = forecast_members(
        current_df, count_monthly_transitions(history_df, JANUARY, MARCH), 2
    ).filter("months_ahead = 2")
    expected = {"unclaimed": 9, "claimed": 7, "terminated": 0, "other": 1}
    assert dict(
        forecast_df.select("state", "expected_members").collect()
    ) == pytest.approx(expected)
