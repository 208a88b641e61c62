"""Tests for continuous enrollment and payer order, with hand-computed results."""

from datetime import date, datetime, timedelta

from rollkeeper.analytics.coverage import continuous_enrollment, payer_order
from tests.support import (
    row_multiset,
    make_feed_df,
    feed_record,
    status_row,
    make_status_df,
)


def test_continuous_enrollment_allows_one_short_gap(spark):
    def make_alternating_rows(platform_id, *days):
        """Build rows that alternate between claimed and terminated on the given days of January, starting with claimed."""
        times = (datetime(2022, 12, 31, 12) + timedelta(day) for day in days)
        return [
            status_row(platform_id, ("claimed", "terminated")[i % 2], time)
            for i, time in enumerate(times)
        ]

    cases = {
        "all along": ([-400], (31, 0, 0, True)),
        "gap at the limit": ([0, 10, 15], (26, 1, 5, True)),
        "gap too long": ([0, 10, 16], (25, 1, 6, False)),
        "late start": ([4], (28, 1, 3, True)),
        "late start and gap": ([2, 10, 11], (29, 2, 1, False)),
        "left on the last day": ([0, 31], (30, 1, 1, False)),
    }
    rows = [
        row
        for key, (days, _) in cases.items()
        for row in make_alternating_rows(key, *days)
    ]
    history_df = make_status_df(
        spark,
        *rows,
        *make_alternating_rows("left before", -9, 1),
        status_row("undated", "claimed")
    )
    enrollment_df = continuous_enrollment(
        history_df, date(2023, 1, 1), date(2023, 1, 31), allowed_gap_days=5
    )
    assert row_multiset(enrollment_df) == {
        (key, "s1", *expected): 1 for key, (_, expected) in cases.items()
    }


def test_payer_order_ranks_subscriber_coverage_first_then_oldest_coverage(spark):
    start_years = {
        "family since 2021": 2021,
        "family since 2022": 2022,
        "own since 2023": 2023,
    }
    history_rows = [
        status_row("p", "unclaimed", datetime(year, 1, 1), sponsor)
        for sponsor, year in start_years.items()
    ]
    current_rows = [
        status_row("p", "claimed", sponsor_id=sponsor)
        for sponsor in [*start_years, "a sponsor without history"]
    ]
    current_rows += [
        status_row("p", "terminated", sponsor_id="former"),
        status_row("single", "claimed"),
    ]
    current_rows += [
        status_row("", "claimed", sponsor_id=sponsor) for sponsor in start_years
    ]
    feed_df = make_feed_df(
        spark,
        *(
            feed_record("p", "false", sponsor, relationship="self")
            for sponsor in ("own since 2023", "former")
        )
    )

    payers_df = payer_order(
        feed_df,
        make_status_df(spark, *current_rows),
        make_status_df(spark, *history_rows),
    ).orderBy("payer_order")
    assert [(row.sponsor_id, row.coverages) for row in payers_df.collect()] == [
        ("own since 2023", 4),
        ("family since 2021", 4),
        ("family since 2022", 4),
        ("a sponsor without history", 4),
    ]


def test_coverage_start_resets_after_break_in_eligibility(spark):
    jan_2021, feb_2021, dec_2023, jun_2021 = (
        datetime(*year_month, 1)
        for year_month in [(2021, 1), (2021, 2), (2023, 12), (2021, 6)]
    )
    entries_by_sponsor = {
        "resumed": [
            ("claimed", jan_2021),
            ("terminated", feb_2021),
            ("claimed", feb_2021),
            ("unclaimed", dec_2023),
        ],
        "unbroken": [
            ("unclaimed", jun_2021),
            ("claimed", dec_2023),
            ("terminated", None),
        ],
        "was pending": [
            ("claimed", jan_2021),
            ("pending", feb_2021),
            ("claimed", dec_2023),
        ],
    }
    history_rows = [
        status_row("p", *entry, sponsor)
        for sponsor, entries in entries_by_sponsor.items()
        for entry in entries
    ]
    current_rows = [
        status_row("p", "claimed", sponsor_id=sponsor) for sponsor in entries_by_sponsor
    ]
    payers_df = payer_order(
        make_feed_df(spark),
        make_status_df(spark, *current_rows),
        make_status_df(spark, *history_rows),
    )
    assert row_multiset(payers_df, "payer_order", "sponsor_id", "covered_since") == {
        (1, "unbroken", jun_2021): 1,
        (2, "resumed", dec_2023): 1,
        (3, "was pending", dec_2023): 1,
    }
