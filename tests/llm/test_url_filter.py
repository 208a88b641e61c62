"""Test the point-in-time blocklist on handwritten cases and against brute force. All URLs and entries are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from rollkeeper.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from rollkeeper.schemas import STRING, TIMESTAMP, layout
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows, row_multiset, make_df

ENTRY_SCHEMA = layout(
    pattern=STRING,
    action=STRING,
    listed_at=TIMESTAMP,
    expires_at=TIMESTAMP,
    category=STRING,
)
CAPTURE_SCHEMA = layout(url=STRING, fetched_at=TIMESTAMP)
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset):
    return None if offset is None else datetime(2024, 3, 1, 2, 30) + timedelta(offset)


def table(spark, schema, *rows):
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", day(0)),
        ("a.example", "remove", day(2)),
        ("a.example", "BLOCK", day(4), day(5)),
    ]
    entries += [
        ("https://www.b.example/x/", "allow", day(1)),
        ("b.example/x", "block", day(1), day(2)),
    ]
    entries += [
        ("b.example/x", "block", day(1), day(3)),
        ("c.example", "block", day(1), day(1)),
    ]
    entries += [
        (None, "block", day(0)),
        ("", "block", day(0)),
        ("d.example", "ban", day(0)),
        ("d.example", "block"),
    ]
    assert_rows(
        build_validity_intervals(table(spark, ENTRY_SCHEMA, *entries * 2)).drop(
            "category"
        ),
        ("a.example", "block", day(0), day(2)),
        ("a.example", "block", day(4), day(5)),
        ("b.example/x", "block", day(1), day(3)),
    )


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("bad.example", "block", day(1), day(5)),
        ("bad.example/ok", "allow", day(2), day(3)),
    ]
    entries += [("good.example/a b", "block", day(0)), ("[::1]", "block", day(0))]
    cases = [
        ("http://bad.example", day(1) - ONE_MICROSECOND, False),
        ("http://bad.example", day(1), True),
        ("http://bad.example", day(5) - ONE_MICROSECOND, True),
        ("http://bad.example", day(5), False),
        (" HTTPS://good.example:x@M.Bad.Example.:8080/?q#f", day(1), True),
        ("http://notbad.example/bad.example", day(1), False),
        ("http://www.bad.example/ok/deep?x", day(2), False),
        ("http://www.bad.example/ok/deep?x", day(3), True),
        ("http://bad.example/okay", day(2), True),
        ("http://bad.example/ok/../other", day(2), True),
        ("good.example//./a%20b/c", day(2), True),
        ("http://[::1]:80/%zz", day(2), True),
        (f"http://{'a.' * 5_000}bad.example{'/b' * 50_000}", day(2), True),
        ("http://bad.example", None, False),
        (None, day(2), False),
        ("", day(2), False),
    ] * 2
    captures = with_clashing_columns(
        table(spark, CAPTURE_SCHEMA, *cases)
    ).withColumnRenamed("rate", "blocked")
    result = flag_blocked_captures(captures, table(spark, ENTRY_SCHEMA, *entries))
    assert_rows(result.select("url", "fetched_at", "blocked"), *cases)
    assert row_multiset(result, "row", "_salt") == {("theirs", "theirs"): len(cases)}


@pytest.mark.usefixtures("small_keys_are_hot")
def test_matches_brute_force_with_skewed_host(spark):
    rng = random.Random(4)
    patterns = ["hot.example"] * 6 + [
        "example",
        "m.hot.example",
        "hot.example/a",
        "cold.example",
    ]
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            day(start),
            day(rng.choice([None, start + 2])),
        )
        for start in range(150)
    ]
    patterns_by_url = {
        "hot.example/a/b": ["hot.example/a", "hot.example", "example"],
        "m.hot.example/a": ["m.hot.example", "hot.example", "example"],
        "cold.example": ["cold.example", "example"],
    }

    def classify(url, fetched_at):
        for pattern in patterns_by_url[url]:
            history = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[2] <= fetched_at
            ]
            if (
                history
                and history[-1][1] != "remove"
                and fetched_at < (history[-1][3] or datetime.max)
            ):
                return pattern, history[-1][1] == "block"
        return None, False

    rows = [
        (rng.choice(list(patterns_by_url)), day(rng.randrange(-4, 320) / 2))
        for _ in range(900)
    ]
    result = flag_blocked_captures(
        table(spark, CAPTURE_SCHEMA, *rows), table(spark, ENTRY_SCHEMA, *entries)
    )
    assert_rows(
        result.select("url", "fetched_at", "pattern", "blocked"),
        *((*row, *classify(*row)) for row in rows),
    )


def test_empty_tables(spark):
    captures = table(spark, CAPTURE_SCHEMA, ("a.example", day(1)))
    entries = table(spark, ENTRY_SCHEMA, ("a.example", "block", day(0)))
    assert_rows(
        flag_blocked_captures(captures, entries.limit(0)).select("blocked"), (False,)
    )
    assert flag_blocked_captures(captures.limit(0), entries).isEmpty()
