"""Tests for parsing sponsor feed files. All input lines, valid and malformed, are synthetic."""

import csv
import io
import json
from datetime import datetime

import pytest

from rollkeeper.jobs.intake import ingest_lines
from rollkeeper.schemas import LINE_SCHEMA
from rollkeeper.sources.feed_lines import (
    CSV_HEADER,
    RECORD_FIELDS,
    parse_csv_lines,
    parse_json_lines,
)
from tests.support import row_multiset, make_df

VALUES = [
    "007",
    " a ",
    "null",
    'say "hi"',
    '"',
    '""',
    "a,b",
    ",",
    "back\\",
    "\\N",
    "\t",
    "é😀",
    "#",
    'x"' * 40_000,
]
BAD_TIMES = [
    "2023-02-29 00:00:00",
    "2023-12-31 24:00:00",
    "2023-12-31 23:59:60",
    "2023-12-31",
    "2023-12-31T10:00:00",
    "2023-12-31 10:00:00.5",
    "2023-12-31 10:00:00 ",
    "2023-1-1 10:00:00",
    "0000-01-01 00:00:00",
    "２０２３-12-31 10:00:00",
]


def make_lines_df(spark, lines):
    rows = [
        {"line_id": line_id, "file_name": "drop", "line_text": line}
        for line_id, line in enumerate(lines)
    ]
    return make_df(spark, LINE_SCHEMA, rows)


def parse_lines(spark, parser, lines):
    """Return each line's six field values, or None if it is invalid, omitting lines the parser skips."""
    rows = parser(make_lines_df(spark, lines)).orderBy("line_id").collect()
    assert all(
        row.is_valid or not any(row[field] for field in RECORD_FIELDS) for row in rows
    )
    return [
        tuple(row[field] for field in RECORD_FIELDS) if row.is_valid else None
        for row in rows
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip(spark, quoting):
    records = [
        (value, None, "true", value, value, datetime(2024, 3, 10, 2, 30))
        for value in VALUES
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    assert (
        parse_lines(spark, parse_csv_lines, buffer.getvalue().splitlines()) == records
    )


def test_malformed_csv_lines_are_invalid(spark):
    malformed_lines = [
        "a,b,c,d,e",
        "a,b,c,d,e,,",
        'a,b,c,d,"e,',
        'a,b,c,d"x,e,',
        'a,b,c,"d"x,e,',
        'a,b,c, "d",e,',
        " ",
    ]
    malformed_lines += [f"a,b,c,d,e,{time}" for time in BAD_TIMES] + [
        CSV_HEADER.upper()
    ]
    assert parse_lines(spark, parse_csv_lines, ["", CSV_HEADER, *malformed_lines]) == [
        None
    ] * len(malformed_lines)
    assert (
        parse_lines(spark, parse_csv_lines, [",,,,,", '"","","","","",""'])
        == [(None,) * 6] * 2
    )


@pytest.mark.parametrize("ensure_ascii", [True, False])
def test_json_round_trip(spark, ensure_ascii):
    records = [
        (value, None, "", value, value, datetime(2024, 3, 10, 2, 30))
        for value in VALUES
    ]
    lines = [
        json.dumps(
            dict(zip(RECORD_FIELDS, row)), default=str, ensure_ascii=ensure_ascii
        )
        for row in records
    ]
    assert parse_lines(spark, parse_json_lines, lines) == records


def test_json_numbers_and_booleans_are_parsed_as_strings(spark):
    lines = [
        '{"platform_id":123456789012345678901234567890,"is_terminated":true,"Sponsor_id":"x","x":[{}]}',
        " {} ",
    ]
    assert parse_lines(spark, parse_json_lines, lines) == [
        ("123456789012345678901234567890", None, "true", None, None, None),
        (None,) * 6,
    ]


def test_malformed_json_lines_are_invalid(spark):
    malformed_lines = [
        " ",
        "null",
        "7",
        '"a"',
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{} x",
        '{"a":1,}',
        "{'a':1}",
        '{"a":"b',
    ]
    malformed_lines += [
        json.dumps({"transaction_date": time})
        for time in [*BAD_TIMES, "", 20231231, True]
    ]
    assert parse_lines(spark, parse_json_lines, ["", *malformed_lines]) == [None] * len(
        malformed_lines
    )


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    ingest_lines(
        make_lines_df(spark, ["a,b,c,d,e,", "cut,line"]), "csv", str(tmp_path / "in")
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/in/route={route}")
        for route in ("accepted", "quarantine")
    )
    assert row_multiset(accepted_df, "platform_id") == {("a",): 1}
    assert row_multiset(quarantined_df, "file_name", "line_text") == {
        ("drop", "cut,line"): 1
    }
