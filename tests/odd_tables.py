"""Generate small test datasets with ties, nulls, duplicates and boundary cases.

All data, including the malformed CSV and JSON lines, is synthetic. Values are drawn from
short lists so that rows collide and exercise every conflict resolution rule.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from rollkeeper.schemas import ACCOUNT_COLUMNS
from rollkeeper.sources.feed_lines import CSV_HEADER, RECORD_FIELDS
from tests.support import TABLE_SCHEMAS, arrow_table

HOT_KEY = {"platform_id": "000000", "sponsor_id": "001"}
SPONSORS = [
    "001",
    "001",
    "01",
    "1",
    "o'brel-02",
    "Tavo/7",
    "tavo/7",
    "",
    " 01",
    "z=4%20",
    "\U0001f600",
    "～",
]
PLATFORM_IDS = ["", " ", "0", "007", "7", " 7 ", "P1", "p1", "É", "é", "é", "null"] + [
    f"p{n}" for n in range(25)
]
FLAGS = [
    "true",
    "TRUE",
    "false",
    "false",
    "false",
    "FALSE",
    "True",
    " true",
    "Y",
    "1",
    "",
    "ｔｒｕｅ",
    None,
    None,
]
STATUSES = ["claimed", "unclaimed", "terminated"] * 3 + ["pending", "Claimed", "", None]
TEXTS = [None, "", " ", "a", "a ", "B", "\U0001f600", "～", 'x,"y"', "back\\slash"]
BATCH_DATES = [date(2024, 1, 8) + timedelta(weeks=week) for week in range(5)]

# Query cutoffs and range boundaries, plus a timestamp in New York's daylight saving gap.
ANCHOR_TIMES = [
    datetime(2021, 1, 1),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 1),
]
NEW_YEAR = datetime(2024, 1, 1)
DAY_OFFSETS = [-90, -60, -30, -7, -1, 0, 0, 0, 1, 7, 14, 30, 60, 90]

MALFORMED_CSV = [
    "",
    CSV_HEADER,
    "END OF FILE,3",
    'p1,001,true,"unclosed,g,',
    'p1,001,true,stray"quote,g,',
    'p1,001,true,"closed"early,g,',
    "p1,001,true,m,g,2023-12-31 10:00:00,extra",
    "p1,001,true,m,g,2023-02-30 10:00:00",
    "p1,001,true,m,g,2023-12-31T10:00:00",
    "p1,001,true,m,g,2023-1-1 10:00:00",
]
MALFORMED_JSON = [
    "",
    "null",
    "7",
    "[{}]",
    "{} {}",
    '{"platform_id":"p',
    '{"transaction_date":20231231}',
    "{'a':1}",
]


def write_data_folder(folder, **tables):
    """Write every table as Parquet and return the folder path. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed):
    """Generate rows for every table. One hot key accounts for about a third of the feed, history and write rows."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_time(anchors):
        jitter = timedelta(microseconds=pick([-1, 0, 0, 0, 1, 40_000_000_001]))
        return (
            None
            if rng.random() < 0.08
            else pick(anchors) + timedelta(pick(DAY_OFFSETS)) + jitter
        )

    def make_key(nullable):
        if rng.random() < 1 / 3:
            return HOT_KEY
        nulls = [None] if nullable else []
        return {
            "platform_id": pick(PLATFORM_IDS + nulls * 2),
            "sponsor_id": pick(SPONSORS + nulls),
        }

    def make_attributes():
        texts = {
            name: pick(TEXTS) for name in ("created_by", "solr_query", "sub_client")
        }
        accounts = {
            name: pick([None, "", "", "", f"u{rng.randrange(3000)}"])
            for name in ACCOUNT_COLUMNS
        }
        ids = {
            "event_id": pick([None, "", f"e{rng.randrange(900)}"]),
            "member_id": pick(TEXTS[:6]),
        }
        return texts | accounts | ids

    def make_status_row(nullable=False, anchors=(*ANCHOR_TIMES, NEW_YEAR)):
        return (
            make_key(nullable)
            | make_attributes()
            | {"status": pick(STATUSES), "transaction_date": make_time(anchors)}
        )

    def make_record():
        member_key = make_key(nullable=True)
        use_random_sender = member_key["sponsor_id"] is None or rng.random() < 0.1
        return (
            member_key
            | make_attributes()
            | {
                "is_terminated": pick(FLAGS),
                "transaction_date": make_time([NEW_YEAR]),
                "relationship": pick(["self", "spouse", None]),
                "plan_code": pick(["STD", "PLUS", None]),
                "birth_date": pick([None, date(1900, 1, 1), date(1980, 5, 17)]),
                "remarks": pick([None, "", "two\nlines", "x" * 3000 + pick("yz")]),
                "delivered_by": (
                    pick(SPONSORS) if use_random_sender else member_key["sponsor_id"]
                ),
            }
        )

    def make_file_fields():
        fields = make_record()
        timestamp = fields["transaction_date"]
        return {name: fields[name] for name in RECORD_FIELDS} | {
            "transaction_date": timestamp and f"{timestamp:%F %T}"
        }

    def make_csv_line():
        texts = (value or "" for value in make_file_fields().values())
        return ",".join(
            '"{}"'.format(t.replace('"', '""')) if '"' in t or pick([0, 1]) else t
            for t in texts
        )

    def make_json_line():
        overrides = pick(
            [
                {},
                {"is_terminated": pick([True, False])},
                {"platform_id": 7},
                {"more": {"a": [1]}},
            ]
        )
        return json.dumps(
            make_file_fields() | overrides, ensure_ascii=pick([True, False])
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    def make_line_rows(lines):
        return [
            {"line_id": n, "file_name": f"drop-{n // 50}", "line_text": text}
            for n, text in enumerate(lines)
        ]

    status_by_key = {
        (row["platform_id"], row["sponsor_id"]): row
        for row in (make_status_row() for _ in range(500))
    }
    backlog = [
        row | {"batch_date": pick(BATCH_DATES)}
        for row in add_duplicates([make_record() for _ in range(1500)])
    ]
    writes = [
        make_status_row(True, [NEW_YEAR]) | {"write_id": n - 50} for n in range(500)
    ]
    runs = [
        {
            "sponsor_id": sponsor,
            "event_id": f"run-{n}" if n % 4 else None,
            "started_at": make_time(ANCHOR_TIMES) or NEW_YEAR,
        }
        for n, sponsor in enumerate([*sorted(set(SPONSORS))[:-1], "idle"])
    ]
    return {
        "member_feed": add_duplicates([make_record() for _ in range(700)]),
        "feed_backlog": [
            row
            for row in backlog
            if (row["delivered_by"], row["batch_date"]) != ("01", BATCH_DATES[2])
        ],
        "status_current": list(status_by_key.values()),
        "status_history": add_duplicates([make_status_row() for _ in range(2000)]),
        "status_writes": add_duplicates(writes),
        "sponsor_runs": runs,
        "feed_csv_lines": make_line_rows(
            MALFORMED_CSV + add_duplicates([make_csv_line() for _ in range(300)])
        ),
        "feed_json_lines": make_line_rows(
            MALFORMED_JSON + add_duplicates([make_json_line() for _ in range(300)])
        ),
    }
