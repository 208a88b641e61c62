"""Test the all-sponsors job and the write queue, separately and concurrently."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from rollkeeper.audits.deliveries import guard_mass_termination
from rollkeeper.dataset import Dataset
from rollkeeper.jobs.drills import OutageError, with_outage
from rollkeeper.jobs.intake import quarantine_invalid_records
from rollkeeper.jobs.nightly import (
    QUARANTINED_RECORDS,
    RUN_REPORTS,
    run_all_sponsors,
    run_with_queue,
)
from rollkeeper.jobs.queue import (
    KEYLESS_WRITES,
    UNRECORDABLE_WRITES,
    append_writes,
    upsert_writes,
)
from rollkeeper.schemas import RUN_ARGUMENTS_SCHEMA
from rollkeeper.sources.status_tables import CURRENT, HISTORY, create_working_copy
from tests.support import (
    RUN_TIME,
    row_multiset,
    make_feed_df,
    get_file_mtimes,
    make_df,
    feed_record,
    status_by_id,
    status_row,
    make_status_df,
    make_writes_df,
)


def make_runs_df(spark, *sponsor_event_pairs):
    started_at = datetime(2024, 1, 1, 0, 0, 0, 500)
    runs = [
        {"sponsor_id": sponsor, "event_id": event, "started_at": started_at}
        for sponsor, event in sponsor_event_pairs
    ]
    return make_df(spark, RUN_ARGUMENTS_SCHEMA, runs)


@pytest.fixture
def mixed_feed(spark):
    return make_feed_df(
        spark,
        feed_record("sound", "false"),
        feed_record(None, "false"),
        feed_record("foreign", "false", "s2", delivered_by="s1"),
        feed_record("no event", "true", "s2"),
        feed_record("no run", "true", "s4"),
    )


def test_invalid_records_are_quarantined_with_reason(spark, new_store, mixed_feed):
    store = new_store([status_row("foreign", "claimed", sponsor_id="s2")])
    result = run_all_sponsors(
        store,
        mixed_feed,
        make_runs_df(spark, ("s1", "e1"), ("s2", None), ("s3", "e3")),
        "night",
    )

    assert row_multiset(
        store.read(CURRENT), "platform_id", "status", "event_id", "transaction_date"
    ) == {
        ("sound", "unclaimed", "e1", RUN_TIME): 1,
        ("foreign", "claimed", None, None): 1,
    }
    assert dict(
        result.saved_rows(QUARANTINED_RECORDS).select("platform_id", "reason").collect()
    ) == {
        None: "null_key",
        "foreign": "other_sponsor",
        "no event": "no_valid_run",
        "no run": "no_valid_run",
    }
    assert row_multiset(result.saved_rows(RUN_REPORTS)) == Counter(
        [
            ("s1", "e1", "done", 3, 2, 1, 1),
            ("s2", None, "failed", 1, 1, 0, 0),
            ("s3", "e3", "skipped", 0, 0, 0, 0),
        ]
    )


def test_mass_termination_revealed_by_cleansing_is_held(spark, new_store):
    store = new_store(
        [
            status_row("a", "claimed"),
            *(status_row(platform_id, "claimed", None, "s2") for platform_id in "bcde"),
        ]
    )
    feed_df = make_feed_df(
        spark,
        feed_record("a", "Yes"),
        feed_record("new", "false"),
        feed_record("b", "Yes", "s2"),
    )
    runs_df = make_runs_df(spark, ("s1", "e1"), ("s2", "e2"))
    result = run_all_sponsors(
        store, feed_df, runs_df, "night", mend=True, termination_limit=0.25
    )

    assert status_by_id(store.read(CURRENT).filter("status != 'claimed'")) == {
        "b": "terminated"
    }
    assert row_multiset(result.saved_rows(RUN_REPORTS), "sponsor_id", "outcome") == {
        ("s1", "held"): 1,
        ("s2", "done"): 1,
    }
    assert (result.report["mended_records"], result.report["held_sponsors"]) == (2, 1)

    held_df = spark.read.parquet(result.kept_folders()[QUARANTINED_RECORDS])
    assert row_multiset(held_df, "reason") == {("held",): 2}
    run_all_sponsors(store, held_df, runs_df, "released by hand")
    assert status_by_id(store.read(CURRENT, "s1")) == {
        "a": "terminated",
        "new": "unclaimed",
    }


@pytest.mark.parametrize(
    "safeguards",
    [{}, {"termination_limit": 0.3}, {"termination_limit": 0.3, "mend": True}],
)
def test_raw_feed_is_scanned_at_most_twice(spark, odd_dir, safeguards):
    data = Dataset(spark, odd_dir)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        yield from batches
        scan_count.add(1)

    feed_df = data.feed.coalesce(1).mapInArrow(count_scans, data.feed.schema)
    run_all_sponsors(
        create_working_copy(spark, current=data.current),
        feed_df,
        data.runs,
        "night",
        **safeguards
    )
    assert 1 <= scan_count.value <= 2


def test_multiple_runs_for_one_sponsor_are_rejected(
    spark, new_store, mixed_feed, tmp_path
):
    with pytest.raises(ValueError, match="'s1' needs an id and exactly one run"):
        run_all_sponsors(
            new_store(),
            mixed_feed,
            make_runs_df(spark, ("s1", "e1"), ("s1", "e2")),
            "night",
        )
    assert not get_file_mtimes(tmp_path)


def test_validation_preserves_all_records(mixed_feed, tmp_path):
    routed_df = quarantine_invalid_records(mixed_feed, str(tmp_path / "screened"))
    assert row_multiset(routed_df, *mixed_feed.columns) == row_multiset(mixed_feed)
    assert row_multiset(routed_df, "route") == {("accepted",): 3, ("quarantine",): 2}


def test_mass_termination_guard_holds_entire_delivery_and_releases_others(
    spark, tmp_path
):
    current_df = make_status_df(
        spark,
        status_row("a", "claimed"),
        *(status_row(key, "claimed", None, "s2") for key in "ab")
    )
    suspect_records = [
        feed_record("a", "true"),
        feed_record(None, "false"),
        feed_record("b", "true", "s2", delivered_by="s1"),
    ]
    other_records = [
        feed_record("a", "true", "s2"),
        feed_record("a", "true", "s2"),
        feed_record("a", "true", "nothing stored"),
    ]
    result = guard_mass_termination(
        make_feed_df(spark, *suspect_records, *other_records),
        current_df,
        0.5,
        str(tmp_path / "guarded"),
    )

    assert row_multiset(result.verdicts) == {
        ("s1", 1, 1, 1.0, True): 1,
        ("s2", 2, 1, 0.5, False): 1,
    }
    assert row_multiset(result.held) == row_multiset(
        make_feed_df(spark, *suspect_records)
    )
    assert row_multiset(result.released) == row_multiset(
        make_feed_df(spark, *other_records)
    )


def test_concurrent_writes_match_sequential_writes(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    concurrent_store, sequential_store = (
        create_working_copy(spark, by_sponsor=True, current=data.current)
        for _ in range(2)
    )
    results = run_with_queue(
        concurrent_store, data.feed, data.runs, data.writes, "night"
    )
    append_writes(sequential_store, data.writes, "night")
    run_all_sponsors(sequential_store, data.feed, data.runs, "night")
    upsert_writes(sequential_store, data.writes, "night")

    for table in (CURRENT, HISTORY):
        assert row_multiset(concurrent_store.read(table)) == row_multiset(
            sequential_store.read(table)
        )
    assert sum(bool(result.report.get("current_rows")) for result in results) > 2


def test_concurrent_jobs_require_partitioning_by_sponsor(spark, new_store):
    with pytest.raises(ValueError, match="laid out by sponsor"):
        run_with_queue(
            new_store(by_sponsor=False),
            make_feed_df(spark),
            make_runs_df(spark),
            make_writes_df(spark),
            "night",
        )


def test_queued_claim_survives_nightly_job_restart(spark, new_store):
    store = new_store([status_row("a", "unclaimed")])
    runs_df = make_runs_df(spark, ("s1", "e1"))
    feed_df = make_feed_df(spark, feed_record("a", None))
    claim_df = make_writes_df(
        spark, status_row("a", "claimed", write_id=1, event_id="portal-1")
    )
    failing_feed_df = feed_df.filter(
        raise_error("A failure that is made up for the test").isNull()
    )
    with pytest.raises(PySparkException, match="made up"):
        run_with_queue(store, failing_feed_df, runs_df, claim_df, "night", groups=1)
    assert status_by_id(store.read(HISTORY)) == {"a": "claimed"}

    job_result, upsert_result, append_result = run_with_queue(
        store, feed_df, runs_df, claim_df, "night", groups=1
    )
    assert (
        job_result.report["current_rows"] == upsert_result.report["current_rows"] == 1
        and append_result.is_repeat
    )
    assert status_by_id(store.read(CURRENT)) == {"a": "claimed"}


@pytest.fixture
def queued(spark):
    return make_writes_df(
        spark,
        status_row("a", "terminated", write_id=1, event_id="e1"),
        status_row("a", "claimed", write_id=2, event_id="e1"),
        status_row("a", "claimed", write_id=2, event_id="e1"),
        status_row("b", None, write_id=3, event_id="known"),
        status_row("c", "claimed", write_id=4),
        status_row(None, "claimed", write_id=5, event_id="e5"),
    )


def test_upsert_reports_inserted_replaced_and_quarantined_rows(new_store, queued):
    store = new_store([status_row("a", "unclaimed"), status_row("z", "unclaimed")])
    with pytest.raises(OutageError):
        upsert_writes(with_outage(store, CURRENT), queued, "batch")
    assert status_by_id(store.read(CURRENT)) == {"a": "unclaimed", "z": "unclaimed"}

    result = upsert_writes(store, queued, "batch")
    assert status_by_id(store.read(CURRENT)) == {
        "a": "claimed",
        "b": None,
        "c": "claimed",
        "z": "unclaimed",
    }
    assert (result.report["inserted_rows"], result.report["replaced_rows"]) == (2, 1)
    assert row_multiset(result.saved_rows(KEYLESS_WRITES), "write_id") == {(5,): 1}


def test_redelivered_events_are_not_appended_to_history(new_store, queued):
    store = new_store(history=[status_row("z", "claimed", event_id="known")])
    first_result = append_writes(store, queued, "first")
    assert row_multiset(first_result.written_rows(HISTORY), "status") == {
        ("terminated",): 1,
        ("claimed",): 1,
    }
    assert row_multiset(first_result.saved_rows(UNRECORDABLE_WRITES), "write_id") == {
        (4,): 1,
        (5,): 1,
    }

    mtimes = get_file_mtimes(store.tables[HISTORY].location)
    assert append_writes(store, queued, "second").report["history_rows"] == 0
    assert get_file_mtimes(store.tables[HISTORY].location) == mtimes
