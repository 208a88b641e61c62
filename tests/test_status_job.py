"""End-to-end tests for the status job: output tables, run reports, validation and restarts."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from rollkeeper.jobs.drills import OutageError, with_outage
from rollkeeper.jobs.status_job import (
    CHANGES,
    QUARANTINED_LINES,
    apply_feed,
    run_id_unless_empty,
    run_feed_job,
    run_file_job,
    run_sponsor_job,
)
from rollkeeper.maintenance.recovery import UNDO_ROWS
from rollkeeper.operators.rows import Stamp
from rollkeeper.operators.status import changed_members, detect_feed_changes
from rollkeeper.schemas import STATUS_SCHEMA
from rollkeeper.sources.feed_lines import CSV_HEADER
from rollkeeper.sources.status_tables import CURRENT, HISTORY, status_store
from rollkeeper.sources.tables import KEYED_APPEND, Table
from tests.support import (
    RUN_TIME,
    row_multiset,
    with_scan_counter,
    make_feed_df,
    get_file_mtimes,
    feed_record,
    status_by_id,
    status_row,
)

STORED_ROWS = [
    status_row("stays", "claimed"),
    status_row("leaves", "claimed"),
    status_row("other", "claimed", None, "s2"),
]
EXPECTED_STATUSES = {
    "stays": "claimed",
    "leaves": "terminated",
    "joins": "unclaimed",
    "other": "claimed",
}
EXPECTED_NEW_HISTORY = {("leaves", "terminated"): 2, ("joins", "unclaimed"): 1}


@pytest.fixture
def feed(spark):
    member_flags = [
        ("stays", "false"),
        ("leaves", "true"),
        ("leaves", "false"),
        ("joins", "false"),
        (None, "true"),
    ]
    return make_feed_df(spark, *(feed_record(*pair) for pair in member_flags))


def get_table_file_mtimes(store):
    return get_file_mtimes(store.tables[CURRENT].location) | get_file_mtimes(
        store.tables[HISTORY].location
    )


def test_run_writes_both_tables_and_reports_counts(new_store, feed):
    store = new_store(STORED_ROWS, by_sponsor=True)
    other_sponsor_files = store.read(CURRENT, "s2").inputFiles()
    result = run_sponsor_job(store, feed, "s1", "ev-1", RUN_TIME)

    assert status_by_id(store.read(CURRENT)) == EXPECTED_STATUSES
    assert (
        row_multiset(store.read(HISTORY), "platform_id", "status")
        == EXPECTED_NEW_HISTORY
    )
    assert store.read(CURRENT, "s2").inputFiles() == other_sponsor_files
    assert result.report == {
        "outcome": "done",
        "feed_rows": 5,
        "stored_rows": 2,
        "derived_rows": 5,
        "changed_members": 2,
        "history_rows": 3,
        "current_rows": 2,
    }


def test_run_time_defaults_to_now_truncated_to_seconds(new_store, feed):
    store = new_store()
    run_feed_job(store, feed, "ev-1")
    [(written_at,)] = row_multiset(store.read(CURRENT), "transaction_date")
    assert written_at.microsecond == 0
    assert abs(
        written_at.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=10)


@pytest.mark.parametrize(
    ("records", "outcome"), [([], "skipped"), ([feed_record("stays", "false")], "done")]
)
def test_run_without_changes_leaves_tables_untouched(
    spark, new_store, records, outcome
):
    store = new_store(STORED_ROWS)
    mtimes_before = get_table_file_mtimes(store)
    result = run_sponsor_job(
        store, make_feed_df(spark, *records), "s1", "ev-1", RUN_TIME
    )
    assert (result.report["outcome"], result.report["stored_rows"]) == (outcome, 2)
    assert get_table_file_mtimes(store) == mtimes_before


def test_empty_feed_does_not_consume_event_id(spark, new_store, feed, tmp_path):
    store = new_store(STORED_ROWS)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        run_sponsor_job(store, make_feed_df(spark), "s1", "ev-1", RUN_TIME).report[
            "outcome"
        ]
        == "skipped"
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert not run_sponsor_job(store, feed, "s1", "ev-1", RUN_TIME).is_repeat
    assert status_by_id(store.read(CURRENT)) == EXPECTED_STATUSES


def test_preview_shows_stored_rows_and_changes_before_writing(new_store, feed, capsys):
    with pytest.raises(OutageError):
        run_sponsor_job(
            with_outage(new_store(STORED_ROWS), HISTORY),
            feed,
            "s1",
            "ev-1",
            RUN_TIME,
            preview_rows=20,
        )
    printed_rows = [
        line.replace(" ", "").split("|")
        for line in capsys.readouterr().out.splitlines()
        if "|s1" in line
    ]
    assert [
        (cells[1], cells[-4 if len(cells) > 5 else -2]) for cells in printed_rows
    ] == [
        ("leaves", "claimed"),
        ("stays", "claimed"),
        ("joins", "unclaimed"),
        ("leaves", "terminated"),
    ]


def test_invalid_arguments_fail_before_writing(new_store, feed, tmp_path):
    store = new_store()
    with pytest.raises(ValueError, match="sponsor_id"):
        run_sponsor_job(store, feed, None, "ev-1")
    with pytest.raises(ValueError, match="sponsor_id, event_id"):
        run_sponsor_job(store, feed, 1, None)
    with pytest.raises(ValueError, match="member_id"):
        run_sponsor_job(store, feed.drop("member_id"), "s1", "ev-1")
    assert not get_file_mtimes(tmp_path)


def test_rejects_duplicate_stored_key_even_if_absent_from_feed(new_store, feed):
    store = new_store(
        [*STORED_ROWS, status_row("twice", "claimed"), status_row("twice", None)]
    )
    mtimes_before = get_table_file_mtimes(store)
    with pytest.raises(ValueError, match="1 key"):
        run_feed_job(store, feed, "ev-1", RUN_TIME)
    assert get_table_file_mtimes(store) == mtimes_before


@pytest.mark.parametrize("closed_table", [HISTORY, CURRENT])
def test_failed_run_commits_nothing_and_restart_is_idempotent(
    spark, new_store, feed, tmp_path, closed_table
):
    store = new_store(STORED_ROWS)
    with pytest.raises(OutageError):
        run_feed_job(with_outage(store, closed_table), feed, "ev-1", RUN_TIME)
    assert store.read(HISTORY).isEmpty()
    assert status_by_id(store.read(CURRENT))["leaves"] == "claimed"

    reopened_store = status_store(spark, str(tmp_path / "store"))
    restart_result = run_feed_job(reopened_store, feed, "ev-1", RUN_TIME)
    assert status_by_id(reopened_store.read(CURRENT)) == EXPECTED_STATUSES
    assert (
        row_multiset(reopened_store.read(HISTORY), "platform_id", "status")
        == EXPECTED_NEW_HISTORY
    )
    assert (
        row_multiset(
            spark.read.parquet(str(tmp_path / "store" / HISTORY)),
            "platform_id",
            "status",
        )
        == EXPECTED_NEW_HISTORY
    )

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_result = run_feed_job(reopened_store, feed, "ev-1", RUN_TIME)
    assert rerun_result.is_repeat and rerun_result.report == restart_result.report
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_file_job_applies_valid_lines_and_quarantines_malformed_lines(
    new_store, tmp_path
):
    # Synthetic input, including deliberately malformed lines.
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"{CSV_HEADER}\r\nleaves,s1,true,m,g,\r\n\r\nEND,1\r\n"
    )
    (input_dir / "b.csv").write_text(
        'joins,s1,false,m,"g,h",2023-12-31 23:59:59\njoins,s1,false,m,"cut'
    )
    store = new_store(STORED_ROWS)
    result = run_file_job(store, str(input_dir), "csv", "ev-1", RUN_TIME)

    assert status_by_id(store.read(CURRENT)) == EXPECTED_STATUSES
    assert row_multiset(result.saved_rows(QUARANTINED_LINES)) == {
        ("a.csv", "END,1"): 1,
        ("b.csv", 'joins,s1,false,m,"cut'): 1,
    }
    assert [
        result.report[name]
        for name in ("read_lines", QUARANTINED_LINES, "history_rows")
    ] == [4, 2, 2]


def test_format_and_location_are_configurable_per_table(spark, feed, tmp_path):
    tables = {
        "current": Table(str(tmp_path / "now"), "orc"),
        "history": Table(str(tmp_path / "past"), "json"),
    }
    store = status_store(spark, str(tmp_path / "store"), **tables)
    run_feed_job(store, feed, "ev-1", RUN_TIME)
    assert status_by_id(store.read(CURRENT)) == {
        "stays": "unclaimed",
        "leaves": "terminated",
        "joins": "unclaimed",
    }
    assert list(tmp_path.glob("now/*.orc")) and list(tmp_path.glob("past/*.json"))


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    ("copies", "hot_members"), [(2, set()), (40, {("stays",), ("leaves",)})]
)
def test_feed_is_scanned_only_for_change_detection_and_join(
    spark, new_store, hot_keys_found, copies, hot_members
):
    records = [
        feed_record("stays", "false"),
        feed_record("leaves", "true"),
        feed_record(None, "true"),
    ] * copies + [feed_record("", None)]
    store, (feed_df, scan_count) = new_store(STORED_ROWS), with_scan_counter(
        make_feed_df(spark, *records)
    )
    result = store.apply(
        "ev-1",
        lambda run: apply_feed(
            run, feed_df, run.read(CURRENT), Stamp.of("ev-1"), undoable=True
        ),
    )

    assert scan_count.value == 2
    [hot_keys] = hot_keys_found
    assert (
        set(row_multiset(feed_df.filter(hot_keys.is_hot()), "platform_id"))
        == hot_members
    )
    assert status_by_id(store.read(CURRENT, "s1")) == {
        "stays": "claimed",
        "leaves": "terminated",
        "": None,
    }
    assert row_multiset(store.read(HISTORY), "platform_id") == {
        ("leaves",): copies,
        ("",): 1,
    }
    assert ("stays",) not in row_multiset(result.saved_rows(UNDO_ROWS), "platform_id")


def test_empty_feed_check_short_circuits_when_first_partition_has_rows(spark):
    spark.sparkContext.setJobGroup("probe", "Looking for a record")
    try:
        assert run_id_unless_empty("run", spark.range(8, numPartitions=8)) == "run"
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("probe")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [1]
    assert (
        run_id_unless_empty("run", spark.range(8, numPartitions=8).filter("id = 7"))
        == "run"
    )
    assert (
        run_id_unless_empty("run", spark.range(8, numPartitions=8).filter("id = 8"))
        is None
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_run_resumes_from_staged_changes_without_count_column(new_store, feed):
    def fail_after_staging_changes(run):
        metrics = {"feed_rows": 5, "stored_rows": 3, "changed_members": 2}
        run.stage(
            CHANGES,
            changed_members(detect_feed_changes(feed, run.read(CURRENT))),
            lambda: metrics,
        )
        raise OutageError("A failure that is made up for the test")

    store = new_store(STORED_ROWS)
    with pytest.raises(OutageError):
        store.apply("status 'ev-1'", fail_after_staging_changes)
    assert (
        "feed_rows"
        not in run_feed_job(store, feed, "ev-1", RUN_TIME).saved_rows(CHANGES).columns
    )
    assert status_by_id(store.read(CURRENT)) == EXPECTED_STATUSES


def keyed_connector():
    """Return a fake database connector that writes one file per row, named by key if the table is keyed."""
    column_names = STATUS_SCHEMA.names

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.folder = Path(options["folder"])

        def read(self, partition):
            for file in self.folder.iterdir():
                yield tuple(
                    json.loads(file.read_text()).get(name) for name in column_names
                )

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(options["folder"])
            self.is_keyed = "keyed" in options

        def write(self, rows):
            for index, row in enumerate(rows):
                file_name = (
                    row.platform_id if self.is_keyed else f"{row.platform_id}-{index}"
                )
                values = {
                    column: row[column]
                    for column in column_names
                    if column != "transaction_date"
                }
                (self.folder / file_name).write_text(json.dumps(values))
            return WriterCommitMessage()

    class Connector(DataSource):
        def schema(self):
            return ", ".join(f"{name} string" for name in column_names)

        def reader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return Connector


def test_connector_tables_are_written_exactly_once_across_restart(
    spark, feed, tmp_path
):
    spark.dataSource.register(keyed_connector())
    for table_name in (CURRENT, HISTORY):
        (tmp_path / table_name).mkdir()
    for row in STORED_ROWS:
        (tmp_path / CURRENT / row["platform_id"]).write_text(json.dumps(row))
    keyed_options = {"folder": str(tmp_path / CURRENT), "keyed": "true"}
    current_table = Table(
        format="Connector", options=keyed_options, upsert=KEYED_APPEND
    )
    history_table = Table(
        format="Connector", options={"folder": str(tmp_path / HISTORY)}
    )
    store = status_store(
        spark, str(tmp_path / "store"), current=current_table, history=history_table
    )

    with pytest.raises(OutageError):
        run_sponsor_job(with_outage(store, CURRENT), feed, "s1", "ev-1", RUN_TIME)
    history_mtimes = get_file_mtimes(tmp_path / HISTORY)
    run_sponsor_job(store, feed, "s1", "ev-1", RUN_TIME)

    assert get_file_mtimes(tmp_path / HISTORY) == history_mtimes
    assert status_by_id(store.read(CURRENT)) == EXPECTED_STATUSES
    assert (
        row_multiset(store.read(HISTORY), "platform_id", "status")
        == EXPECTED_NEW_HISTORY
    )
