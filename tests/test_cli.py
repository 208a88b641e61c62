"""End-to-end tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from rollkeeper.catalog import all_queries, sql_statement
from rollkeeper.cli import main
from rollkeeper.sources.tables import Table
from tests.support import assert_matches_sql, run_sql, status_by_id


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command against a store in `tmp_path` and returns its stdout lines."""

    def run(name, *args):
        main([name, "--store", str(tmp_path / "store"), *map(str, args)])
        return capsys.readouterr().out.splitlines()

    return run


def test_import_guarded_nightly_run_export_and_undo(
    spark, command, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"

    def assert_export_matches(query_name):
        command("export", "--output", tmp_path / query_name)
        assert_matches_sql(
            Table(str(tmp_path / query_name)).read(spark),
            data_dir,
            sql_statement(query_name),
        )

    command("import", "--from-current", f"{data_dir}/status_current.parquet")
    assert_export_matches("status_table_copy")
    nightly_args = [
        "--feed",
        f"{data_dir}/member_feed.parquet",
        "--runs",
        f"{data_dir}/sponsor_runs.parquet",
        "--night-id",
        "n1",
    ]
    report = json.loads(
        *command("nightly", *nightly_args, "--termination-limit", 0.3, "--undoable")
    )
    assert report["current_rows"] > 0
    assert_export_matches("guarded_status_job")

    command("undo", "--undo-rows", report["kept"]["undo_rows"], "--run-id", "u1")
    assert_matches_sql(
        Table(str(tmp_path / "store/current")).read(spark),
        data_dir,
        sql_statement("status_table_copy"),
    )


def test_sponsor_command_processes_csv_feed_with_preview(spark, command, tmp_path):
    feed_path = tmp_path / "feed.csv"
    feed_path.write_text(
        "platform_id,sponsor_id,is_terminated,member_id,sub_client\n007,001,TRUE,m,g\n7,001,no,m,g\n"
    )
    table_args = ["--current-format", "orc", "--current-location", tmp_path / "now"]
    sponsor_args = [
        *table_args,
        "--feed",
        feed_path,
        "--feed-format",
        "csv",
        "--feed-option",
        "header=true",
    ]
    sponsor_args += [
        "--sponsor-id",
        "001",
        "--event-id",
        "ev-1",
        "--run-time",
        "2024-01-01T00:00:00",
    ]

    *preview, report = command("sponsor", *sponsor_args, "--preview", 5)
    assert sum("007" in line and "terminated" in line for line in preview) == 2
    assert (json.loads(report)["current_rows"], json.loads(report)["is_repeat"]) == (
        2,
        False,
    )
    assert json.loads(command("sponsor", *sponsor_args)[0])["is_repeat"]

    command("rebuild", *table_args, "--run-id", "r1")
    assert all("/staged/" in path for path in command("unused", *table_args))
    assert status_by_id(spark.read.orc(str(tmp_path / "now"))) == {
        "007": "terminated",
        "7": "unclaimed",
    }


@pytest.mark.parametrize(
    ("name", "definition"),
    [
        ("reinstate", "reinstate_members"),
        ("terminate-omitted", "terminate_omitted_members"),
        ("refresh", "refresh_member_attributes"),
    ],
)
def test_correction_commands_report_written_row_count(
    command, data_root, name, definition
):
    data_dir = f"{data_root}/sf0.001"
    import_args = [
        "--from-current",
        f"{data_dir}/status_current.parquet",
        "--from-history",
        f"{data_dir}/status_history.parquet",
    ]
    command("import", *import_args)
    [report] = command(
        name, "--feed", f"{data_dir}/member_feed.parquet", "--event-id", "fix-1"
    )
    _, expected = run_sql(data_dir, sql_statement(definition))
    assert json.loads(report)["current_rows"] == len(expected) > 0


def test_nightly_run_reports_quarantine_and_extract_matches_sql(
    spark, command, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    output_path = str(tmp_path / "extract")
    command("import", "--from-current", f"{data_dir}/status_current.parquet")
    nightly_args = [
        "--feed",
        f"{data_dir}/member_feed.parquet",
        "--runs",
        f"{data_dir}/sponsor_runs.parquet",
        "--night-id",
        "n1",
    ]
    report = json.loads(*command("nightly", *nightly_args))
    assert (
        spark.read.parquet(report["kept"]["quarantined_records"]).count()
        == report["quarantined_records"]
    )

    command("queue", "--writes", f"{data_dir}/status_writes.parquet", "--run-id", "q1")
    command(
        "extract",
        "--last-sent",
        f"{data_dir}/status_current.parquet",
        "--output",
        output_path,
    )
    assert_matches_sql(
        spark.read.parquet(output_path), data_dir, sql_statement("eligibility_extract")
    )


def test_sponsor_command_requires_event_id(command, capsys):
    with pytest.raises(SystemExit):
        command("sponsor", "--feed", "somewhere", "--sponsor-id", "001")
    assert "--event-id" in capsys.readouterr().err


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"| `{name}` |" not in docs_text] == []


def test_queries_can_be_listed_and_run(spark, data_root, tmp_path, capsys):
    main(["queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())

    data_dir = f"{data_root}/sf0.001"
    output_path = str(tmp_path / "result")
    main(["query", "transition_counts", "--data", data_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), data_dir, sql_statement("transition_counts")
    )
