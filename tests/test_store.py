"""Tests for file-backed tables: round trips, visibility to readers and concurrent writes."""

import uuid
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from rollkeeper.maintenance.housekeeping import list_unused_folders
from rollkeeper.schemas import STATUS_COLUMNS
from rollkeeper.sources.folders import Folder
from rollkeeper.sources.status_tables import (
    CURRENT,
    HISTORY,
    import_tables,
    status_store,
)
from rollkeeper.sources.tables import (
    BY_SPONSOR,
    KEYED_APPEND,
    MERGE,
    Table,
    TableError,
    copy_and_verify,
)
from tests.support import (
    row_multiset,
    get_file_mtimes,
    plan_text,
    status_by_id,
    status_row,
    make_status_df,
)

# File formats that Spark supports without additional packages.
BUILT_IN_FORMATS = ["parquet", "orc", "json", "xml", "csv"]

SPONSORS = [
    "001",
    "01",
    "1",
    "1e3",
    "",
    " ",
    "o'brel",
    "Tavo/7",
    "tavo/7",
    "a=b%20",
    "é",
    "x' OR '1'='1",
]
EDGE_CASE_ROWS = [
    status_row(
        "p",
        "",
        datetime(2023, 3, 12, 2, 30, 0, 1),
        sponsor,
        sub_client=' a,"b"\n\\ ',
        member_id="null",
    )
    for sponsor in SPONSORS
]


def write_statuses(spark, store, run_id, table=CURRENT, **statuses):
    df = make_status_df(
        spark, *(status_row(key, status) for key, status in statuses.items())
    )
    return store.apply(run_id, lambda run: run.add(table, df))


@pytest.mark.parametrize("file_format", BUILT_IN_FORMATS)
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    df = make_status_df(spark, *EDGE_CASE_ROWS)
    assert row_multiset(
        copy_and_verify(df, Table(str(tmp_path / "copy"), file_format))
    ) == row_multiset(df)


def test_read_by_sponsor_scans_only_its_partition(spark, tmp_path):
    table = Table(str(tmp_path / "copy"), division=BY_SPONSOR)
    assert row_multiset(
        copy_and_verify(make_status_df(spark, *EDGE_CASE_ROWS), table)
    ) == row_multiset(make_status_df(spark, *EDGE_CASE_ROWS))
    for sponsor in SPONSORS:
        sponsor_df = table.read(spark, sponsor)
        assert row_multiset(sponsor_df, "sponsor_id") == {(sponsor,): 1}
        assert len(sponsor_df.inputFiles()) == 1
    assert table.read(spark, "unknown").isEmpty()


def test_externally_partitioned_table_preserves_string_ids(spark, tmp_path):
    df = make_status_df(
        spark,
        *(status_row("p", "claimed", sponsor_id=sponsor) for sponsor in ("001", "1")),
    )
    df.write.partitionBy("sponsor_id").parquet(str(tmp_path / "table"))
    loaded_df = Table(str(tmp_path / "table")).read(spark, "001")
    assert loaded_df.columns == df.columns
    assert row_multiset(loaded_df, "sponsor_id") == {("001",): 1}


def test_existing_table_keeps_its_partition_layout(spark, new_store):
    new_store(
        [status_row("a", "claimed"), status_row("b", "claimed")], by_sponsor=False
    )
    write_statuses(spark, new_store(by_sponsor=True), "second", b="terminated")
    for by_sponsor in (True, False):
        store = new_store(by_sponsor=by_sponsor)
        assert status_by_id(store.read(CURRENT, "s1")) == {
            "a": "claimed",
            "b": "terminated",
        }
        assert store.read(CURRENT, "s2").isEmpty()


def test_upserts_keep_latest_row_per_key_without_merge_on_read(spark, new_store):
    store = new_store([status_row("a", "unclaimed"), status_row("b", "unclaimed")])
    write_statuses(spark, store, "second", a="claimed", c="unclaimed")
    write_statuses(spark, store, "third", a=None)
    for df in (store.read(CURRENT), spark.read.parquet(store.tables[CURRENT].location)):
        assert status_by_id(df) == {"a": None, "b": "unclaimed", "c": "unclaimed"}
        assert "Join" not in plan_text(df) and "Exchange" not in plan_text(df)


def test_upsert_reads_only_affected_sponsor_partitions(spark, new_store):
    store = new_store(
        [status_row("a", "unclaimed"), status_row("a", "unclaimed", sponsor_id="s2")]
    )
    [other_sponsor_file] = (
        Path(urlparse(uri).path) for uri in store.read(CURRENT, "s2").inputFiles()
    )
    # Deliberately corrupt the file so that any attempt to scan it fails.
    other_sponsor_file.write_bytes(b"not Parquet")
    write_statuses(spark, store, "second", a="claimed")
    assert status_by_id(store.read(CURRENT, "s1")) == {"a": "claimed"}
    assert other_sponsor_file.read_bytes() == b"not Parquet"


@pytest.mark.parametrize(
    ("file_format", "partitions"),
    [
        *((name, []) for name in BUILT_IN_FORMATS),
        ("parquet", ["sponsor_id"]),
        ("parquet", ["status", "sponsor_id"]),
    ],
)
def test_existing_table_is_upserted_in_place(spark, tmp_path, file_format, partitions):
    initial_df = make_status_df(
        spark,
        status_row("a", "claimed"),
        status_row("b", "claimed", sponsor_id="o'b/=2"),
    )
    table = Table(str(tmp_path / "theirs"), file_format)
    Table(table.location, file_format, partitions=partitions).create(initial_df)
    original_files = {file.name for file in get_file_mtimes(table.location)}

    write_statuses(
        spark,
        status_store(spark, str(tmp_path / "store"), current=table),
        "first",
        a="terminated",
        c="unclaimed",
    )
    assert status_by_id(table.read(spark)) == {
        "a": "terminated",
        "b": "claimed",
        "c": "unclaimed",
    }
    assert Folder(spark, table.location).partition_columns() == partitions
    assert original_files <= {file.name for file in get_file_mtimes(tmp_path)}


def test_replaced_files_are_deleted_unless_written_externally(
    spark, new_store, tmp_path
):
    store = new_store([status_row("a", "unclaimed")], by_sponsor=False)
    write_statuses(spark, store, "second", a="claimed")
    assert not list(tmp_path.glob("store/_current.replaced/*"))

    (tmp_path / "store" / CURRENT / "_their_notes").touch()
    write_statuses(spark, store, "third", a="terminated")
    assert [
        file.name for file in get_file_mtimes(tmp_path / "store/_current.replaced")
    ] == ["_their_notes"]


@pytest.fixture
def catalog_table(spark, tmp_path):
    """Yield a factory that saves one claimed member as a catalog table using a configurable writer."""
    table_name = f"members_{uuid.uuid4().hex}"

    def create_table(make_writer=lambda df: df.write):
        make_writer(make_status_df(spark, status_row("a", "claimed"))).saveAsTable(
            table_name, path=str(tmp_path / table_name)
        )
        return table_name

    yield create_table
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@pytest.mark.parametrize(
    "prepare",
    [
        lambda df: df.write,
        lambda df: df.write.partitionBy("sponsor_id"),
        lambda df: df.write.format("csv"),
    ],
    ids=["plain", "partitioned", "csv"],
)
def test_catalog_table_is_upserted_by_name(spark, tmp_path, catalog_table, prepare):
    table_name = catalog_table(prepare)
    store = status_store(
        spark, str(tmp_path / "store"), current=Table.named("default", table_name)
    )
    new_members = [
        status_row("b2", "new", sponsor_id="2"),
        status_row("c", "new", sponsor_id=""),
    ]
    updates_df = make_status_df(spark, status_row("a", "terminated"), *new_members)
    for run_id in ("first", "second"):
        store.apply(run_id, lambda run: run.add(CURRENT, updates_df))
        assert status_by_id(spark.table(table_name)) == {
            "a": "terminated",
            "b2": "new",
            "c": "new",
        }


@pytest.mark.parametrize(
    ("prepare", "mode", "problem"),
    [
        (lambda df: df.write.bucketBy(2, "platform_id"), None, "can't be upserted"),
        (
            lambda df: df.write.bucketBy(2, "platform_id"),
            MERGE,
            "doesn't support MERGE",
        ),
        (lambda df: df.write, KEYED_APPEND, "can't be upserted"),
        (lambda df: df.withColumn("theirs", lit(1)).write, None, "layout in: theirs"),
    ],
    ids=["bucketed", "no merge", "append to files", "extra column"],
)
def test_table_without_upsert_support_is_rejected_before_writing(
    spark, tmp_path, catalog_table, prepare, mode, problem
):
    current_table = Table.named("default", catalog_table(prepare), upsert=mode)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(TableError, match=problem):
        write_statuses(
            spark,
            status_store(spark, str(tmp_path / "store"), current=current_table),
            "first",
            HISTORY,
            a="terminated",
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_connector_requires_explicit_upsert_mode(spark, tmp_path):
    with pytest.raises(TableError, match="can't be upserted"):
        write_statuses(
            spark,
            status_store(spark, str(tmp_path), current=Table(format="jdbc")),
            "first",
            a="terminated",
        )
    assert not get_file_mtimes(tmp_path)


def test_table_location_must_not_contain_journal(spark, tmp_path):
    with pytest.raises(TableError, match="must lie outside"):
        write_statuses(
            spark,
            status_store(spark, str(tmp_path), current=Table(str(tmp_path))),
            "first",
            a="terminated",
        )
    assert not get_file_mtimes(tmp_path)


def test_read_pushes_down_filters_and_errors_include_table_name(
    spark, catalog_table, tmp_path
):
    table_name = catalog_table()
    for table in (
        Table.named("default", table_name, schema=None),
        Table(str(tmp_path / table_name), schema=None),
    ):
        assert table.read(spark).columns == list(STATUS_COLUMNS)
        assert "EqualTo(status,claimed)" in plan_text(
            table.read(spark, where=col("status") == "claimed")
        )
        assert table.read(spark, where="created_by != 'anybody'").isEmpty()
        with pytest.raises(TableError, match=f"{table_name}.*colour"):
            table.read(spark, where=col("colour") == "red")
    for missing_table in (
        Table.named("default", "nowhere"),
        Table(str(tmp_path / "nowhere")),
    ):
        with pytest.raises(TableError, match="Could not load .*nowhere.*NOT_FOUND"):
            missing_table.read(spark)


def test_failed_run_does_not_commit_staged_writes(spark, new_store, tmp_path):
    store = new_store([status_row("a", "claimed")])

    def replace_then_interrupt(run):
        run.replace(CURRENT, make_status_df(spark, status_row("b", "claimed")))
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.apply("stopped", replace_then_interrupt)
    assert status_by_id(store.read(CURRENT)) == {"a": "claimed"}
    [orphaned_dir] = list_unused_folders(store)
    assert status_by_id(Table(orphaned_dir).read(spark)) == {"b": "claimed"}


@pytest.mark.parametrize("renames_before_the_stop", range(4))
def test_commit_interrupted_during_renames_completes_on_next_access(
    spark, new_store, monkeypatch, renames_before_the_stop
):
    store = new_store([status_row("a", "claimed")])
    original_move = Folder.move
    allowed_moves = iter(range(renames_before_the_stop))
    df = make_status_df(spark, status_row("a", "terminated"))

    def failing_move(*args):
        if next(allowed_moves, None) is None:
            raise OSError("A failure that is made up for the test")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "move", failing_move)
        store.apply("stopped", lambda run: run.add_all({CURRENT: df, HISTORY: df}))

    reopened_store = new_store()
    assert (
        row_multiset(reopened_store.read(CURRENT))
        == row_multiset(reopened_store.read(HISTORY))
        == row_multiset(df)
    )
    assert reopened_store.apply("stopped", None).is_repeat


def test_run_does_not_overwrite_concurrent_writes(spark, new_store):
    store = new_store([status_row("a", "unclaimed")], [status_row("old", "claimed")])

    def upsert(run):
        run.add(CURRENT, make_status_df(spark, status_row("a", "terminated")))
        write_statuses(spark, store, "portal", b="claimed")

    def rewrite(run):
        history_df = run.read_to_replace(HISTORY)
        write_statuses(spark, store, "append", HISTORY, new="claimed")
        run.replace(HISTORY, history_df)

    for operation in (upsert, rewrite):
        with pytest.raises(TableError, match="changed during the run"):
            store.apply(operation.__name__, operation)
    assert status_by_id(store.read(HISTORY)) == {"old": "claimed", "new": "claimed"}
    store.apply("upsert", upsert)
    assert status_by_id(store.read(CURRENT)) == {"a": "terminated", "b": "claimed"}


def test_new_store_reads_existing_table_files(spark, tmp_path):
    make_status_df(spark, status_row("a", "claimed")).write.parquet(
        str(tmp_path / CURRENT)
    )
    assert status_by_id(status_store(spark, str(tmp_path)).read(CURRENT, "s1")) == {
        "a": "claimed"
    }


def test_import_requires_new_store(spark, new_store):
    store = new_store()
    write_statuses(spark, store, "first", a="claimed")
    with pytest.raises(ValueError, match="in use"):
        import_tables(store, current=make_status_df(spark, status_row("b", "claimed")))


def test_claim_record_is_first_writer_wins(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.claim_record("name", {"writer": 1}) == {"writer": 1}
    assert folder.claim_record("name", {"writer": 2}) == {"writer": 1}
