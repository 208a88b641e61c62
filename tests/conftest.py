import os

import pytest

from rollkeeper.plans.hot_keys import MIN_ROWS_SETTING, HotKeys
from rollkeeper.session import build_session
from rollkeeper.sources.status_tables import import_tables, status_store
from tests.odd_tables import generate_edge_case_tables, write_data_folder
from tests.support import session_settings, make_status_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # A time zone with daylight saving time exposes any step that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Query plans must also split hot keys under Spark's default setting.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.driver.memory": "4g",
        # With tables this small, runtime is dominated by repeatedly compiling and explaining the same plans.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Use four cores and allow two attempts per task.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_keys_are_hot(spark):
    """Force large-table plans on small tables by lowering the hot key threshold and disabling auto-broadcast."""
    with session_settings(
        spark, {MIN_ROWS_SETTING: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def hot_keys_found(monkeypatch):
    """Record the result of each ``HotKeys.find`` call during the test, in order."""
    results, original_find = [], HotKeys.find

    def find_spy(*args):
        results.append(original_find(*args))
        return results[-1]

    monkeypatch.setattr(HotKeys, "find", find_spy)
    return results


@pytest.fixture
def new_store(spark, tmp_path):
    """Return a factory that creates a status store under ``tmp_path``, seeded with current and history rows."""

    def create_store(current=(), history=(), name="store", **store_options):
        store = status_store(spark, str(tmp_path / name), **store_options)
        rows_by_table = {
            table: rows
            for table, rows in {"current": current, "history": history}.items()
            if rows
        }
        if rows_by_table:
            import_tables(
                store,
                **{
                    table: make_status_df(spark, *rows)
                    for table, rows in rows_by_table.items()
                }
            )
        return store

    return create_store
