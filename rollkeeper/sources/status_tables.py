"""The store that holds the status tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollkeeper.plans.scratch import new_scratch_path
from rollkeeper.plans.threads import run_concurrently
from rollkeeper.schemas import KEY_COLUMNS
from rollkeeper.sources.store import Receipt, Run, Store
from rollkeeper.sources.tables import BY_SPONSOR, Table, TableError

CURRENT = "current"
HISTORY = "history"
ARCHIVE = "archive"


def status_store(
    spark: SparkSession,
    folder: str,
    *,
    current: Table | None = None,
    history: Table | None = None,
    by_sponsor: bool = True,
) -> Store:
    """Build a store with the status tables and journal under ``folder``. Tables passed in keep their own location.

    A new current table is partitioned by sponsor, so a run reads and rewrites only the affected
    partitions. If every run touches nearly all sponsors, ``by_sponsor=False`` saves a shuffle.
    """
    default_current = Table(
        f"{folder}/{CURRENT}", division=BY_SPONSOR if by_sponsor else None
    )
    tables = {
        CURRENT: replace(current or default_current, key=KEY_COLUMNS),
        HISTORY: history or Table(f"{folder}/{HISTORY}"),
        ARCHIVE: Table(f"{folder}/{ARCHIVE}"),
    }
    return Store(spark, f"{folder}/journal", tables)


def read_full_history(run: Run) -> DataFrame:
    """Return the union of the history and archive tables."""
    return run.read(HISTORY).union(run.read(ARCHIVE))


def import_tables(store: Store, **source_dfs: DataFrame) -> Receipt:
    """Populate new tables from the given DataFrames. Idempotent: repeated calls have no effect."""

    def copy_tables(run: Run) -> None:
        if in_use := [name for name in source_dfs if run.read(name).inputFiles()]:
            raise TableError(
                f"Rows can be imported only into new tables, but these are in use: {', '.join(in_use)}"
            )
        run_concurrently(
            store.spark,
            [partial(run.replace, name, df) for name, df in source_dfs.items()],
        )

    return store.apply("import", copy_tables)


def create_working_copy(
    spark: SparkSession, *, by_sponsor: bool = False, **source_dfs: DataFrame
) -> Store:
    """Create a status store in scratch space so that a job can run without modifying the original tables.

    Pass ``by_sponsor=True`` unless the job touches nearly all sponsors.
    """
    store = status_store(
        spark, new_scratch_path(spark, "status-store"), by_sponsor=by_sponsor
    )
    if source_dfs:
        import_tables(store, **source_dfs)
    return store
