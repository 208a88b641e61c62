"""Reconcile the current and history tables, restore either from the other, and roll back bad runs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rollkeeper.functions.ordering import latest_first, attributes_asc_nulls_last
from rollkeeper.functions.times import timestamp_literal
from rollkeeper.plans.groups import first_per_key
from rollkeeper.plans.joins import prefilter_by_keys, salted_lookup_join
from rollkeeper.schemas import AUDIT_COLUMNS, KEY_COLUMNS, STATUS_COLUMNS
from rollkeeper.sources.status_tables import (
    ARCHIVE,
    CURRENT,
    HISTORY,
    read_full_history,
)
from rollkeeper.sources.store import Receipt, Run, Store

RESTORED_ROWS = "restored_rows"
UNDO_ROWS = "undo_rows"
UNDONE_ROWS = "undone_rows"


def get_latest_rows(history: DataFrame) -> DataFrame:
    """Return the latest history row for each member.

    Ties are broken by status precedence, then member id and group, and finally by the audit columns, so
    the result doesn't depend on row order.
    """
    return first_per_key(
        history,
        KEY_COLUMNS,
        [*latest_first(), *attributes_asc_nulls_last(), *map(asc, AUDIT_COLUMNS)],
    )


def reconcile(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return members missing from either table, or whose stored status differs from their latest history status."""
    entry = struct("status", "transaction_date")
    latest = first_per_key(history, KEY_COLUMNS, latest_first()).select(
        *KEY_COLUMNS, entry.alias("history")
    )
    stored = current.select(*KEY_COLUMNS, entry.alias("stored"))
    mismatch_type = (
        when(isnull("history"), "no_history")
        .when(isnull("stored"), "no_current")
        .when(~equal_null("stored.status", "history.status"), "status_differs")
    )
    comparison = stored.join(latest, list(KEY_COLUMNS), "full").select(
        *KEY_COLUMNS,
        mismatch_type.alias("problem"),
        col("stored.status").alias("stored_status"),
        col("stored.transaction_date").alias("stored_date"),
        col("history.status").alias("history_status"),
        col("history.transaction_date").alias("history_date"),
    )
    return comparison.filter(isnotnull("problem"))


def find_unrecorded_rows(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return the current rows whose status never appears in the member's history."""
    join_keys = [*KEY_COLUMNS, "status"]
    recorded = history.select(*join_keys).distinct().alias("recorded")
    join_conditions = [
        equal_null(f"stored.{name}", f"recorded.{name}") for name in join_keys
    ]
    return current.alias("stored").join(recorded, join_conditions, "left_anti")


def rebuild_current(
    store: Store, run_id: str, history: DataFrame | None = None
) -> Receipt:
    """Overwrite the current table with each member's latest row in ``history`` (default: the store's history table)."""

    def rebuild(run: Run) -> None:
        run.replace(
            CURRENT, get_latest_rows(run.read(HISTORY) if history is None else history)
        )

    return store.apply(f"rebuild {run_id!r}", rebuild)


def repair_history(
    store: Store, run_id: str, current: DataFrame | None = None
) -> Receipt:
    """Backfill the history with unrecorded rows from ``current`` (default: the store's current table).

    The repair is idempotent.
    """

    def backfill(run: Run) -> None:
        run.add(
            HISTORY,
            find_unrecorded_rows(
                run.read(CURRENT) if current is None else current, run.read(HISTORY)
            ),
        )

    return store.apply(f"repair {run_id!r}", backfill)


def roll_back(
    store: Store, cutoff: datetime, run_id: str, history: DataFrame | None = None
) -> Receipt:
    """Restore members written at or after ``cutoff`` to their latest pre-cutoff row in ``history``.

    ``history`` defaults to the store's full history and is not modified. Members with no pre-cutoff row are
    deleted; rows with a null ``transaction_date`` are kept.
    """
    transaction_date = col("transaction_date")
    is_recent = transaction_date.isNotNull() & (
        transaction_date >= timestamp_literal(cutoff)
    )

    def restore(run: Run) -> None:
        current = run.read_to_replace(CURRENT)
        recent_keys = run.stage(
            "recent_keys", current.filter(is_recent).select(*KEY_COLUMNS)
        )
        prior_history = (read_full_history(run) if history is None else history).filter(
            transaction_date < timestamp_literal(cutoff)
        )
        restored = run.stage(
            RESTORED_ROWS,
            get_latest_rows(
                salted_lookup_join(prior_history, recent_keys, KEY_COLUMNS, "left_semi")
            ),
        )
        total_count = run.replace(CURRENT, current.filter(~is_recent).union(restored))
        restored_count = run.receipt.saved[RESTORED_ROWS].count
        run.report(kept_rows=total_count - restored_count, restored_rows=restored_count)

    return store.apply(f"rollback {run_id!r}", restore)


def get_rolled_back_rows(receipt: Receipt) -> DataFrame:
    """Return the current table after ``roll_back``, with ``is_restored`` flagging rows restored from the history."""
    restored = receipt.saved_rows(RESTORED_ROWS).select(
        *KEY_COLUMNS, lit(True).alias("is_restored")
    )
    return (
        receipt.store.read(CURRENT)
        .join(restored, list(KEY_COLUMNS), "left")
        .fillna({"is_restored": False})
    )


def undo_rows(
    previous: DataFrame, upserted: DataFrame, appended: DataFrame
) -> DataFrame:
    """Build a run's undo log: its replaced and upserted current rows and appended history rows, tagged by ``kind``."""
    rows_by_kind = {"former": previous, "upserted": upserted, "appended": appended}
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("kind", lit(kind)) for kind, df in rows_by_kind.items()),
    )


def undo_run(
    store: Store, undo_log: DataFrame, run_id: str, sponsor_id: str | None = None
) -> Receipt:
    """Revert a run using its ``undo_rows``, for one sponsor or all. Members updated since that run are skipped.

    Every other member is restored to its previous row, or deleted if the run inserted it. The history rows the run
    appended for it are also deleted, so headcounts, billing and rebuilds stay consistent with the current table,
    and its archived rows are moved back to the history. The reverted rows are saved as ``undone_rows``.
    """
    undo_log = (
        undo_log
        if sponsor_id is None
        else undo_log.filter(col("sponsor_id") == sponsor_id)
    )

    def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.filter(col("kind") == kind).select(*STATUS_COLUMNS)

    def revert(run: Run) -> None:
        tables = {
            name: run.read_to_replace(name) for name in (CURRENT, HISTORY, ARCHIVE)
        }
        upserted = filter_by_kind(undo_log, "upserted")
        member_keys = run.stage(
            "members",
            prefilter_by_keys(tables[CURRENT], upserted, KEY_COLUMNS)
            .intersect(upserted)
            .select(*KEY_COLUMNS),
        )

        def join_member_keys(df: DataFrame, how: str) -> DataFrame:
            return salted_lookup_join(df, member_keys, KEY_COLUMNS, how)

        if run.keep(UNDONE_ROWS, join_member_keys(undo_log, "left_semi")):
            undone = run.receipt.saved_rows(UNDONE_ROWS)
            restored_history = join_member_keys(
                tables[HISTORY].union(tables[ARCHIVE]), "left_semi"
            ).exceptAll(filter_by_kind(undone, "appended"))
            run.replace(
                CURRENT,
                join_member_keys(tables[CURRENT], "left_anti").union(
                    filter_by_kind(undone, "former")
                ),
            )
            run.replace(
                HISTORY,
                join_member_keys(tables[HISTORY], "left_anti").union(restored_history),
            )
            run.replace(ARCHIVE, join_member_keys(tables[ARCHIVE], "left_anti"))

    return store.apply(f"undo {run_id!r}", revert)
