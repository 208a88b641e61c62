"""Redact member identifiers once the data retention period has expired."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from rollkeeper.functions.status import TERMINATED
from rollkeeper.functions.times import timestamp_literal
from rollkeeper.maintenance.housekeeping import (
    get_side_output_tables,
    list_unused_folders,
)
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.schemas import ACCOUNT_COLUMNS, KEY_COLUMNS
from rollkeeper.sources.status_tables import CURRENT, read_full_history
from rollkeeper.sources.store import Receipt, Run, Store
from rollkeeper.sources.tables import Table

EXPIRED_MEMBERS = "expired_members"

# Columns that link a row to an account or to the sponsor's own records.
IDENTIFYING_COLUMNS = (*ACCOUNT_COLUMNS, "member_id", "solr_query")


def expired_members(
    current: DataFrame, history: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the keys of members terminated before ``cutoff`` who have no history rows at or after it."""
    transaction_date = col("transaction_date")
    terminated_keys = current.filter(
        (col("status") == TERMINATED) & (transaction_date < timestamp_literal(cutoff))
    ).select(*KEY_COLUMNS)
    return terminated_keys.join(
        history.filter(transaction_date >= timestamp_literal(cutoff))
        .select(*KEY_COLUMNS)
        .distinct(),
        list(KEY_COLUMNS),
        "left_anti",
    )


def redact_members(status_rows: DataFrame, member_keys: DataFrame) -> DataFrame:
    """Return all ``status_rows``, with identifying columns set to null in rows that match ``member_keys``."""
    flagged = salted_lookup_join(
        status_rows, member_keys.withColumn("_is_redacted", lit(True)), KEY_COLUMNS
    )
    columns_to_redact = (
        name for name in IDENTIFYING_COLUMNS if name in status_rows.columns
    )
    redacted_columns = {
        name: when(isnull("_is_redacted"), col(name)) for name in columns_to_redact
    }
    return flagged.withColumns(redacted_columns).drop("_is_redacted")


def redact_expired(store: Store, cutoff: datetime, run_id: str) -> Receipt:
    """Redact the ``expired_members`` in every table of the store, and in quarantine and other side outputs.

    Keys, statuses and dates are preserved, so historical headcounts and billing remain correct and a stale feed
    can't re-enrol the member. Replaced files are deleted only if this process wrote them. The report lists the rest
    under ``folders_to_delete``; redaction is not complete until they are deleted.
    """
    tables = {**store.tables, **_get_identifying_side_outputs(store)}

    def redact(run: Run) -> None:
        table_dfs = {name: run.read_to_replace(name) for name in tables}
        if run.keep(
            EXPIRED_MEMBERS,
            expired_members(table_dfs[CURRENT], read_full_history(run), cutoff),
        ):
            expired_keys = run.receipt.saved_rows(EXPIRED_MEMBERS)
            for name, df in table_dfs.items():
                run.replace(name, redact_members(df, expired_keys))

    receipt = Store(store.spark, store.journal, tables).apply(
        f"redact {run_id!r}", redact
    )
    store.discard_staged()
    receipt.report["folders_to_delete"] = list_unused_folders(store)
    return receipt


def _get_identifying_side_outputs(store: Store) -> dict[str, Table]:
    tables = {
        name: replace(table, schema=table.read(store.spark).schema)
        for name, table in get_side_output_tables(store).items()
    }
    return {
        name: table
        for name, table in tables.items()
        if {*KEY_COLUMNS} <= {*table.schema.names}
        and {*IDENTIFYING_COLUMNS} & {*table.schema.names}
    }
