"""CLI command handlers. Handlers that operate on a store return a ``Receipt`` for each run."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rollkeeper.catalog import all_queries
from rollkeeper.corrections import job as corrections
from rollkeeper.jobs import backlog, extract, nightly, queue, status_job
from rollkeeper.maintenance import housekeeping, recovery, retention
from rollkeeper.operators.status import derive_status
from rollkeeper.schemas import BACKLOG_SCHEMA, WRITE_SCHEMA
from rollkeeper.sources.formats import FILE_FORMATS
from rollkeeper.sources.status_tables import (
    CURRENT,
    HISTORY,
    import_tables,
    status_store,
)
from rollkeeper.sources.store import Receipt, Store
from rollkeeper.sources.tables import BY_SPONSOR, Table
from rollkeeper.streaming.inbox import read_file_stream
from rollkeeper.streaming.status import start_status_job


def open_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the store, configuring each table by catalog name or by format, location and options."""

    def build_table(role: str, **table_kwargs: object) -> Table:
        if qualified_name := getattr(args, f"{role}_table"):
            namespace, _, name = qualified_name.rpartition(".")
            return Table.named(namespace, name, **table_kwargs)
        fmt, location, options = (
            getattr(args, f"{role}_{suffix}")
            for suffix in ("format", "location", "option")
        )
        default_location = (
            f"{args.store}/{role}" if fmt.lower() in FILE_FORMATS else None
        )
        return Table(location or default_location, fmt, dict(options), **table_kwargs)

    current = build_table(
        CURRENT, upsert=args.current_upsert, division=None if args.flat else BY_SPONSOR
    )
    return status_store(
        spark, args.store, current=current, history=build_table(HISTORY)
    )


def _read_feed(store: Store, args: Namespace) -> DataFrame:
    """Read the feed without an explicit schema, so missing columns are detected instead of read as null."""
    return (
        store.spark.read.format(args.feed_format)
        .options(**dict(args.feed_option))
        .load(args.feed)
    )


def apply_sponsor(store: Store, args: Namespace) -> list[Receipt]:
    """Apply one sponsor's delivery."""
    feed = _read_feed(store, args)
    if args.preview:
        derive_status(feed, store.read(CURRENT, args.sponsor_id)).orderBy(
            "platform_id"
        ).show(args.preview)
    options = {"preview_rows": args.preview, "undoable": args.undoable}
    return [
        status_job.run_sponsor_job(
            store, feed, args.sponsor_id, args.event_id, args.run_time, **options
        )
    ]


def apply_night(store: Store, args: Namespace) -> list[Receipt]:
    """Apply all sponsors' deliveries, each with its own run arguments."""
    feed = _read_feed(store, args)
    runs = store.spark.read.parquet(args.runs)
    options = {
        "mend": args.mend,
        "termination_limit": args.termination_limit,
        "undoable": args.undoable,
    }
    return [nightly.run_all_sponsors(store, feed, runs, args.night_id, **options)]


def apply_files(store: Store, args: Namespace) -> list[Receipt]:
    """Apply a folder of raw CSV or JSON-lines files as one run."""
    return [
        status_job.run_file_job(
            store, args.folder, args.line_format, args.event_id, args.run_time
        )
    ]


def apply_backlog(store: Store, args: Namespace) -> list[Receipt]:
    """Apply the deliveries of each unprocessed batch_date, oldest first."""
    return backlog.replay_backlog(store, _read_feed(store, args))


def watch_inbox(store: Store, args: Namespace) -> list[Receipt]:
    """Apply deliveries as they arrive in a folder."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    start_status_job(
        read_file_stream(store.spark, args.inbox, BACKLOG_SCHEMA), store, **trigger
    ).awaitTermination()
    return []


def apply_queue(store: Store, args: Namespace) -> list[Receipt]:
    """Apply the writes queued by the portal and the support desk to the current and history tables."""
    return [
        queue.apply_queue(
            store,
            Table(args.writes, schema=WRITE_SCHEMA).read(store.spark),
            args.run_id,
        )
    ]


def reinstate(store: Store, args: Namespace) -> list[Receipt]:
    """Reinstate terminated members whose sponsor has since listed them as active."""
    return [
        corrections.reinstate(
            store, _read_feed(store, args), args.event_id, args.run_time
        )
    ]


def terminate_omitted(store: Store, args: Namespace) -> list[Receipt]:
    """Terminate live members who are missing from their sponsor's full snapshot."""
    return [
        corrections.terminate_omitted(
            store, _read_feed(store, args), args.event_id, args.run_time, args.limit
        )
    ]


def refresh_attributes(store: Store, args: Namespace) -> list[Receipt]:
    """Update stored member ids and groups from the feed."""
    return [
        corrections.refresh_attributes(
            store, _read_feed(store, args), args.event_id, args.run_time
        )
    ]


def repair(store: Store, args: Namespace) -> list[Receipt]:
    """Backfill current rows that are missing from the history table."""
    return [recovery.repair_history(store, args.run_id)]


def rebuild(store: Store, args: Namespace) -> list[Receipt]:
    """Rebuild the current table from each member's latest history row."""
    return [recovery.rebuild_current(store, args.run_id)]


def roll_back(store: Store, args: Namespace) -> list[Receipt]:
    """Roll back writes made to the current table at or after the cutoff."""
    return [recovery.roll_back(store, args.cutoff, args.run_id)]


def undo(store: Store, args: Namespace) -> list[Receipt]:
    """Revert one run's writes to the current and history tables, preserving later writes."""
    return [
        recovery.undo_run(
            store,
            store.spark.read.parquet(args.undo_rows),
            args.run_id,
            args.sponsor_id,
        )
    ]


def compact(store: Store, args: Namespace) -> list[Receipt]:
    """Rewrite the history table without exact duplicates."""
    return [housekeeping.compact_history(store, args.run_id)]


def archive(store: Store, args: Namespace) -> list[Receipt]:
    """Move superseded history rows older than the cutoff to the archive."""
    return [housekeeping.archive_history(store, args.cutoff, args.run_id)]


def redact(store: Store, args: Namespace) -> list[Receipt]:
    """Redact the account and member ids of members terminated before the cutoff."""
    return [retention.redact_expired(store, args.cutoff, args.run_id)]


def list_unused(store: Store, args: Namespace) -> list[Receipt]:
    """List folders that no table references, without deleting them."""
    for folder in housekeeping.list_unused_folders(store):
        print(folder)
    return []


def copy_in(store: Store, args: Namespace) -> list[Receipt]:
    """Copy existing tables into new ones, for example to partition them by sponsor."""
    source_paths = {CURRENT: args.from_current, HISTORY: args.from_history}
    tables = {
        name: Table(path, args.from_format).read(store.spark)
        for name, path in source_paths.items()
        if path
    }
    return [import_tables(store, **tables)]


def copy_out(store: Store, args: Namespace) -> list[Receipt]:
    """Export a table to a new folder, optionally filtered by a SQL condition."""
    df = store.read(args.table)
    Table(args.output, args.output_format).create(
        df.filter(args.where) if args.where else df
    )
    return []


def write_extract(store: Store, args: Namespace) -> list[Receipt]:
    """Write the eligibility changes since a previous export of the current table."""
    current = store.read(CURRENT)
    last_sent = (
        Table(args.last_sent).read(store.spark) if args.last_sent else current.limit(0)
    )
    Table(args.output, args.output_format, schema=None).create(
        extract.eligibility_changes(last_sent, current)
    )
    return []


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a data folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
