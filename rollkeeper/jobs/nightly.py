"""Process all sponsors in one job, using per-sponsor run arguments and quarantining invalid records."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rollkeeper.audits.deliveries import termination_shares
from rollkeeper.corrections.feed import correct_feed, mended_records
from rollkeeper.jobs.queue import append_writes, upsert_writes
from rollkeeper.jobs.status_job import apply_feed, run_id_unless_empty
from rollkeeper.operators.feed import conform_feed, rejection_reason
from rollkeeper.operators.reports import run_outcome
from rollkeeper.operators.rows import Stamp
from rollkeeper.plans.joins import lookup_join
from rollkeeper.plans.threads import run_concurrently
from rollkeeper.schemas import RUN_ARGUMENTS_SCHEMA, STATUS_COLUMNS
from rollkeeper.sources.status_tables import ARCHIVE, CURRENT, HISTORY
from rollkeeper.sources.store import Receipt, Run, Store
from rollkeeper.sources.tables import BY_SPONSOR, TableError
from rollkeeper.validation import require_arguments, require_columns

NO_VALID_RUN = "no_valid_run"
HELD = "held"

QUARANTINED_RECORDS = "quarantined_records"
RUN_REPORTS = "run_reports"
CORRECTED_RECORDS = "mended_records"
HELD_SPONSORS = "held_sponsors"


def run_all_sponsors(
    store: Store,
    feed: DataFrame,
    runs: DataFrame,
    night_id: str,
    *,
    mend: bool = False,
    termination_limit: float | None = None,
    undoable: bool = False,
) -> Receipt:
    """Apply every sponsor's delivery with the ``event_id`` and ``started_at`` of its row in ``runs``.

    A record is quarantined if its key is incomplete, if its sponsor differs from the one that delivered
    it, or if its sponsor has no run with an event id. The receipt's saved ``quarantined_records`` hold
    those records with their reason, and ``run_reports`` holds each run's outcome and counts.

    With ``mend``, obvious typos are corrected first and listed in ``mended_records``. A delivery
    that would terminate more than ``termination_limit`` of its sponsor's eligible members is quarantined
    in full and listed in ``held_sponsors``. An ``undoable`` run saves its ``undo_rows``.
    """
    feed, runs = _validate_inputs(feed, runs, night_id)

    def process_run(run: Run) -> None:
        current = run.read(CURRENT)
        records = _apply_feed_corrections(run, feed, current) if mend else feed
        guarded_runs = (
            runs
            if termination_limit is None
            else _flag_held_runs(run, runs, records, current, termination_limit)
        )
        _apply_deliveries(run, records, current, guarded_runs, undoable)

    return store.apply(run_id_unless_empty(f"nightly {night_id!r}", feed), process_run)


def run_with_queue(
    store: Store,
    feed: DataFrame,
    runs: DataFrame,
    writes: DataFrame,
    night_id: str,
    groups: int = 3,
) -> list[Receipt]:
    """Process all sponsors in ``groups`` concurrent jobs while applying the queued writes to the same tables.

    The current table must be partitioned by sponsor. Each job owns its sponsors' partitions: it applies their
    deliveries and then their queued writes, each as an atomically committed run. No partition has two writers,
    so no update is lost, and a claim is never overwritten by a status that was derived without it. The history
    is append-only, so any number of writers can add files to it.
    """
    feed, runs = _validate_inputs(feed, runs, night_id)
    partitioning = store.tables[CURRENT].inspected(store.spark).division
    if partitioning != BY_SPONSOR:
        raise TableError(
            "Jobs can run side by side only on a current table that is laid out by sponsor"
        )
    history_before = store.read(HISTORY).union(store.read(ARCHIVE))

    def run_group(group: int) -> list[Receipt]:
        def filter_to_group(df: DataFrame, sponsor_column: str) -> DataFrame:
            return df.filter(pmod(xxhash64(sponsor_column), groups) == group)

        def process_run(run: Run) -> None:
            _apply_deliveries(
                run, group_feed, run.read_near(CURRENT, group_runs), group_runs
            )

        group_feed = filter_to_group(feed, "delivered_by")
        group_runs = filter_to_group(runs, "sponsor_id")
        batch_id = f"{night_id} {group + 1}/{groups}"
        feed_receipt = store.apply(
            run_id_unless_empty(f"nightly {batch_id!r}", group_feed), process_run
        )
        return [
            feed_receipt,
            upsert_writes(store, filter_to_group(writes, "sponsor_id"), batch_id),
        ]

    jobs = [partial(run_group, group) for group in range(groups)]
    jobs.append(lambda: [append_writes(store, writes, night_id, history_before)])
    return [
        receipt
        for receipts in run_concurrently(store.spark, jobs)
        for receipt in receipts
    ]


def _validate_inputs(
    feed: DataFrame, runs: DataFrame, night_id: str
) -> tuple[DataFrame, DataFrame]:
    """Validate the arguments and cast the feed and runs to their declared types. ``is_held`` starts as false."""
    require_arguments(night_id=night_id)
    require_columns(runs, RUN_ARGUMENTS_SCHEMA.names, "run arguments")
    feed = conform_feed(feed, ["delivered_by"])
    runs = runs.select(
        *(col(field.name).cast(field.dataType) for field in RUN_ARGUMENTS_SCHEMA)
    )
    is_incomplete = col("sponsor_id").isNull() | col("started_at").isNull()
    sponsor_checks = runs.groupBy("sponsor_id").agg(
        ((count("*") > 1) | bool_or(is_incomplete)).alias("is_bad")
    )
    if invalid_row := sponsor_checks.filter("is_bad").first():
        raise ValueError(
            f"Sponsor {invalid_row.sponsor_id!r} needs an id and exactly one run, with a start time"
        )
    return feed, runs.withColumn("is_held", lit(False))


def _apply_feed_corrections(run: Run, feed: DataFrame, current: DataFrame) -> DataFrame:
    records = run.stage("mended_feed", correct_feed(feed, current))
    run.keep(CORRECTED_RECORDS, mended_records(records))
    return records


def _flag_held_runs(
    run: Run, runs: DataFrame, feed: DataFrame, current: DataFrame, limit: float
) -> DataFrame:
    """Set ``is_held`` in ``runs`` for sponsors above the limit. The result is staged so Spark knows it is small."""
    run.keep(HELD_SPONSORS, termination_shares(feed, current, limit).filter("is_held"))
    held_sponsors = run.receipt.saved_rows(HELD_SPONSORS).select(
        "sponsor_id", "is_held"
    )
    return run.stage(
        "guarded_runs",
        runs.drop("is_held")
        .join(held_sponsors, "sponsor_id", "left")
        .fillna({"is_held": False}),
    )


def _apply_deliveries(
    run: Run,
    feed: DataFrame,
    stored: DataFrame,
    runs: DataFrame,
    undoable: bool = False,
) -> None:
    """Write the valid records to both tables, quarantine the rest, and report on each of ``runs``.

    The feed is read once and staged as routed records. For valid records, columns the job doesn't use are nulled.
    """
    arguments = runs.select(
        "sponsor_id", struct("event_id", "started_at", "is_held").alias("_run")
    )
    stamp = Stamp(col("_run.event_id"), col("_run.started_at"))

    def with_arguments(df: DataFrame) -> DataFrame:
        return lookup_join(df, arguments, ["sponsor_id"])

    run_rejection_reason = when(isnull("_run.event_id"), NO_VALID_RUN).when(
        col("_run.is_held"), HELD
    )
    routed = (
        with_arguments(feed)
        .withColumn("reason", coalesce(rejection_reason(), run_rejection_reason))
        .drop("_run")
    )
    is_valid = isnull("reason")
    used_columns = (*STATUS_COLUMNS, "is_terminated", "delivered_by", "reason")
    quarantine_only_columns = {
        name: when(~is_valid, routed[f"`{name}`"])
        for name in routed.columns
        if name not in used_columns
    }
    records = run.stage("routed_records", routed.withColumns(quarantine_only_columns))

    write_tables = partial(
        apply_feed,
        run,
        records.filter(is_valid),
        stored,
        stamp,
        with_arguments,
        undoable=undoable,
    )
    write_quarantine = partial(run.keep, QUARANTINED_RECORDS, records.filter(~is_valid))
    run_concurrently(feed.sparkSession, [write_tables, write_quarantine])
    run.keep(RUN_REPORTS, _build_run_reports(runs, records, run.receipt))


def _build_run_reports(runs: DataFrame, feed: DataFrame, receipt: Receipt) -> DataFrame:
    metric_sources = {
        "feed_rows": feed.select("delivered_by"),
        "quarantined_rows": receipt.saved_rows(QUARANTINED_RECORDS).select(
            "delivered_by"
        ),
        "history_rows": receipt.written_rows(HISTORY).select("sponsor_id"),
        "current_rows": receipt.written_rows(CURRENT).select("sponsor_id"),
    }
    tagged = (
        df.toDF("sponsor_id").withColumn("figure", lit(name))
        for name, df in metric_sources.items()
    )
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("sponsor_id")
        .agg(*(count_if(col("figure") == name).alias(name) for name in metric_sources))
    )
    outcome = when(isnotnull("event_id") & col("is_held"), HELD).otherwise(
        run_outcome()
    )
    reports = runs.join(counts, "sponsor_id", "left").fillna(0)
    return reports.select(
        "sponsor_id", "event_id", outcome.alias("outcome"), *metric_sources
    )
