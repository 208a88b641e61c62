"""The status job: detect changes in a feed, append the changed members' records, and upsert their new status."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, size

from rollkeeper.functions.status import has_key
from rollkeeper.maintenance.recovery import UNDO_ROWS, undo_rows
from rollkeeper.operators.feed import conform_feed
from rollkeeper.operators.reports import DONE, SKIPPED
from rollkeeper.operators.rows import (
    Stamp,
    current_rows,
    history_rows,
    select_one_change_per_member,
)
from rollkeeper.operators.status import (
    changed_members,
    explode_changes,
    detect_feed_changes,
)
from rollkeeper.plans.hot_keys import KeyCounts, get_min_hot_key_rows
from rollkeeper.plans.scratch import observe_metrics
from rollkeeper.schemas import KEY_COLUMNS
from rollkeeper.sources.feed_lines import LINE_PARSERS, RECORD_FIELDS, read_lines
from rollkeeper.sources.status_tables import CURRENT, HISTORY
from rollkeeper.sources.store import Receipt, Run, Store
from rollkeeper.validation import require_arguments

CHANGES = "changes"
PREVIOUS_ROWS = "former_rows"
QUARANTINED_LINES = "quarantined_lines"


def run_sponsor_job(
    store: Store,
    feed: DataFrame,
    sponsor_id: str,
    event_id: str,
    run_time: datetime | None = None,
    *,
    preview_rows: int = 0,
    undoable: bool = False,
) -> Receipt:
    """Apply one sponsor's delivery. The run is timestamped with ``run_time``, which defaults to the current time.

    Only that sponsor's rows are loaded, so another sponsor's member in the feed is treated as new and has its
    row overwritten. To prevent that, pass the feed through ``intake.quarantine_invalid_records`` first. See
    ``apply_feed`` for the other options.
    """
    require_arguments(sponsor_id=sponsor_id, event_id=event_id)
    feed, stamp = conform_feed(feed), Stamp.of(event_id, run_time)

    def process_run(run: Run) -> None:
        apply_feed(
            run,
            feed,
            run.read(CURRENT, sponsor_id),
            stamp,
            preview_rows=preview_rows,
            undoable=undoable,
        )

    return store.apply(
        run_id_unless_empty(f"status {event_id!r} {sponsor_id!r}", feed), process_run
    )


def run_feed_job(
    store: Store,
    feed: DataFrame,
    event_id: str,
    run_time: datetime | None = None,
    *,
    undoable: bool = False,
) -> Receipt:
    """Apply a feed covering any number of sponsors in one run, comparing it against the full current table."""
    require_arguments(event_id=event_id)
    feed, stamp = conform_feed(feed), Stamp.of(event_id, run_time)
    run_id = run_id_unless_empty(f"status {event_id!r}", feed)
    return store.apply(
        run_id,
        lambda run: apply_feed(run, feed, run.read(CURRENT), stamp, undoable=undoable),
    )


def run_id_unless_empty(run_id: str, feed: DataFrame) -> str | None:
    """Return ``run_id``, or None for an empty feed so the run isn't recorded and the real delivery can reuse its id."""
    # Unlike isEmpty, which starts a task on every split of the feed, this stops once it has found a record.
    return run_id if feed.select().take(1) else None


def run_file_job(
    store: Store,
    folder: str,
    line_format: str,
    event_id: str,
    run_time: datetime | None = None,
) -> Receipt:
    """Like ``run_feed_job``, but read from a folder of 'csv' or 'json' lines. Invalid lines are quarantined."""
    require_arguments(event_id=event_id)
    parsed = LINE_PARSERS[line_format](read_lines(store.spark, folder))
    stamp = Stamp.of(event_id, run_time)

    def process_run(run: Run) -> None:
        lines = run.stage("parsed_lines", parsed)
        run.keep(
            QUARANTINED_LINES,
            lines.filter(~col("is_valid")).select("file_name", "line_text"),
        )
        apply_feed(
            run,
            lines.filter("is_valid").select(*RECORD_FIELDS),
            run.read(CURRENT),
            stamp,
        )
        counts = run.receipt.report
        run.report(read_lines=counts["feed_rows"] + counts[QUARANTINED_LINES])

    return store.apply(
        run_id_unless_empty(f"status {event_id!r}", parsed.filter("is_valid")),
        process_run,
    )


def apply_feed(
    run: Run,
    feed: DataFrame,
    stored: DataFrame,
    stamp: Stamp,
    with_arguments: Callable[[DataFrame], DataFrame] = lambda df: df,
    *,
    preview_rows: int = 0,
    undoable: bool = False,
) -> None:
    """Detect changes, append them to the history, and upsert them into the current table.

    Each step reads the previous step's saved output. Changes are therefore detected once, against the table as
    it was before the run, and a restart between the two writes can't make them inconsistent.

    ``with_arguments`` adds any columns that ``stamp`` refers to. With ``preview_rows``, that many stored rows and
    changes are printed before either table is written. An ``undoable`` run saves the ``undo_rows`` that
    ``recovery.undo_run`` needs.
    """
    changes = changed_members(_stage_changes(run, feed, stored))
    if preview_rows:
        stored.orderBy(*KEY_COLUMNS).show(preview_rows, truncate=False)
        changes.select(*KEY_COLUMNS, explode("changes").alias("status")).orderBy(
            *KEY_COLUMNS, "status"
        ).show(preview_rows, False)
    if undoable:
        run.stage(
            PREVIOUS_ROWS,
            run.read(CURRENT).join(changes, list(KEY_COLUMNS), "left_semi"),
        )
    feed_rows = run.receipt.report["feed_rows"]
    # With unique stored keys, every record gets exactly one status.
    run.report(
        outcome=DONE if feed_rows else SKIPPED,
        derived_rows=feed_rows,
        history_rows=0,
        current_rows=0,
    )
    if run.receipt.report["changed_members"]:
        changed_records = explode_changes(
            feed, changes, counts=record_counts(run, feed_rows)
        )
        run.add(HISTORY, history_rows(with_arguments(changed_records), stamp))
        members = select_one_change_per_member(run.receipt.written_rows(HISTORY))
        run.add(CURRENT, current_rows(with_arguments(members), stamp))
    if undoable:
        written_dfs = (run.receipt.written_rows(name) for name in (CURRENT, HISTORY))
        run.keep(
            UNDO_ROWS, undo_rows(run.receipt.saved_rows(PREVIOUS_ROWS), *written_dfs)
        )


def stage_members(
    run: Run, members: DataFrame, get_metrics: Callable[[], dict] = dict
) -> DataFrame:
    """Stage evaluated ``members`` and their ``feed_rows`` as the run's changes. See ``Run.stage`` for the metrics callback."""
    members, observation = observe_metrics(
        members, most_records=coalesce(F.max("feed_rows"), lit(0))
    )
    staged = run.stage(CHANGES, members, lambda: get_metrics() | observation.get)
    # This metric is only used for query planning, so it is recorded but not reported.
    run.receipt.report.pop("most_records", None)
    return staged


def record_counts(run: Run, total_records: int) -> KeyCounts | None:
    """Return the per-member record counts from ``stage_members``, or None if the run resumes from changes without them."""
    max_records = run.receipt.saved[CHANGES].figures.get("most_records")
    return (
        None
        if max_records is None
        else KeyCounts(
            run.receipt.saved_rows(CHANGES),
            KEY_COLUMNS,
            "feed_rows",
            total_records,
            max_records,
        )
    )


def _stage_changes(run: Run, feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Stage the changed members, counting both inputs and checking for duplicate stored keys in the same pass.

    Staging gives the changes a known size. As long as it is small, the wide feed records are never shuffled. Members
    with enough records to be a hot key are staged even without changes, to avoid sampling the feed for them.
    """
    members, observation = observe_metrics(
        detect_feed_changes(feed, stored),
        feed_rows=coalesce(F.sum("feed_rows"), lit(0)),
        stored_rows=coalesce(F.sum("stored_rows"), lit(0)),
        changed_members=count_if(has_key() & (size("changes") > 0)),
        repeated_keys=count_if(col("stored_rows") > 1),
    )

    def get_validated_metrics() -> dict:
        metrics = dict(observation.get)
        if duplicate_key_count := metrics.pop("repeated_keys"):
            raise ValueError(
                f"The current table holds {duplicate_key_count} key(s) more than once"
            )
        return metrics

    should_stage = (size("changes") > 0) | (
        col("feed_rows") > get_min_hot_key_rows(feed.sparkSession)
    )
    return stage_members(
        run,
        members.filter(has_key() & should_stage).drop("stored_rows"),
        get_validated_metrics,
    )
