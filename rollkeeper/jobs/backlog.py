"""Backfill dated deliveries as if each daily run had happened on schedule."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rollkeeper.jobs.status_job import record_counts, stage_members
from rollkeeper.operators.backlog import (
    build_batch_history_rows,
    get_batch_sizes,
    batch_stamp,
    detect_batch_changes,
)
from rollkeeper.operators.rows import current_rows, select_one_change_per_member
from rollkeeper.sources.status_tables import CURRENT, HISTORY
from rollkeeper.sources.store import Receipt, Run, Store

log = logging.getLogger(__name__)

BATCH_ROWS = "batch_rows"
LATE_RECORDS = "late_records"

_LABEL_PREFIX = "batch-"

# Processes the records of a group of batch dates, given the record count per date in date order.
BatchHandler = Callable[[Run, DataFrame, Mapping[date, int]], None]


@dataclass(frozen=True)
class RunLimits:
    """Size limits for a single run. A date is never split, regardless of its record count.

    ``dates`` bounds the list that is folded for each member; ``records`` bounds the work lost to an interruption.
    """

    dates: int = 64
    records: int = 1_000_000_000

    def groups(self, sizes: Mapping[date, int]) -> Iterator[list[date]]:
        """Yield groups of consecutive dates, each as large as the limits allow."""
        group, record_count = [], 0
        for batch_date, size in sizes.items():
            if group and (
                len(group) == self.dates or record_count + size > self.records
            ):
                yield group
                group, record_count = [], 0
            group = [*group, batch_date]
            record_count = record_count + size
        if group:
            yield group


def replay_backlog(
    store: Store, backlog: DataFrame, limits: RunLimits = RunLimits()
) -> list[Receipt]:
    """Apply each ``batch_date`` after the store's latest applied date to both tables, oldest first.

    An older date would overwrite newer statuses. If it was never applied, a separate run saves its records as
    ``late_records``.
    """
    sizes = get_batch_sizes(backlog)
    applied = applied_dates(store)
    receipts = []
    if late_dates := [
        batch_date
        for batch_date in sizes
        if batch_date not in applied and is_overtaken(batch_date, applied)
    ]:
        log.warning(
            "Setting aside %d batch date(s) from before %s",
            len(late_dates),
            applied[-1],
        )
        late_records = filter_by_batch_dates(backlog, late_dates)
        receipts.append(
            store.apply(
                f"late {_run_id(late_dates)}",
                lambda run: run.keep(LATE_RECORDS, late_records),
            )
        )
    return [*receipts, *apply_new_batches(store, backlog, sizes, write_batches, limits)]


def write_batches(run: Run, records: DataFrame, sizes: Mapping[date, int]) -> None:
    """Append every date's changed records to the history, and upsert each changed member's final row.

    The receipt's saved ``batch_rows`` are the new history rows with their batch date. Both tables are
    written from those rows, so the records are joined to their changes only once.
    """
    changes = stage_members(
        run,
        detect_batch_changes(
            records, run.read(CURRENT), list(sizes), keep_large=True
        ).drop("stored"),
    )
    batch_rows = run.stage(
        BATCH_ROWS,
        build_batch_history_rows(
            records, changes, record_counts(run, sum(sizes.values()))
        ),
    )
    final_rows = current_rows(
        select_one_change_per_member(batch_rows, desc("batch_date")), batch_stamp()
    )
    run.add_all({HISTORY: batch_rows, CURRENT: final_rows})


def apply_new_batches(
    store: Store,
    backlog: DataFrame,
    sizes: Mapping[date, int],
    handler: BatchHandler,
    limits: RunLimits,
) -> Iterator[Receipt]:
    """Pass dates after the latest applied one to ``handler`` in bounded groups, yielding each committed run's receipt.

    The dates are committed as labels together with their rows, so no date is ever applied twice.
    """

    def process_batches(run: Run, dates: Sequence[date]) -> None:
        handler(
            run,
            filter_by_batch_dates(backlog, dates),
            {batch_date: sizes[batch_date] for batch_date in dates},
        )
        run.label(*(f"{_LABEL_PREFIX}{batch_date}" for batch_date in dates))

    applied = applied_dates(store)
    for dates in limits.groups(
        {
            batch_date: size
            for batch_date, size in sizes.items()
            if not is_overtaken(batch_date, applied)
        }
    ):
        yield store.apply(_run_id(dates), partial(process_batches, dates=dates))


def applied_dates(store: Store) -> list[date]:
    """Return the batch dates already applied to the store's tables, oldest first."""
    labels = (label for label in store.labels() if label.startswith(_LABEL_PREFIX))
    return [date.fromisoformat(label.removeprefix(_LABEL_PREFIX)) for label in labels]


def is_overtaken(batch_date: date, applied: Sequence[date]) -> bool:
    """Return whether ``batch_date`` or a later date has been applied."""
    return bool(applied) and batch_date <= applied[-1]


def filter_by_batch_dates(backlog: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the records whose ``batch_date`` is in ``dates``."""
    return backlog.filter(col("batch_date").isin(*dates))


def _run_id(dates: Sequence[date]) -> str:
    return "batches " + " ".join(map(str, dates))
