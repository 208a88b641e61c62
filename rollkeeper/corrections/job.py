"""Jobs that write corrections to a store. Like a status run, each is atomic and idempotent per event id."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from rollkeeper.corrections import members
from rollkeeper.operators.feed import conform_feed
from rollkeeper.operators.rows import Stamp
from rollkeeper.sources.status_tables import CURRENT, HISTORY, read_full_history
from rollkeeper.sources.store import Receipt, Run, Store
from rollkeeper.validation import require_arguments


def reinstate(
    store: Store, feed: DataFrame, event_id: str, run_time: datetime | None = None
) -> Receipt:
    """Reinstate terminated members whose sponsor has since listed them as active."""
    feed = _validate_feed(feed, event_id)

    def build_corrections(run: Run) -> DataFrame:
        return members.find_reinstatements(
            feed, run.read(CURRENT), read_full_history(run)
        )

    return _apply_status_corrections(
        store,
        f"reinstate {event_id!r}",
        build_corrections,
        Stamp.of(event_id, run_time),
    )


def terminate_omitted(
    store: Store,
    feed: DataFrame,
    event_id: str,
    run_time: datetime | None = None,
    limit: float = members.OMISSION_LIMIT,
) -> Receipt:
    """Terminate live members who are missing from their sponsor's full snapshot."""
    feed = _validate_feed(feed, event_id)

    def build_corrections(run: Run) -> DataFrame:
        return members.find_terminations_by_omission(feed, run.read(CURRENT), limit)

    return _apply_status_corrections(
        store,
        f"terminate omitted {event_id!r}",
        build_corrections,
        Stamp.of(event_id, run_time),
    )


def refresh_attributes(
    store: Store, feed: DataFrame, event_id: str, run_time: datetime | None = None
) -> Receipt:
    """Update stored member ids and groups. Statuses do not change, so no history rows are written."""
    feed, stamp = _validate_feed(feed, event_id), Stamp.of(event_id, run_time)

    def write_updates(run: Run) -> None:
        run.add(
            CURRENT,
            members.find_attribute_updates(feed, run.read(CURRENT)).withColumns(
                stamp.authorship()
            ),
        )

    return store.apply(f"refresh attributes {event_id!r}", write_updates)


def _validate_feed(feed: DataFrame, event_id: str) -> DataFrame:
    require_arguments(event_id=event_id)
    return conform_feed(feed, ["delivered_by"])


def _apply_status_corrections(
    store: Store,
    run_id: str,
    build_corrections: Callable[[Run], DataFrame],
    stamp: Stamp,
) -> Receipt:
    def write_corrections(run: Run) -> None:
        if run.add(HISTORY, build_corrections(run).withColumns(stamp.authorship())):
            run.add(CURRENT, run.receipt.written_rows(HISTORY))

    return store.apply(run_id, write_corrections)
