"""Apply the status writes queued by the member portal and the support desk."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollkeeper.functions.status import has_key
from rollkeeper.operators.writes import deduplicate_by_write_id, find_unrecorded_events
from rollkeeper.plans.threads import run_concurrently
from rollkeeper.schemas import KEY_COLUMNS
from rollkeeper.sources.status_tables import CURRENT, HISTORY, read_full_history
from rollkeeper.sources.store import Receipt, Run, Store

KEYLESS_WRITES = "keyless_writes"
UNRECORDABLE_WRITES = "unrecordable_writes"


def upsert_writes(store: Store, writes: DataFrame, batch_id: str) -> Receipt:
    """Upsert each member's latest queued write into the current table.

    Writes with an incomplete key are saved as ``keyless_writes``.
    """
    return store.apply(f"upsert {batch_id!r}", partial(_upsert, writes=writes))


def append_writes(
    store: Store, writes: DataFrame, batch_id: str, history: DataFrame | None = None
) -> Receipt:
    """Append the writes to the history table, skipping events already in ``history`` (default: history plus archive).

    Writes with an incomplete key or without an event id are saved as ``unrecordable_writes``.
    """
    return store.apply(
        f"append {batch_id!r}",
        partial(_append_to_history, writes=writes, history=history),
    )


def apply_queue(store: Store, writes: DataFrame, batch_id: str) -> Receipt:
    """Perform both ``upsert_writes`` and ``append_writes`` in a single run."""

    def process_run(run: Run) -> None:
        run_concurrently(
            store.spark,
            [partial(_upsert, run, writes), partial(_append_to_history, run, writes)],
        )

    return store.apply(f"queue {batch_id!r}", process_run)


def _upsert(run: Run, writes: DataFrame) -> None:
    run.keep(KEYLESS_WRITES, writes.filter(~has_key()))
    keys = writes.filter(has_key()).select(*KEY_COLUMNS).distinct()
    replaced_count = (
        run.read_near(CURRENT, keys).join(keys, list(KEY_COLUMNS), "left_semi").count()
    )
    written_count = run.add(CURRENT, deduplicate_by_write_id(writes))
    run.report(
        inserted_rows=written_count - replaced_count, replaced_rows=replaced_count
    )


def _append_to_history(
    run: Run, writes: DataFrame, history: DataFrame | None = None
) -> None:
    is_recordable = has_key() & col("event_id").isNotNull()
    run.keep(UNRECORDABLE_WRITES, writes.filter(~is_recordable))
    run.add(
        HISTORY,
        find_unrecorded_events(
            writes.filter(is_recordable), history or read_full_history(run)
        ),
    )
