"""Change detection across multiple dated batches, each compared with the state left by earlier batches.

Members are independent, so each member's batches are aggregated and then folded in date order. This scans
the current table once for the whole backlog instead of once per batch.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    bit_or,
    col,
    concat,
    count,
    element_at,
    get,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from rollkeeper.functions.status import (
    flag_bit,
    flags_from_bits,
    has_key,
    member_changes,
    merge_flag_bits,
    status_after_run,
)
from rollkeeper.operators.feed import conform_feed
from rollkeeper.operators.rows import Stamp, history_rows
from rollkeeper.operators.status import explode_changes, get_stored_statuses
from rollkeeper.plans.hot_keys import KeyCounts, get_min_hot_key_rows
from rollkeeper.plans.joins import prefilter_by_keys
from rollkeeper.schemas import KEY_COLUMNS


def get_batch_sizes(backlog: DataFrame) -> dict[date, int]:
    """Return the record count for each batch date in the backlog, oldest first."""
    sizes = dict(
        conform_feed(backlog, ["batch_date"]).groupBy("batch_date").count().collect()
    )
    if None in sizes:
        raise ValueError("Every record of a backlog needs a batch_date")
    return dict(sorted(sizes.items()))


def get_batch_dates(backlog: DataFrame) -> list[date]:
    """Return the distinct batch dates in the backlog, oldest first."""
    return list(get_batch_sizes(backlog))


def batch_stamp() -> Stamp:
    """Build the run stamp from ``batch_date``: the event id is 'ev-<date>' and the run time is the start of that day."""
    batch_date = col("batch_date")
    return Stamp(
        concat(lit("ev-"), batch_date.cast("string")), batch_date.cast("timestamp_ntz")
    )


def detect_batch_changes(
    backlog: DataFrame,
    current: DataFrame,
    dates: Sequence[date],
    *,
    keep_large: bool = False
) -> DataFrame:
    """Return one row per member and ``batch_date`` with ``changes``, including the ``stored`` state before that run.

    ``dates`` is the output of ``get_batch_dates``. ``feed_rows`` counts the member's records across all batches.
    With ``keep_large``, members above the hot key threshold are included even if they have no changes.
    """
    records = conform_feed(backlog, ["batch_date"]).filter(has_key())
    members = _flags_by_date(records, dates).join(
        prefilter_by_keys(get_stored_statuses(current), records, KEY_COLUMNS),
        list(KEY_COLUMNS),
        "left",
    )
    is_retained_hot_key = (
        col("feed_rows") > get_min_hot_key_rows(backlog.sparkSession)
        if keep_large
        else lit(False)
    )
    # If no record changes a member's initial state, no batch can change it, so most members skip the fold.
    initial_changes = member_changes(flags_from_bits(col("all_bits")), col("stored"))
    candidates = members.filter(is_retained_hot_key | (size(initial_changes) > 0))
    member_batches = candidates.withColumn(
        "batch", F.filter("batch", lambda batch: batch["bits"].isNotNull())
    )

    def append_next_state(states: Column, batch: Column) -> Column:
        return concat(
            states,
            array(
                status_after_run(flags_from_bits(batch["bits"]), element_at(states, -1))
            ),
        )

    all_but_last = F.slice("batch", 1, size("batch") - 1)
    member_states = member_batches.withColumn(
        "stored", aggregate(all_but_last, array("stored"), append_next_state)
    )
    runs = member_states.select(
        *KEY_COLUMNS, "feed_rows", inline(arrays_zip("batch", "stored"))
    )
    changes = member_changes(flags_from_bits(col("batch.bits")), col("stored"))
    batch_changes = runs.select(
        *KEY_COLUMNS,
        "batch.batch_date",
        "stored",
        changes.alias("changes"),
        "feed_rows",
    )
    return batch_changes.filter(is_retained_hot_key | (size("changes") > 0))


def _flags_by_date(records: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Aggregate each member's flags into one bitmask per ``batch`` and one overall, regardless of record count."""
    records = records.withColumn("bit", flag_bit())
    date_literals = [lit(day) for day in dates]
    bitmasks = [
        bit_or(when(col("batch_date") == day, col("bit"))) for day in date_literals
    ]
    by_date = array(*map(struct, date_literals, bitmasks)).cast(
        "array<struct<batch_date: date, bits: int>>"
    )
    totals = merge_flag_bits(bitmasks).alias("all_bits"), count("*").alias("feed_rows")
    return records.groupBy(*KEY_COLUMNS).agg(by_date.alias("batch"), *totals)


def build_batch_history_rows(
    backlog: DataFrame, batch_changes: DataFrame, counts: KeyCounts | None = None
) -> DataFrame:
    """Build the history rows to append from the output of ``detect_batch_changes``, retaining ``batch_date``."""
    changed_records = explode_changes(
        backlog,
        batch_changes.filter(size("changes") > 0),
        per=["batch_date"],
        counts=counts,
    )
    return history_rows(changed_records, batch_stamp(), keep=["batch_date"])


def change_notices(
    backlog: DataFrame, current: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the old and new status for each member and ``batch_date`` with a change."""
    return detect_batch_changes(backlog, current, dates).select(
        *KEY_COLUMNS,
        "batch_date",
        col("stored.status").alias("old_status"),
        get("changes", 0).alias("new_status"),
        isnull("stored").alias("is_new"),
    )
