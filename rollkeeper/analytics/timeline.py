"""Per-member status timelines.

Rows are deduplicated to one entry per member and timestamp, with conflicts resolved by status precedence.
Rows without a timestamp are ignored. Placeholder ids can cause unbounded key skew, so every ordered
step here uses ``apply_ordered_by_key`` instead of a single window partition per member.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rollkeeper.functions.ordering import status_precedence
from rollkeeper.functions.times import SECONDS_PER_DAY, month_start, seconds_between
from rollkeeper.plans.as_of import as_of_join
from rollkeeper.plans.ordered import (
    Scanner,
    next_non_null,
    apply_ordered_by_key,
    previous_non_null,
    running_total,
)
from rollkeeper.schemas import KEY_COLUMNS


def _transform_transitions(
    history: DataFrame, transform: Callable[[DataFrame, Scanner], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each member's first entry (``is_first``) and entries that differ from ``old_status``."""

    def with_transitions(df: DataFrame, scanner: Scanner) -> DataFrame:
        entries = df.groupBy(*KEY_COLUMNS, "time").agg(
            F.min(status_precedence()).alias("entry")
        )
        with_previous = scanner.scan(
            entries, [col("time")], before=previous_non_null("entry")
        )
        status = col("entry.status")
        old_status = col("before.status")
        is_first = isnull("before")
        transitions = with_previous.filter(
            is_first | ~old_status.eqNullSafe(status)
        ).select(
            *KEY_COLUMNS,
            "time",
            status.alias("status"),
            is_first.alias("is_first"),
            old_status.alias("old_status"),
        )
        return transform(transitions, scanner)

    dated = history.select(
        *KEY_COLUMNS, col("transaction_date").alias("time"), "status"
    ).filter(isnotnull("time"))
    return apply_ordered_by_key(dated, KEY_COLUMNS, with_transitions)


def status_periods(history: DataFrame) -> DataFrame:
    """Return one row per consecutive run of a status. ``valid_to`` is exclusive, and null for the latest period."""

    def build_periods(transitions: DataFrame, scanner: Scanner) -> DataFrame:
        time = col("time")
        numbered = scanner.scan(
            transitions,
            [time],
            period_no=running_total(lit(1)),
            valid_to=next_non_null("time"),
        )
        return numbered.select(
            *KEY_COLUMNS,
            col("period_no").cast("int"),
            "status",
            time.alias("valid_from"),
            "valid_to",
        )

    return _transform_transitions(history, build_periods)


def monthly_transitions(history: DataFrame) -> DataFrame:
    """Count status transitions (``n``) per sponsor and month, with the mean days spent in the previous status."""
    time = col("time")
    transitions = _transform_transitions(
        history,
        lambda df, scanner: scanner.scan(df, [time], since=previous_non_null("time")),
    )
    month = month_start(time).alias("month_start")
    new_status = col("status").alias("new_status")
    total_days = (
        F.sum(seconds_between(col("since"), time)).cast("double") / SECONDS_PER_DAY
    )
    return transitions.groupBy(
        "sponsor_id", month, "is_first", "old_status", new_status
    ).agg(count("*").alias("n"), (total_days / count("*")).alias("mean_days"))


def find_flapping_members(
    history: DataFrame, min_flips: int, window_duration: timedelta
) -> DataFrame:
    """Find members with at least ``min_flips`` status changes within any ``window_duration``, bounds inclusive.

    Each change increments a running total and decrements it on expiry, so the total at a change is the
    rolling count (``burst``). This needs no sliding window frame, so it works across slices.
    """
    time = col("time")
    is_expiry = col("is_expiry")
    change_event = struct(time, lit(False).alias("is_expiry"))
    expiry_event = struct(
        (time + lit(window_duration)).alias("time"), lit(True).alias("is_expiry")
    )

    def compute_peak_bursts(transitions: DataFrame, scanner: Scanner) -> DataFrame:
        events = transitions.filter(~col("is_first")).select(
            *KEY_COLUMNS, inline(array(change_event, expiry_event))
        )
        rolling_counts = scanner.scan(
            events,
            [time, is_expiry],
            burst=running_total(when(is_expiry, -1).otherwise(1)),
        )
        members = rolling_counts.filter(~is_expiry).groupBy(*KEY_COLUMNS)
        return members.agg(
            count("*").alias("flips"),
            F.max("burst").alias("peak_burst"),
            F.min(struct(-col("burst"), time))["time"].alias("peak_at"),
        )

    return _transform_transitions(history, compute_peak_bursts).filter(
        col("peak_burst") >= min_flips
    )


def status_as_of(backlog: DataFrame, status_rows: DataFrame) -> DataFrame:
    """Look up the status as of each record's transaction date, and flag records superseded before they arrived."""
    records = backlog.select(
        *KEY_COLUMNS, "batch_date", "transaction_date", "is_terminated"
    )
    entries = status_rows.select(
        *KEY_COLUMNS, "transaction_date", status_precedence().alias("entry")
    )
    arrival_time = col("batch_date").cast("timestamp_ntz")
    return as_of_join(records, entries, KEY_COLUMNS, "transaction_date").select(
        *records.columns,
        col("latest.entry.status").alias("status_then"),
        col("latest.transaction_date").alias("status_date"),
        coalesce(col("next_time") < arrival_time, lit(False)).alias("is_overtaken"),
    )
