"""Detect overbilling caused by late terminations and duplicate memberships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    struct,
)

from rollkeeper.functions.ordering import status_rank
from rollkeeper.functions.status import LIVE_STATUSES, TERMINATED, is_live, terminates
from rollkeeper.functions.text import is_filled
from rollkeeper.functions.times import descending_time_key
from rollkeeper.operators.backlog import get_batch_dates, change_notices
from rollkeeper.plans.groups import with_key_aggregates
from rollkeeper.schemas import KEY_COLUMNS


def late_terminations(backlog: DataFrame, current: DataFrame) -> DataFrame:
    """Count terminations of live members and their excess days of eligibility, per sponsor and batch.

    A member's leave date is that of their earliest termination record in the delivery, but they stay eligible
    until the delivery arrives. ``excess_days`` sums that delay; ``undated`` members contribute no days.
    """
    terminations = change_notices(backlog, current, get_batch_dates(backlog)).filter(
        col("old_status").isin(*LIVE_STATUSES) & (col("new_status") == TERMINATED)
    )
    leave_dates = (
        backlog.filter(terminates())
        .groupBy(*KEY_COLUMNS, "batch_date")
        .agg(F.min("transaction_date").alias("left_at"))
    )
    days_late = greatest(datediff("batch_date", col("left_at").cast("date")), lit(0))
    return (
        terminations.join(leave_dates, [*KEY_COLUMNS, "batch_date"])
        .groupBy("sponsor_id", "batch_date")
        .agg(
            count("*").alias("terminations"),
            count_if(isnull("left_at")).alias("undated"),
            count_if(days_late > 0).alias("late"),
            F.sum(days_late).alias("excess_days"),
            F.max(days_late).alias("longest_days"),
        )
    )


def duplicate_memberships(current: DataFrame) -> DataFrame:
    """Return live memberships that are double-billed because they share a sponsor and member id.

    Each group's surviving record is excluded from the result. It is chosen by status (claimed first), then
    latest transaction date, then smallest platform id. The duplicates reference it in ``kept_platform_id``.
    """
    live = current.filter(is_live() & is_filled("member_id")).select(
        *KEY_COLUMNS, "member_id", "status", "transaction_date"
    )
    time = col("transaction_date")
    survivor = F.min(
        struct(status_rank(), time.isNull(), descending_time_key(time), "platform_id")
    )
    grouped = with_key_aggregates(
        live, ["member_id", "sponsor_id"], best=survivor, memberships=count("*")
    )
    survivor_id = col("best.platform_id")
    duplicates = grouped.filter(col("platform_id") != survivor_id)
    return duplicates.select(
        *KEY_COLUMNS,
        "member_id",
        "status",
        survivor_id.alias("kept_platform_id"),
        "memberships"
    )
