"""Member counts over time: month-end counts by status, and eligible member-days for billing."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from rollkeeper.functions.ordering import latest_first
from rollkeeper.functions.status import is_live
from rollkeeper.functions.times import month_start, months_since
from rollkeeper.plans.groups import first_per_key, reduce_and_partition_by_key
from rollkeeper.schemas import KEY_COLUMNS


def period_end_status_spans(
    history: DataFrame, period_index: Column, num_periods: int
) -> DataFrame:
    """Return each member's period-end ``status`` as spans from period ``first`` to ``last``, inclusive.

    ``period_index`` is a row's zero-based day or month index. Negative indexes are clamped to 0, and those at
    or above ``num_periods`` are ignored. Rows are reduced to one per member and period before the window, so
    its partition size is bounded by the number of periods, however many rows the member has.
    """
    in_range = history.filter(period_index < num_periods).withColumn(
        "first", greatest(period_index, lit(0))
    )
    latest_per_period = reduce_and_partition_by_key(
        in_range,
        KEY_COLUMNS,
        lambda df: first_per_key(df, [*KEY_COLUMNS, "first"], latest_first()),
    )
    last_period = lead("first", default=num_periods).over(member_period_window()) - 1
    return latest_per_period.select(
        *KEY_COLUMNS, "status", "first", last_period.alias("last")
    )


def member_period_window() -> WindowSpec:
    """Return the window spec of ``period_end_status_spans``; reusing it avoids another shuffle or sort."""
    return Window.partitionBy(*KEY_COLUMNS).orderBy("first")


def month_end_spans(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return ``period_end_status_spans`` for the months from ``first_month`` (index 0) to ``last_month``."""
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )
    return period_end_status_spans(
        history, months_since(first_month, col("transaction_date")), num_months
    )


def day_end_spans(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return ``period_end_status_spans`` for the days from ``first_day`` (index 0) to ``last_day``."""
    day_index = datediff(col("transaction_date").cast("date"), lit(first_day))
    return period_end_status_spans(history, day_index, (last_day - first_day).days + 1)


def count_members_at_month_end(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count ``members`` per sponsor and status at the end of each month."""
    spans = (
        month_end_spans(history, first_month, last_month)
        .groupBy("sponsor_id", "status", "first", "last")
        .count()
    )
    months = spans.withColumn("month", explode(sequence("first", "last")))
    month = add_months(lit(first_month.replace(day=1)), col("month")).alias(
        "month_start"
    )
    return months.groupBy("sponsor_id", month, "status").agg(
        F.sum("count").alias("members")
    )


def eligible_member_days(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute eligible member-days, distinct eligible members and member-months per sponsor and month.

    A day counts if the member is live at the end of it. Cost scales with months per span, not days.
    """
    origin = lit(first_day)
    start = date_add(origin, col("first"))
    end = date_add(origin, col("last"))
    spans = (
        day_end_spans(history, first_day, last_day)
        .filter(is_live())
        .withColumns(
            {
                "start": start,
                "end": end,
                "previous_end": lag(end).over(member_period_window()),
            }
        )
    )

    first_month = month_start(col("start"))
    max_month_offset = months_since(first_day, col("end")) - months_since(
        first_day, col("start")
    )
    monthly_spans = spans.withColumn(
        "offset", explode(sequence(lit(0), max_month_offset))
    )
    monthly_spans = monthly_spans.withColumn(
        "month_start", add_months(first_month, col("offset"))
    )
    month = col("month_start")
    month_end = F.last_day("month_start")
    days = datediff(least("end", month_end), greatest("start", month)) + 1
    is_first_in_month = isnull("previous_end") | (col("previous_end") < month)
    totals = monthly_spans.groupBy("sponsor_id", "month_start").agg(
        F.sum(days).alias("member_days"), count_if(is_first_in_month).alias("members")
    )
    return totals.withColumn(
        "member_months", col("member_days") / dayofmonth(month_end)
    )
