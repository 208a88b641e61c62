"""Continuous enrollment and coordination of benefits (payer order)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from rollkeeper.analytics.census import member_period_window, day_end_spans
from rollkeeper.functions.ordering import status_rank
from rollkeeper.functions.status import is_live
from rollkeeper.functions.text import is_filled
from rollkeeper.operators.feed import is_own_record
from rollkeeper.plans.groups import with_key_aggregates
from rollkeeper.schemas import KEY_COLUMNS

# The ``relationship`` value for a subscriber, as opposed to a dependent.
SUBSCRIBER = "self"


def continuous_enrollment(
    history: DataFrame, first_day: date, last_day: date, allowed_gap_days: int
) -> DataFrame:
    """Count ``eligible_days`` and coverage ``gaps`` for each member eligible on any day in the date range.

    Quality measures count only continuously enrolled members. ``is_continuous`` flags those who were
    eligible on the last day and had at most one gap, of at most ``allowed_gap_days``.
    """
    last_day_index = (last_day - first_day).days
    gap_before = col("first") - lag("last", default=-1).over(member_period_window()) - 1
    spans = (
        day_end_spans(history, first_day, last_day)
        .filter(is_live())
        .withColumn("gap_before", gap_before)
    )

    final_gap = last_day_index - F.max("last")
    gap_count = count_if(col("gap_before") > 0) + (final_gap > 0).cast("int")
    longest_gap = greatest(F.max("gap_before"), final_gap)
    return spans.groupBy(*KEY_COLUMNS).agg(
        F.sum(col("last") - col("first") + 1).alias("eligible_days"),
        gap_count.alias("gaps"),
        longest_gap.alias("longest_gap_days"),
        ((final_gap == 0) & (gap_count <= 1) & (longest_gap <= allowed_gap_days)).alias(
            "is_continuous"
        ),
    )


def payer_order(feed: DataFrame, current: DataFrame, history: DataFrame) -> DataFrame:
    """Rank live memberships by payer order for people who have more than one.

    Subscriber coverage ranks ahead of dependent coverage, with ties broken by longest continuous coverage:
    ``covered_since`` is the date of the first live history row after the last non-live one. A person has at
    most one membership per sponsor, which bounds the window partition size.
    """
    live = current.filter(is_live() & is_filled("platform_id")).select(
        *KEY_COLUMNS, lit(True).alias("is_live")
    )
    subscriber_records = feed.filter(
        is_own_record() & (col("relationship") == SUBSCRIBER)
    )
    subscribers = subscriber_records.select(
        *KEY_COLUMNS, lit(True).alias("is_subscriber")
    )
    entries = history.select(*KEY_COLUMNS, "transaction_date", "status")
    combined = live.unionByName(subscribers, allowMissingColumns=True).unionByName(
        entries, allowMissingColumns=True
    )

    # Break timestamp ties by status precedence: a termination overrides a live row, an unknown status doesn't.
    sort_key = struct("transaction_date", -status_rank())
    is_covered = coalesce(is_live(), lit(False))
    with_last_break = with_key_aggregates(
        combined, KEY_COLUMNS, last_break=F.max(when(~is_covered, sort_key))
    )
    members = with_last_break.groupBy(*KEY_COLUMNS).agg(
        bool_or("is_live").alias("is_live"),
        (count("is_subscriber") > 0).alias("is_subscriber"),
        F.min(
            when(is_covered & (sort_key > col("last_break")), col("transaction_date"))
        ).alias("covered_since"),
    )

    person_window = Window.partitionBy("platform_id")
    payer_window = person_window.orderBy(
        desc("is_subscriber"), asc_nulls_last("covered_since"), "sponsor_id"
    )
    rank_columns = {
        "payer_order": row_number().over(payer_window),
        "coverages": count("*").over(person_window),
    }
    return (
        members.filter("is_live")
        .drop("is_live")
        .withColumns(rank_columns)
        .filter(col("coverages") > 1)
    )
