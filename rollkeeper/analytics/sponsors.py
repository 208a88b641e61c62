"""Sponsor-level analytics: status rollups, member overlap and moves between sponsors."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    last,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from rollkeeper.functions.status import CLAIMED, TERMINATED, UNCLAIMED, is_live
from rollkeeper.plans.groups import aggregate_at_grains, reduce_and_partition_by_key
from rollkeeper.plans.joins import lookup_join
from rollkeeper.schemas import KEY_COLUMNS


def status_rollup(current: DataFrame) -> DataFrame:
    """Compute member counts by status and the claim rate of live members per group, per sponsor and overall."""
    counts = {"members": F.count("*")}
    counts |= {
        f"n_{status}": count_if(col("status") == status)
        for status in (CLAIMED, UNCLAIMED, TERMINATED)
    }
    groups = current.groupBy("sponsor_id", "sub_client").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    grains = {
        "group": ["sponsor_id", "sub_client"],
        "sponsor": ["sponsor_id"],
        "total": [],
    }
    totals = aggregate_at_grains(
        groups, grains, *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts)
    )
    live_count = col("n_claimed") + col("n_unclaimed")
    return totals.withColumns(
        {
            "n_other": col("members") - live_count - col("n_terminated"),
            "claim_rate": try_divide("n_claimed", live_count),
        }
    )


def sponsor_overlap(current: DataFrame) -> DataFrame:
    """Count the people live under both sponsors of each pair, and compute the pair's Jaccard similarity.

    People are pre-aggregated by sponsor combination, an array bounded by the number of sponsors.
    Only distinct combinations are exploded into pairs, and each distinct pair yields one result row.
    """
    live = current.filter(is_live())
    people = live.groupBy("platform_id").agg(
        sort_array(collect_list("sponsor_id")).alias("sponsors")
    )
    combinations = (
        people.filter(size("sponsors") > 1)
        .groupBy("sponsors")
        .agg(F.count("*").alias("people"))
    )
    exploded = combinations.select(
        "people", "sponsors", posexplode("sponsors").alias("index", "sponsor_a")
    )
    later_sponsors = F.slice("sponsors", col("index") + 2, size("sponsors"))
    overlaps = (
        exploded.select(
            "people", "sponsor_a", explode(later_sponsors).alias("sponsor_b")
        )
        .groupBy("sponsor_a", "sponsor_b")
        .agg(F.sum("people").alias("shared"))
    )

    member_counts = live.groupBy("sponsor_id").count()
    for side in "ab":
        overlaps = lookup_join(
            overlaps,
            member_counts.toDF(f"sponsor_{side}", f"people_{side}"),
            [f"sponsor_{side}"],
            "inner",
        )
    return overlaps.withColumn(
        "jaccard", col("shared") / (col("people_a") + col("people_b") - col("shared"))
    )


def sponsor_moves(history: DataFrame, max_gap: timedelta) -> DataFrame:
    """Match a person's first termination per sponsor to their next enrollment with another, within ``max_gap``.

    Only the first enrollment and termination per person and sponsor are used. Events are scanned newest first,
    tracking the next two enrollments: if the nearest is with the same sponsor, the second is used.
    """
    event_type = when(is_live(), "joined").when(col("status") == TERMINATED, "left")
    all_events = history.select(
        *KEY_COLUMNS, event_type.alias("kind"), col("transaction_date").alias("time")
    ).dropna()

    def get_earliest_events(df: DataFrame) -> DataFrame:
        return df.groupBy(*KEY_COLUMNS, "kind").agg(F.min("time").alias("time"))

    events = reduce_and_partition_by_key(
        all_events, ["platform_id"], get_earliest_events
    )

    is_enrollment = col("kind") == "joined"
    newest_first_window = Window.partitionBy("platform_id").orderBy(
        desc("time"), "kind", desc("sponsor_id")
    )
    later_events_window = newest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    with_next_enrollments = events.withColumn(
        "nearest",
        last(when(is_enrollment, struct("sponsor_id", "time")), True).over(
            later_events_window
        ),
    )
    with_next_enrollments = with_next_enrollments.withColumn(
        "second",
        last(when(is_enrollment, col("nearest")), True).over(later_events_window),
    )

    target = when(
        col("nearest.sponsor_id") != col("sponsor_id"), col("nearest")
    ).otherwise(col("second"))
    return with_next_enrollments.filter(
        ~is_enrollment & (target["time"] <= col("time") + lit(max_gap))
    ).select(
        "platform_id",
        col("sponsor_id").alias("from_sponsor"),
        target["sponsor_id"].alias("to_sponsor"),
        col("time").alias("terminated_at"),
        target["time"].alias("joined_at"),
    )
