"""Delivery-level checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from rollkeeper.functions.status import has_key, is_live, terminates
from rollkeeper.operators.feed import conform_feed, is_own_record
from rollkeeper.plans.groups import first_per_key, reduce_and_partition_by_key
from rollkeeper.plans.joins import lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import KEY_COLUMNS
from rollkeeper.sources.tables import write_partitioned

HOLD = "hold"
RELEASE = "release"

# Default maximum share of a sponsor's live members that one delivery may terminate.
TERMINATION_LIMIT = 0.3


def termination_shares(feed: DataFrame, current: DataFrame, limit: float) -> DataFrame:
    """Compute the share of each sponsor's live members its delivery would terminate, flagging any above ``limit``."""
    terminating_keys = (
        feed.filter(is_own_record() & terminates())
        .select(*KEY_COLUMNS)
        .distinct()
        .withColumn("leaves", lit(True))
    )
    sponsor_counts = (
        current.filter(is_live())
        .join(terminating_keys, list(KEY_COLUMNS), "left")
        .groupBy("sponsor_id")
        .agg(count("*").alias("live_members"), count("leaves").alias("terminating"))
    )
    share = col("terminating") / col("live_members")
    return sponsor_counts.withColumns({"share": share, "is_held": share > limit})


@dataclass(frozen=True)
class GuardedFeed:
    """Per-sponsor ``termination_shares`` results, with the feed split into held and released records."""

    verdicts: DataFrame
    held: DataFrame
    released: DataFrame


def guard_mass_termination(
    feed: DataFrame, current: DataFrame, limit: float, folder: str
) -> GuardedFeed:
    """Quarantine deliveries whose termination share exceeds ``limit``, since no feed can undo a termination.

    Every record is written to the ``route=hold`` or ``route=release`` partition under ``folder``.
    """
    feed = conform_feed(feed, ["delivered_by"])
    shares = materialize(termination_shares(feed, current, limit), "termination-shares")
    held_sponsors = shares.filter("is_held").select(
        col("sponsor_id").alias("delivered_by"), lit(HOLD).alias("route")
    )
    routed = write_partitioned(
        lookup_join(feed, held_sponsors, ["delivered_by"]).fillna({"route": RELEASE}),
        "route",
        folder,
    )
    return GuardedFeed(
        shares,
        *(
            routed.filter(col("route") == route).drop("route")
            for route in (HOLD, RELEASE)
        ),
    )


def compare_deliveries(backlog: DataFrame) -> DataFrame:
    """Count added, dropped and retained members and termination flag changes since the sponsor's previous delivery.

    A lag over one row per member and date finds the member's previous appearance. The member is retained if
    that was in the previous delivery; added and dropped counts are derived from the delivery sizes.
    """
    delivery_key = ["delivered_by", "batch_date"]
    member_key = [*KEY_COLUMNS, "delivered_by"]

    def deduplicate_per_date(df: DataFrame) -> DataFrame:
        return first_per_key(df, [*member_key, "batch_date"], [desc("is_flagged")])

    member_records = reduce_and_partition_by_key(
        backlog.select(*KEY_COLUMNS, *delivery_key, terminates().alias("is_flagged")),
        member_key,
        deduplicate_per_date,
    )
    member_window = Window.partitionBy(*member_key).orderBy("batch_date")
    member_records = member_records.withColumns(
        {
            "last_listed": lag("batch_date").over(member_window),
            "was_flagged": lag("is_flagged").over(member_window),
        }
    )
    is_flagged = col("is_flagged")
    was_flagged = col("was_flagged")
    counts_by_last_listed = member_records.groupBy(*delivery_key, "last_listed").agg(
        count_if(has_key()).alias("members"),
        count_if(has_key() & is_flagged & ~was_flagged).alias("newly_flagged"),
        count_if(has_key() & was_flagged & ~is_flagged).alias("unflagged"),
    )
    deliveries = counts_by_last_listed.groupBy(*delivery_key).agg(
        F.sum("members").alias("size"),
        F.max(struct("last_listed", "members", "newly_flagged", "unflagged")).alias(
            "most_recent"
        ),
    )

    sponsor_window = Window.partitionBy("delivered_by").orderBy("batch_date")
    with_previous = deliveries.withColumns(
        {
            "previous_date": lag("batch_date").over(sponsor_window),
            "previous_size": lag("size").over(sponsor_window),
        }
    )

    def get_retained_count(field_name: str) -> Column:
        most_recent = col("most_recent")
        return when(
            most_recent["last_listed"] == col("previous_date"), most_recent[field_name]
        ).otherwise(0)

    retained_count = get_retained_count("members")
    return with_previous.filter(isnotnull("previous_date")).select(
        *delivery_key,
        "previous_date",
        (col("size") - retained_count).alias("added"),
        (col("previous_size") - retained_count).alias("dropped"),
        retained_count.alias("kept"),
        get_retained_count("newly_flagged").alias("newly_flagged"),
        get_retained_count("unflagged").alias("unflagged"),
    )
