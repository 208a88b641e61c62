"""Corrections to stored rows. Each function returns at most one row per member, in the status table schema.

Corrections to a member are based only on the delivery from that member's own sponsor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from rollkeeper.functions.spelling import loose_platform_id, means_active
from rollkeeper.functions.status import CLAIMED, TERMINATED, UNCLAIMED, is_live
from rollkeeper.functions.text import is_filled
from rollkeeper.maintenance.recovery import get_latest_rows
from rollkeeper.operators.feed import is_own_record
from rollkeeper.plans.joins import lookup_join, salted_lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import (
    ACCOUNT_COLUMNS,
    ATTRIBUTE_COLUMNS,
    KEY_COLUMNS,
    STATUS_COLUMNS,
)

# Maximum fraction of a sponsor's live members that a delivery can omit and still count as a full snapshot.
OMISSION_LIMIT = 0.1


def find_reinstatements(
    feed: DataFrame, current: DataFrame, history: DataFrame
) -> DataFrame:
    """Return rows that reinstate terminated members who are active again in the feed.

    All of a member's feed records must be active, and at least one must be newer than the termination.
    If the member's latest live history row is claimed, that status and its account are restored.
    Otherwise the member is reinstated as unclaimed.
    """
    by_member = feed.filter(is_own_record()).groupBy(*KEY_COLUMNS)
    feed_summary = by_member.agg(
        bool_and(means_active()).alias("is_active"),
        F.max("transaction_date").alias("listed_at"),
    )
    terminated = current.filter(col("status") == TERMINATED).join(
        feed_summary, list(KEY_COLUMNS)
    )
    to_reinstate = terminated.filter(
        col("is_active") & (col("listed_at") > col("transaction_date"))
    )
    to_reinstate = materialize(
        to_reinstate.select(*STATUS_COLUMNS), "returning-members"
    )

    live_history = salted_lookup_join(
        history.filter(is_live()),
        to_reinstate.select(*KEY_COLUMNS),
        KEY_COLUMNS,
        "left_semi",
    )
    latest_claims = get_latest_rows(live_history).filter(col("status") == CLAIMED)
    accounts = latest_claims.select(
        *KEY_COLUMNS, struct(*ACCOUNT_COLUMNS).alias("account")
    )
    was_claimed = isnotnull("account")
    restored_cols = {
        name: when(was_claimed, col("account")[name]).otherwise("")
        for name in ACCOUNT_COLUMNS
    }
    restored_cols["status"] = when(was_claimed, CLAIMED).otherwise(UNCLAIMED)
    return (
        to_reinstate.join(accounts, list(KEY_COLUMNS), "left")
        .withColumns(restored_cols)
        .select(*STATUS_COLUMNS)
    )


def find_terminations_by_omission(
    feed: DataFrame, current: DataFrame, limit: float = OMISSION_LIMIT
) -> DataFrame:
    """Return rows that terminate live members missing from their sponsor's full snapshot, preserving their account.

    To be safe, a member counts as present if any record in the delivery has the same normalized platform id.
    Members are excluded if their row is newer than the snapshot's latest record, or has a date while the
    snapshot has none. A sponsor is skipped if it omits more than the fraction ``limit`` of its remaining
    live members, or delivered nothing.
    """
    if not 0 <= limit < 1:
        raise ValueError(f"limit must be at least 0 and less than 1, not {limit}")
    normalized_id = loose_platform_id().alias("person")
    feed_keys = feed.select(
        normalized_id, col("delivered_by").alias("sponsor_id")
    ).distinct()
    snapshot_times = feed.groupBy(col("delivered_by").alias("sponsor_id")).agg(
        F.max("transaction_date").alias("made_at")
    )
    candidates = salted_lookup_join(
        current.filter(is_live()),
        materialize(snapshot_times, "list-times"),
        ["sponsor_id"],
        "inner",
    )
    expected_members = candidates.filter(
        "transaction_date IS NULL OR transaction_date <= made_at"
    ).drop("made_at")
    omitted = lookup_join(
        expected_members.select("*", normalized_id),
        feed_keys,
        ["person", "sponsor_id"],
        "left_anti",
    ).drop("person")
    omitted = materialize(omitted, "omitted-members")

    omitted_counts = omitted.groupBy("sponsor_id").agg(count("*").alias("omitted"))
    sponsor_counts = (
        expected_members.groupBy("sponsor_id")
        .agg(count("*").alias("live"))
        .join(omitted_counts, "sponsor_id")
    )
    sponsors_within_limit = materialize(
        sponsor_counts.filter(col("omitted") / col("live") <= limit).select(
            "sponsor_id"
        ),
        "sponsors",
    )
    return salted_lookup_join(
        omitted, sponsors_within_limit, ["sponsor_id"], "left_semi"
    ).withColumn("status", lit(TERMINATED))


def find_attribute_updates(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return stored rows with a stale member id or group, updated from the feed and otherwise unchanged.

    A feed value is used only if all of the member's non-blank values agree, so blanks never overwrite
    stored values and the row for a placeholder id shared by many people is left unchanged.
    """

    def get_unique_value(name: str) -> Column:
        value = when(is_filled(name), col(name))
        return when(F.min(value) == F.max(value), F.min(value)).alias(f"listed_{name}")

    feed_attributes = (
        feed.filter(is_own_record())
        .groupBy(*KEY_COLUMNS)
        .agg(*map(get_unique_value, ATTRIBUTE_COLUMNS))
    )
    updated_cols = {
        name: coalesce(f"listed_{name}", name) for name in ATTRIBUTE_COLUMNS
    }
    is_stale = ~array(*updated_cols.values()).eqNullSafe(array(*ATTRIBUTE_COLUMNS))
    return (
        current.join(feed_attributes, list(KEY_COLUMNS))
        .filter(is_stale)
        .withColumns(updated_cols)
        .select(*STATUS_COLUMNS)
    )
