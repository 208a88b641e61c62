"""Impact analysis: the updates to stored members that the status job would apply or skip."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    equal_null,
    get,
    least,
    lit,
    xxhash64,
)

from rollkeeper.functions.ordering import min_attributes
from rollkeeper.functions.status import (
    TERMINATED,
    derived_status,
    has_key,
    is_change,
    is_live,
    member_changes,
)
from rollkeeper.functions.text import is_filled
from rollkeeper.operators.feed import is_own_record, summarize_members
from rollkeeper.operators.status import (
    changed_status,
    get_stored_statuses,
    with_stored_status,
)
from rollkeeper.plans.groups import top_n_per_group
from rollkeeper.plans.joins import lookup_join, salted_lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import (
    ACCOUNT_COLUMNS,
    ATTRIBUTE_COLUMNS,
    KEY_COLUMNS,
    REQUIRED_FEED_COLUMNS,
)


def find_cross_sponsor_overwrites(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Find stored statuses that would be overwritten because a delivery lists another sponsor's members."""
    cross_sponsor_members = summarize_members(
        feed.filter(has_key() & ~is_own_record()), per=["delivered_by"]
    )
    new_member_status = get(
        member_changes(col("flags"), lit(None).cast("struct<status: string>")), 0
    )
    joined = lookup_join(
        cross_sponsor_members,
        current.select(*KEY_COLUMNS, col("status").alias("stored_status")),
        KEY_COLUMNS,
        "inner",
    )
    return joined.select(
        "delivered_by",
        *KEY_COLUMNS,
        "stored_status",
        new_member_status.alias("written_status"),
        "feed_rows",
    ).filter(~equal_null("stored_status", "written_status"))


def find_missing_members(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Find live members missing from their sponsor's delivery. The job leaves them eligible."""
    feed_keys = feed.filter(is_own_record()).select(*KEY_COLUMNS).distinct()
    unmatched = current.filter(is_live()).join(
        feed_keys, list(KEY_COLUMNS), "left_anti"
    )
    feed_sponsors = feed.select(col("delivered_by").alias("sponsor_id")).distinct()
    missing = salted_lookup_join(
        unmatched,
        materialize(feed_sponsors, "sponsors"),
        ["sponsor_id"],
        "inner",
        like=current,
    )
    return missing.select(
        *KEY_COLUMNS, "member_id", "sub_client", "status", "transaction_date"
    )


def find_blocked_reinstatements(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Find terminated members whose feed records are all active. The job never reinstates them."""
    members = summarize_members(feed, F.max("transaction_date").alias("last_listed_at"))
    active = members.filter(col("flags.active") == col("feed_rows"))
    terminated = current.filter(col("status") == TERMINATED).withColumnRenamed(
        "transaction_date", "terminated_at"
    )
    is_newer = coalesce(col("last_listed_at") > col("terminated_at"), lit(False))
    blocked = active.join(terminated, list(KEY_COLUMNS))
    return blocked.select(
        *KEY_COLUMNS,
        "terminated_at",
        "feed_rows",
        "last_listed_at",
        is_newer.alias("is_newer"),
    )


def find_destructive_changes(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Find stored members whose status or user account link would be cleared by the upsert."""
    with_account_flag = current.withColumn(
        "has_account", reduce(or_, map(is_filled, ACCOUNT_COLUMNS))
    )
    members = summarize_members(feed).join(
        get_stored_statuses(with_account_flag, ["has_account"]), list(KEY_COLUMNS)
    )
    with_changes = members.withColumn(
        "changes", member_changes(col("flags"), col("stored"))
    )
    old_status = col("stored.status")
    new_status = get("changes", 0)
    updates = with_changes.filter(F.size("changes") > 0).select(
        *KEY_COLUMNS,
        old_status.alias("old_status"),
        new_status.alias("new_status"),
        (old_status.isNotNull() & new_status.isNull()).alias("loses_status"),
        col("stored.has_account").alias("loses_account"),
    )
    return updates.filter(col("loses_status") | col("loses_account"))


def find_attribute_drift(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Find members whose stored member id or group stays stale because the job only writes status changes."""
    stored = col("stored")
    is_up_to_date = equal_null("member_id", stored["member_id"]) & equal_null(
        "sub_client", stored["sub_client"]
    )
    is_stale = ~is_change(derived_status(stored), stored) & ~is_up_to_date
    members = (
        with_stored_status(
            feed.select(*REQUIRED_FEED_COLUMNS), current, ATTRIBUTE_COLUMNS
        )
        .filter(stored.isNotNull())
        .groupBy(
            *KEY_COLUMNS,
            stored["member_id"].alias("stored_member_id"),
            stored["sub_client"].alias("stored_sub_client"),
        )
        .agg(bool_and(is_stale).alias("is_stale"), min_attributes().alias("least"))
    )
    feed_attributes = {
        "feed_member_id": col("least.member_id"),
        "feed_sub_client": col("least.sub_client"),
    }
    return (
        members.filter("is_stale")
        .withColumns(feed_attributes)
        .drop("is_stale", "least")
    )


def sample_changes(
    feed: DataFrame, current: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` changes per sponsor and new status for manual review, with their sampling ``weight``.

    The changes with the smallest seeded hashes are selected, so the sample is uniform within each stratum and
    independent of row order, duplicates and task retries.
    """
    changes = materialize(changed_status(feed.filter(has_key()), current), "changes")
    hash_order = [xxhash64(lit(seed), *KEY_COLUMNS, "status"), col("platform_id")]
    sampled = top_n_per_group(changes, ["sponsor_id", "status"], hash_order, size)
    stratum_size = col("group_size")
    weight = stratum_size / least(stratum_size, lit(size))
    return sampled.select(
        *KEY_COLUMNS,
        "status",
        stratum_size.alias("stratum_size"),
        weight.alias("weight"),
    )
