"""Operational reports for the status job: counts, previews and the final status listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, size, struct, when

from rollkeeper.functions.status import has_key, statuses_by_flag, sum_flag_counts
from rollkeeper.operators.feed import conform_feed, summarize_members
from rollkeeper.operators.status import (
    changed_status,
    derive_status,
    detect_feed_changes,
    get_stored_statuses,
)
from rollkeeper.plans.groups import top_n_per_group
from rollkeeper.plans.scratch import materialize
from rollkeeper.plans.slices import sort_with_rank
from rollkeeper.schemas import KEY_COLUMNS, REQUIRED_FEED_COLUMNS

DONE = "done"
SKIPPED = "skipped"
FAILED = "failed"


def run_outcome() -> Column:
    """Return a run's outcome: failed if ``event_id`` is null, skipped if ``feed_rows`` is zero, otherwise done."""
    return (
        when(col("event_id").isNull(), FAILED)
        .when(col("feed_rows") == 0, SKIPPED)
        .otherwise(DONE)
    )


def transition_counts(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Count feed records (``n``) by stored status, derived status and whether the member is new."""
    members = summarize_members(conform_feed(feed)).join(
        get_stored_statuses(current), list(KEY_COLUMNS), "left"
    )
    flag_counts = members.groupBy("stored").agg(
        sum_flag_counts(col("flags")).alias("flags")
    )
    stored = col("stored")
    outcomes = (
        struct(status.alias("new_status"), col("flags")[flag].alias("n"))
        for flag, status in statuses_by_flag(stored).items()
    )
    return (
        flag_counts.select("stored", inline(array(*outcomes)))
        .filter(col("n") > 0)
        .groupBy(
            stored["status"].alias("old_status"),
            "new_status",
            stored.isNull().alias("is_new"),
        )
        .agg(F.sum("n").alias("n"))
    )


def dry_run_counts(runs: DataFrame, feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return the outcome and counts that each sponsor's run would report, without writing anything.

    ``changes`` is the size of the change set; ``rows_sent`` is the number of records those changes fan out to.
    """
    change_count = when(has_key(), size("changes")).otherwise(0)
    sponsor_counts = (
        detect_feed_changes(feed, current, per_delivery=True)
        .groupBy(col("delivered_by").alias("sponsor_id"))
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum(change_count).alias("changes"),
            F.sum(change_count * col("feed_rows")).alias("rows_sent"),
        )
    )
    run_counts = (
        runs.join(sponsor_counts, "sponsor_id", "left")
        .fillna(0)
        .withColumn("outcome", run_outcome())
    )
    is_done = col("outcome") == DONE
    counts_if_done = (
        when(is_done, col(name)).otherwise(0).alias(name)
        for name in ("changes", "rows_sent")
    )
    return run_counts.select(
        "sponsor_id", "outcome", "feed_rows", "stored_rows", *counts_if_done
    )


def change_preview(feed: DataFrame, current: DataFrame, limit: int = 20) -> DataFrame:
    """Return each delivery's first ``limit`` changes in key order, with its total change count."""
    changes = materialize(changed_status(feed, current, per_delivery=True), "changes")
    top_changes = top_n_per_group(
        changes,
        ["delivered_by"],
        [col(name) for name in (*KEY_COLUMNS, "status")],
        limit,
    )
    preview = top_changes.withColumnsRenamed(
        {"position": "line_no", "group_size": "total_changes"}
    )
    return preview.select(
        "delivered_by", "line_no", *KEY_COLUMNS, "status", "total_changes"
    )


def stored_preview(feed: DataFrame, current: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` stored rows by platform id and the total row count for each sponsor with a delivery."""
    delivering_sponsors = (
        conform_feed(feed, ["delivered_by"])
        .select(col("delivered_by").alias("sponsor_id"))
        .distinct()
    )
    top_rows = top_n_per_group(current, ["sponsor_id"], [col("platform_id")], limit)
    preview = top_rows.join(delivering_sponsors, "sponsor_id", "left_semi")
    return preview.select(
        col("position").alias("line_no"),
        *current.columns,
        col("group_size").alias("stored_rows")
    )


def status_listing(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return every feed record with its status derived per delivery, sorted and ranked by platform id."""
    feed = conform_feed(feed, ["delivered_by"]).select(
        *REQUIRED_FEED_COLUMNS, "delivered_by"
    )
    records = derive_status(feed, current, per_delivery=True)
    listing = records.select(
        *KEY_COLUMNS, "delivered_by", "member_id", "is_terminated", "status"
    )
    return sort_with_rank(listing, "platform_id", "sort_rank", values=feed)
