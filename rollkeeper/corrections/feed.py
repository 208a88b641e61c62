"""Corrections for unambiguous errors in a feed, made before it is applied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from rollkeeper.audits.quality import find_near_miss_keys
from rollkeeper.functions.spelling import is_missed_termination
from rollkeeper.functions.text import is_filled
from rollkeeper.operators.feed import conform_feed
from rollkeeper.plans.joins import lookup_join, salted_lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import KEY_COLUMNS


def correct_feed(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return all feed records, with mistyped keys and misspelled termination flags corrected.

    A mistyped key would enroll a member twice, and a misspelled flag would leave a member eligible. A key is
    replaced only if it matches exactly one stored key after normalization and the member ids also match.
    ``as_delivered`` holds the original key and flag of a corrected record, and is null for all others.
    """
    feed = conform_feed(feed)
    # Materialize the corrections so their size is known; if it is small, the feed is not shuffled.
    corrections = materialize(_key_corrections(feed, current), "key-corrections")
    joined = salted_lookup_join(feed, corrections, [*KEY_COLUMNS, "member_id"])

    corrected_cols = {
        name: coalesce(col("_stored_key")[name], name) for name in KEY_COLUMNS
    }
    corrected_cols["is_terminated"] = when(is_missed_termination(), "true").otherwise(
        col("is_terminated")
    )
    as_delivered = when(
        isnotnull("_stored_key") | is_missed_termination(), struct(*corrected_cols)
    )
    return (
        joined.withColumn("as_delivered", as_delivered)
        .withColumns(corrected_cols)
        .drop("_stored_key")
    )


def _key_corrections(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Map each mistyped key with a unique match to that ``_stored_key`` and its ``member_id``."""
    rename_map = {name: f"stored_{name}" for name in KEY_COLUMNS}
    members_with_id = current.filter(is_filled("member_id")).select(
        *KEY_COLUMNS, "member_id", struct(*KEY_COLUMNS).alias("_stored_key")
    )
    unambiguous_keys = find_near_miss_keys(feed, current).filter(col("candidates") == 1)
    matched = lookup_join(
        unambiguous_keys,
        members_with_id.withColumnsRenamed(rename_map),
        list(rename_map.values()),
        "inner",
    )
    return matched.select(*KEY_COLUMNS, "member_id", "_stored_key")


def mended_records(corrected_feed: DataFrame) -> DataFrame:
    """Return the records that ``correct_feed`` changed, with new and original values, to report to the sponsor."""
    original = col("as_delivered")
    return corrected_feed.filter(original.isNotNull()).select(
        "delivered_by",
        "member_id",
        *KEY_COLUMNS,
        "is_terminated",
        *(original[name].alias(f"delivered_{name}") for name in KEY_COLUMNS),
        original["is_terminated"].alias("delivered_flag"),
    )
