"""Feed validation and aggregations that don't depend on stored state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from rollkeeper.functions.status import count_flags, has_key
from rollkeeper.schemas import KEY_COLUMNS, REQUIRED_FEED_COLUMNS, STRING
from rollkeeper.validation import require_columns

NULL_KEY = "null_key"
OTHER_SPONSOR = "other_sponsor"


def conform_feed(feed: DataFrame, extra_required_cols: Sequence[str] = ()) -> DataFrame:
    """Validate required columns, cast numeric ids and boolean flags to strings, and drop ``status`` if present.

    Without the cast, Spark would compare a numeric id with a stored id numerically, so 1 would match '01'.
    """
    require_columns(feed, (*REQUIRED_FEED_COLUMNS, *extra_required_cols), "feed")
    string_casts = {
        field.name: col(field.name).cast(STRING)
        for field in feed.schema
        if field.name in (*REQUIRED_FEED_COLUMNS, "delivered_by")
        and field.dataType != STRING
    }
    return (
        feed.withColumns(string_casts).drop("status")
        if string_casts or "status" in feed.columns
        else feed
    )


def is_own_record() -> Column:
    """Return whether a record was delivered by its own sponsor. The result is never null."""
    return col("sponsor_id").eqNullSafe(col("delivered_by"))


def rejection_reason() -> Column:
    """Return the reason the job would drop or misclassify a record, or null if the record is valid."""
    return when(~has_key(), NULL_KEY).when(~is_own_record(), OTHER_SPONSOR)


def summarize_members(
    feed: DataFrame, *aggregates: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Group by member key and ``per``, returning the record count (``feed_rows``) and flag counts (``flags``).

    The counts use map-side partial aggregation, so each task emits one row even for a heavily repeated
    placeholder id.
    """
    return feed.groupBy(*KEY_COLUMNS, *per).agg(
        count("*").alias("feed_rows"), count_flags().alias("flags"), *aggregates
    )
