"""Feed data quality checks: blank values, duplicate keys, misspelled flags and mistyped ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    size,
    struct,
    trim,
    when,
)

from rollkeeper.functions.spelling import is_missed_termination, normalized_key
from rollkeeper.functions.status import (
    has_key,
    is_live,
    member_changes,
    statuses_by_flag,
    terminates,
)
from rollkeeper.operators.feed import summarize_members
from rollkeeper.operators.status import get_stored_statuses
from rollkeeper.plans.joins import lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import KEY_COLUMNS, REQUIRED_FEED_COLUMNS


def profile_columns(feed: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct counts and the maximum length per delivery and required column."""
    unpivoted = feed.unpivot(
        "delivered_by", list(REQUIRED_FEED_COLUMNS), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("delivered_by", "column_name", "value").agg(
        count("*").alias("rows")
    )
    value, trimmed = col("value"), trim("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return value_counts.groupBy("delivered_by", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(trimmed == "").alias("blank_count"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def find_key_conflicts(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return duplicate member keys with their counts of feed rows, distinct rows, statuses and fan-out rows."""
    distinct_records = (
        feed.filter(has_key()).groupBy(*feed.columns).agg(count("*").alias("_copies"))
    )
    duplicates = summarize_members(
        distinct_records, F.sum("_copies").alias("listings")
    ).filter(col("listings") > 1)

    flags, stored = col("flags"), col("stored")
    status_arrays = (
        when(flags[flag_type] > 0, array(status)).otherwise(array())
        for flag_type, status in statuses_by_flag(stored).items()
    )
    return duplicates.join(
        get_stored_statuses(current), list(KEY_COLUMNS), "left"
    ).select(
        *KEY_COLUMNS,
        col("listings").alias("feed_rows"),
        col("feed_rows").alias("distinct_rows"),
        size(array_distinct(concat(*status_arrays))).cast("long").alias("statuses"),
        (col("listings") * size(member_changes(flags, stored))).alias("fanout_rows"),
    )


def audit_flag_spellings(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return each delivery's termination flag spellings, how the job parses them, and row and live member counts.

    A spelling is suspect if it indicates a termination that the job does not recognize.
    """
    flag_counts = feed.groupBy("delivered_by", "is_terminated", *KEY_COLUMNS).agg(
        count("*").alias("rows")
    )
    live_members = current.filter(is_live()).select(
        *KEY_COLUMNS, lit(True).alias("is_live")
    )
    spellings = (
        lookup_join(flag_counts, live_members, KEY_COLUMNS)
        .groupBy("delivered_by", "is_terminated")
        .agg(F.sum("rows").alias("row_count"), count("is_live").alias("live_members"))
    )
    read_as = (
        when(terminates(), "terminated")
        .when(isnull("is_terminated"), "unknown")
        .otherwise("not_terminated")
    )
    return spellings.select(
        "delivered_by",
        "is_terminated",
        read_as.alias("read_as"),
        is_missed_termination().alias("is_suspect"),
        "row_count",
        "live_members",
    )


def find_near_miss_keys(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return feed keys that match a stored key only after normalizing padding, case and leading zeros.

    Each row includes the number of matching stored keys (``candidates``) and the smallest of them.
    """
    normalized_cols = normalized_key()
    stored_keys = current.select(*KEY_COLUMNS)
    new_keys = (
        feed.filter(has_key())
        .select(*KEY_COLUMNS)
        .distinct()
        .join(stored_keys, list(KEY_COLUMNS), "left_anti")
    )
    # New keys are rare. Materialize them so their size is known; if it is small, the stored keys are not shuffled.
    new_keys = materialize(
        new_keys.withColumns(normalized_cols), "unstored-keys"
    ).filter(col("loose_platform_id") != "")
    candidates = (
        lookup_join(
            stored_keys.withColumns(normalized_cols),
            new_keys.select(*normalized_cols).distinct(),
            list(normalized_cols),
            "left_semi",
        )
        .groupBy(*normalized_cols)
        .agg(count("*").alias("candidates"), F.min(struct(*KEY_COLUMNS)).alias("least"))
    )
    min_key_cols = (col("least")[name].alias(f"stored_{name}") for name in KEY_COLUMNS)
    return lookup_join(new_keys, candidates, list(normalized_cols), "inner").select(
        *KEY_COLUMNS, "candidates", *min_key_cols
    )
