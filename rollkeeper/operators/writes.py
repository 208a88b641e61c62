"""Deduplicate queued status writes, which may be redelivered or arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, struct

from rollkeeper.functions.ordering import attribute_sort_fields, status_rank
from rollkeeper.functions.status import has_key
from rollkeeper.plans.groups import first_per_key
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.schemas import ATTRIBUTE_COLUMNS, KEY_COLUMNS


def deduplicate_by_write_id(writes: DataFrame) -> DataFrame:
    """Keep each member's write with the highest ``write_id``, matching last-write-wins upsert semantics."""
    return first_per_key(writes.filter(has_key()), KEY_COLUMNS, [desc("write_id")])


def deduplicate_by_time(writes: DataFrame) -> DataFrame:
    """Keep each member's latest write, treating null dates as oldest and breaking ties by highest ``write_id``.

    Implemented as an aggregation, so it also works on streaming DataFrames.
    """
    order_cols = ["transaction_date", "write_id"]
    other_cols = [
        name for name in writes.columns if name not in (*KEY_COLUMNS, *order_cols)
    ]
    latest = (
        writes.filter(has_key())
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(struct(*order_cols, *other_cols)).alias("write"))
    )
    return latest.select(*KEY_COLUMNS, "write.*").select(*writes.columns)


def deduplicate_by_precedence(writes: DataFrame) -> DataFrame:
    """Keep each member's write with the highest status precedence, and add the number of ``candidates``.

    Ties are broken by lowest member id, group and ``write_id``, so the result is independent of arrival order.
    """
    other_cols = [
        name
        for name in writes.columns
        if name not in (*KEY_COLUMNS, *ATTRIBUTE_COLUMNS, "write_id")
    ]
    ranked_write = struct(
        status_rank().alias("rank"), *attribute_sort_fields(), "write_id", *other_cols
    )
    by_member = writes.filter(has_key()).groupBy(*KEY_COLUMNS)
    deduplicated = by_member.agg(
        F.min(ranked_write).alias("write"),
        count_distinct("write_id").alias("candidates"),
    )
    return deduplicated.select(*KEY_COLUMNS, "write.*", "candidates").select(
        *writes.columns, "candidates"
    )


def find_unrecorded_events(writes: DataFrame, history: DataFrame) -> DataFrame:
    """Return writes whose ``event_id`` is not yet in the history table, deduplicated by ``write_id``."""
    deduplicated = writes.dropDuplicates(["write_id"])
    return salted_lookup_join(
        deduplicated,
        history.select("event_id").distinct(),
        ["event_id"],
        "left_anti",
        like=writes,
    )
