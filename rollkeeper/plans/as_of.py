"""A point-in-time (as-of) join that avoids a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from rollkeeper.functions.times import descending_time_key
from rollkeeper.plans.ordered import (
    Scanner,
    next_non_null,
    apply_ordered_by_key,
    previous_non_null,
)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its timestamp.

    Adds ``latest``, a struct of the matched row's non-key columns, and ``next_time``, the timestamp of the
    next ``right`` row. Timestamp ties resolve to the smallest struct. Rows with a null timestamp or key
    column never match. The inputs are unioned, sorted and scanned once. ``like`` is a cheaper DataFrame
    with a similar key distribution.
    """
    value_cols = [name for name in right.columns if name not in (*key_cols, time_col)]
    right_entries = right.dropna(subset=[*key_cols, time_col]).select(
        *key_cols, time_col, struct(*value_cols, time_col).alias("_entry")
    )
    unioned = left.unionByName(right_entries, allowMissingColumns=True)
    # Nulls sort first, so in descending time order a left row precedes the right rows with the same timestamp.
    descending_order = [descending_time_key(col(time_col)), col("_entry")]

    def match_entries(events: DataFrame, scanner: Scanner) -> DataFrame:
        scanned = scanner.scan(
            events,
            descending_order,
            _earlier=next_non_null("_entry"),
            _later=previous_non_null("_entry"),
        )
        latest = when(isnotnull(time_col), col("_earlier")).alias("latest")
        return scanned.filter(isnull("_entry")).select(
            *left.columns, latest, col("_later")[time_col].alias("next_time")
        )

    return apply_ordered_by_key(unioned, key_cols, match_entries, like)
