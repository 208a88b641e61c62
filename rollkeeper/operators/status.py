"""Derive statuses from a feed and detect changes against the current table.

With ``per_delivery``, each record is evaluated as it would be in the run for its ``delivered_by`` sponsor.
That run loads only that sponsor's rows, so members of any other sponsor are treated as new.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from rollkeeper.functions.ordering import status_rank
from rollkeeper.functions.status import (
    KNOWN_STATUSES,
    derived_status,
    count_flags,
    has_key,
    member_changes,
)
from rollkeeper.operators.feed import conform_feed
from rollkeeper.plans.hot_keys import KeyCounts
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.schemas import KEY_COLUMNS, STATUS_COLUMNS


def _scope_columns(per_delivery: bool) -> list[str]:
    return ["delivered_by"] if per_delivery else []


def _stored_key(per_delivery: bool) -> list[Column]:
    return [
        *map(col, KEY_COLUMNS),
        *(col("sponsor_id").alias(name) for name in _scope_columns(per_delivery)),
    ]


def get_stored_statuses(
    current: DataFrame, extra_cols: Sequence[str] = (), *, per_delivery: bool = False
) -> DataFrame:
    """Return each key with the ``stored`` struct used by the status rules: ``status`` plus any ``extra_cols``."""
    return current.select(
        *_stored_key(per_delivery), struct("status", *extra_cols).alias("stored")
    )


def with_stored_status(
    records: DataFrame,
    current: DataFrame,
    extra_cols: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``stored`` struct to ``records``, null if no current row matches. See ``salted_lookup_join`` for ``like``."""
    return salted_lookup_join(
        records, get_stored_statuses(current, extra_cols), KEY_COLUMNS, like=like
    )


def derive_status(
    feed: DataFrame, current: DataFrame, *, per_delivery: bool = False
) -> DataFrame:
    """Return every feed record with all of its columns and its derived ``status``."""
    scope_cols = _scope_columns(per_delivery)
    stored = get_stored_statuses(current, per_delivery=per_delivery)
    records = salted_lookup_join(
        conform_feed(feed, scope_cols), stored, [*KEY_COLUMNS, *scope_cols]
    )
    return records.withColumn("status", derived_status(col("stored"))).drop("stored")


def detect_feed_changes(
    feed: DataFrame, current: DataFrame, *, per_delivery: bool = False
) -> DataFrame:
    """Return one row per key in either table, with ``feed_rows``, ``stored_rows`` and an array of ``changes``.

    The tables are unioned and counted in a single aggregation. This avoids a sort, combines hot key
    records on the map side, and exposes duplicate keys in the current table at no extra cost.
    """
    key_cols = [*KEY_COLUMNS, *_scope_columns(per_delivery)]
    is_feed_row = col("is_listed")
    feed_records = conform_feed(feed, _scope_columns(per_delivery)).select(
        *key_cols, "is_terminated", lit(True).alias("is_listed")
    )
    rank = when(isnotnull("status"), status_rank()).alias("rank")
    stored_records = current.filter(has_key()).select(
        *_stored_key(per_delivery), rank, lit(False).alias("is_listed")
    )
    members = (
        feed_records.unionByName(stored_records, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            count_if(is_feed_row).alias("feed_rows"),
            count_if(~is_feed_row).alias("stored_rows"),
            count_flags(among=is_feed_row).alias("flags"),
            F.min("rank").alias("rank"),
        )
    )
    # The status rules treat all unknown statuses the same, so a single placeholder covers them.
    status = get(lit([*KNOWN_STATUSES, "unknown"]), "rank")
    member_states = members.withColumn(
        "stored", when(col("stored_rows") > 0, struct(status.alias("status")))
    )
    changes = member_changes(col("flags"), col("stored"))
    return member_states.select(
        *key_cols, "feed_rows", "stored_rows", changes.alias("changes")
    )


def changed_status(
    feed: DataFrame, current: DataFrame, *, per_delivery: bool = False
) -> DataFrame:
    """Return the change set: distinct pairs of key and derived ``status`` that are not in the current table.

    Equivalent to the derived statuses EXCEPT the stored statuses, including null keys, but scans the
    current table once instead of twice.
    """
    feed_changes = detect_feed_changes(feed, current, per_delivery=per_delivery)
    return feed_changes.select(
        *_scope_columns(per_delivery), *KEY_COLUMNS, explode("changes").alias("status")
    )


def changed_members(feed_changes: DataFrame) -> DataFrame:
    """Filter the output of ``detect_feed_changes`` to non-null keys that have ``changes``."""
    return feed_changes.filter(has_key() & (size("changes") > 0)).select(
        *KEY_COLUMNS, "changes"
    )


def get_changed_records(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return the feed records of changed members, repeated once per change with that change as ``status``."""
    return explode_changes(feed, changed_members(detect_feed_changes(feed, current)))


def explode_changes(
    feed: DataFrame,
    changes_by_key: DataFrame,
    per: Sequence[str] = (),
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Join records to their ``changes`` on the member key and ``per``, emitting one row per change (at most three).

    Retains the ``per`` columns and the feed columns that are in the status schema. See
    ``salted_lookup_join`` for ``counts``.
    """
    join_keys, feed = [*KEY_COLUMNS, *per], conform_feed(feed)
    keyed_records = feed.filter(has_key()).select(
        *(name for name in feed.columns if name in (*STATUS_COLUMNS, *per))
    )
    changes = changes_by_key.select(*join_keys, col("changes").alias("_changes"))
    joined = salted_lookup_join(
        keyed_records, changes, join_keys, "inner", counts=counts
    )
    return joined.withColumn("status", explode("_changes")).drop("_changes")
