"""Joins that handle skewed keys and avoid shuffling a large table for a small batch."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from rollkeeper.plans.hot_keys import HotKeys, KeyCounts, row_salt, get_num_splits

# Prefiltering a table by a batch's keys is only worthwhile if the table is this many times larger.
PREFILTER_RATIO = 10


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key) so that adaptive query execution (AQE) can split hot keys.

    AQE only optimizes a skewed join if both sides come directly from a shuffle. A lookup table just aggregated
    by the join key would keep its partitioning and silently disable the optimization. Also joining on the key's
    hash forces a shuffle on each side and gives the sort a cheap leading column. There is no broadcast
    hint: Spark broadcasts the lookup table if its measured size is small enough.
    """
    key_aliases = {name: f"_fact_{name}" for name in on}
    equal = equal_null if nulls_match else operator.eq
    condition = [xxhash64(*on) == xxhash64(*key_aliases.values())]
    condition += [equal(col(name), col(alias)) for name, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
    counts: KeyCounts | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` that salts hot keys itself, regardless of their size or the session's settings.

    If ``lookup_df`` is small enough to broadcast, ``df`` isn't shuffled. Otherwise, hot keys are detected by
    sampling ``df`` or the cheaper proxy table ``like``. Their rows are salted, and their lookup rows are
    replicated once per salt value. Passing ``counts`` for ``df`` skips the sampling.
    """
    if _fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, on, how, nulls_match=nulls_match)
    lookup_df = lookup_df if nulls_match else prefilter_by_keys(lookup_df, df, on)
    hot_keys = HotKeys.find(df if like is None else like, on, counts)
    if not hot_keys:
        return lookup_join(df, lookup_df, on, how, nulls_match=nulls_match)
    num_salts = when(hot_keys.is_hot(), get_num_splits(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn(
        "_salt", when(hot_keys.is_hot(), row_salt(df)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(
        salted_df, replicated_df, [*on, "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


def prefilter_by_keys(
    table_df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table_df`` to the join keys in ``batch_df`` if worthwhile; otherwise return it unchanged.

    A left or anti join can't broadcast its left side, so even a tiny batch would shuffle the whole table.
    If the batch's keys can be broadcast and are small relative to the table, a semi join filters it first.
    """
    keys_df = batch_df.select(*on)
    if (
        batch_df.isStreaming
        or _fits_broadcast(table_df)
        or not _fits_broadcast(keys_df)
    ):
        return table_df
    should_prefilter = _estimated_bytes(keys_df) * PREFILTER_RATIO < _estimated_bytes(
        table_df
    )
    return (
        table_df.join(keys_df, list(on), "left_semi") if should_prefilter else table_df
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate the optimizer uses to pick a join strategy. Based on file sizes; triggers no job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
