"""Skew-resistant per-key aggregation and top-N selection that avoid sending all of a hot key's rows to one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, lit, row_number

from rollkeeper.plans.hot_keys import HotKeys, row_salt
from rollkeeper.plans.joins import lookup_join

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_key_aggregates(
    df: DataFrame, key_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row of ``df``. Null keys are grouped like any other value.

    Regular keys use a window, which costs one shuffle. Hot keys are aggregated to one row each and
    joined back by broadcast, so their rows are not shuffled.
    """
    window = Window.partitionBy(*key_cols)
    window_exprs = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    hot_keys = HotKeys.find(df, key_cols)
    if not hot_keys:
        return df.withColumns(window_exprs)
    regular_rows, hot_rows = hot_keys.split(df)
    hot_aggregates = hot_rows.groupBy(*key_cols).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return regular_rows.withColumns(window_exprs).unionByName(
        lookup_join(hot_rows, broadcast(hot_aggregates), key_cols, nulls_match=True)
    )


def reduce_and_partition_by_key(
    df: DataFrame, key_cols: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``reducer(df)`` partitioned by ``key_cols``, so windows over the key need no further shuffle.

    ``reducer`` must return a bounded number of rows per key, such as one per day, and must accept its own
    output. Hot keys are pre-aggregated before repartitioning. All other keys are shuffled only once.
    """
    if hot_keys := HotKeys.find(df, key_cols):
        regular_rows, hot_rows = hot_keys.split(df)
        df = regular_rows.unionByName(reducer(hot_rows))
    return reducer(df.repartition(*key_cols))


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    return _limit_per_group(df, key_cols, order_by, 1).drop("_position")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], size: int
) -> DataFrame:
    """Return the first ``size`` rows of each group, with their ``position`` and the total ``group_size``.

    Group sizes are aggregated separately, since a window count would need all of a group's rows in one task.
    ``df`` is therefore read twice; materialize it first if it is expensive to compute.
    """
    top_rows = _limit_per_group(df, group_cols, order_by, size).withColumnRenamed(
        "_position", "position"
    )
    group_sizes = df.groupBy(*group_cols).agg(count("*").alias("group_size"))
    return lookup_join(top_rows, group_sizes, group_cols, "inner", nulls_match=True)


def _limit_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], size: int
) -> DataFrame:
    """Limit each group in two stages: a partial limit on subsets of the group, then a final limit on the results.

    For small sizes, the optimizer applies the partial limit on the map side. Otherwise, groups are split by salting.
    """
    if size < 1:
        raise ValueError("size must be positive")

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("_position", position).filter(
            col("_position") <= size
        )

    if size >= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        df = take_top_n(
            df.withColumn("_salt", row_salt(df)), *group_cols, "_salt"
        ).drop("_salt", "_position")
    return take_top_n(df, *group_cols)


def aggregate_at_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at each named grain, finest first. Columns outside a row's ``grain`` are null.

    Unlike ``rollup``, a grain with no grouping columns returns a row even when the input is empty.
    """
    levels = (
        df.groupBy(*columns).agg(*aggregates).select(lit(name).alias("grain"), "*")
        for name, columns in grains.items()
    )
    return reduce(
        lambda acc, level: acc.unionByName(level, allowMissingColumns=True), levels
    )
