"""As-of join of timestamped rows to validity intervals, without sorting the rows or grouping them by key.

Time is bucketed at several scales, each 16 times coarser than the last. An interval is indexed at the finest
scale whose buckets are longer than the interval, so it spans at most two buckets. A key's intervals don't
overlap, so no bucket holds more than 17. Each row then probes its time bucket at every scale used by its key.
These are plain lookup joins: the rows are not shuffled if the intervals can be broadcast, and are salted otherwise.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    sequence,
    struct,
)

from rollkeeper.functions.times import timestamp_literal, seconds_between
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize

# Sentinel end for open-ended intervals, in epoch microseconds. Later than any timestamp.
_OPEN_END_MICROS = 1 << 59


def join_as_of(
    df: DataFrame, intervals: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Inner join each row on ``key`` to the interval valid at ``time_col``, added as an ``interval`` struct.

    ``intervals`` should already be materialized. Each covers ``[valid_from, valid_to)`` and is open-ended if
    ``valid_to`` is null.
    """
    start = _epoch_micros("valid_from")
    end = coalesce(_epoch_micros("valid_to"), lit(_OPEN_END_MICROS))
    with_scale = intervals.select(
        "*", struct("*").alias("interval"), length(F.hex(end - start)).alias("scale")
    )
    scales = materialize(
        with_scale.groupBy(key).agg(collect_set("scale").alias("scales")),
        "interval-scales",
    )
    bucketed = with_scale.withColumn(
        "slot", explode(sequence(_time_bucket(start), _time_bucket(end - 1)))
    )
    buckets = materialize(
        bucketed.groupBy(key, "scale", "slot").agg(
            collect_list("interval").alias("filed")
        ),
        "slots",
    )

    def contains_time(interval: Column) -> Column:
        return (interval["valid_from"] <= col(time_col)) & coalesce(
            col(time_col) < interval["valid_to"], lit(True)
        )

    probes = salted_lookup_join(df, scales, [key], "inner").withColumn(
        "scale", explode("scales")
    )
    candidates = salted_lookup_join(
        probes.withColumn("slot", _time_bucket(_epoch_micros(time_col))),
        buckets,
        [key, "scale", "slot"],
        "inner",
    )
    return candidates.select(
        *df.columns, explode(F.filter("filed", contains_time)).alias("interval")
    )


def _epoch_micros(time_col: str) -> Column:
    return (
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), col(time_col))
        * 1_000_000
    ).cast("long")


def _time_bucket(microseconds: Column) -> Column:
    return call_function("shiftright", microseconds, col("scale") * 4)
