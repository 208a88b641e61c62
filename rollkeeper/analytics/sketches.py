"""Approximate distinct counts and heavy-hitter detection without shuffling all keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    shiftright,
    xxhash64,
)

from rollkeeper.functions.status import has_key
from rollkeeper.functions.times import month_start
from rollkeeper.plans.groups import aggregate_at_grains
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import KEY_COLUMNS

# HyperLogLog with 2**13 registers: about 4 KB per sketch and a standard error of about 1.2%.
SKETCH_BITS = 13

# Hash buckets per potential heavy key. At most 1 / BUCKETS_PER_HEAVY_KEY of the buckets can be heavy.
BUCKETS_PER_HEAVY_KEY = 32


def people_sketches(history: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the platform ids in the history, per sponsor and month."""
    dated = history.filter(isnotnull("transaction_date"))
    # Hash the id first: the sketch skips empty strings, which must count as valid ids here.
    sketch = hll_sketch_agg(xxhash64("platform_id"), SKETCH_BITS)
    return dated.groupBy(
        "sponsor_id", month_start(col("transaction_date")).alias("month_start")
    ).agg(sketch.alias("sketch"))


def estimate_people(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ``people`` per sponsor and month, per sponsor, per month and overall."""
    grains = {
        "sponsor_month": ["sponsor_id", "month_start"],
        "sponsor": ["sponsor_id"],
        "month": ["month_start"],
        "total": [],
    }
    return aggregate_at_grains(
        sketches, grains, hll_sketch_estimate(hll_union_agg("sketch")).alias("people")
    )


def find_heavy_keys(records: DataFrame, share: float) -> DataFrame:
    """Return keys that account for at least ``share`` of all keyed records, with per-key and total row counts.

    A first pass counts records per hash bucket. A heavy key must fall in a heavy bucket, of which there
    are at most 1 / ``share``, so only keys in those buckets are counted. There are no false negatives,
    and ``estimated_rows`` is exact despite its name.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    bucket = shiftright(
        xxhash64(*KEY_COLUMNS),
        max(64 - math.ceil(math.log2(BUCKETS_PER_HEAVY_KEY / share)), 0),
    )
    keys = records.filter(has_key()).select(*KEY_COLUMNS, bucket.alias("bucket"))
    total = keys.count()
    is_heavy = col("count") / max(total, 1) >= share

    heavy_buckets = materialize(
        keys.groupBy("bucket").count().filter(is_heavy).select("bucket"),
        "heavy-buckets",
    )
    heavy_keys = (
        salted_lookup_join(keys, heavy_buckets, ["bucket"], "left_semi")
        .groupBy(*KEY_COLUMNS)
        .count()
        .filter(is_heavy)
    )
    return heavy_keys.select(
        *KEY_COLUMNS,
        col("count").alias("estimated_rows"),
        lit(total).cast("long").alias("total_rows"),
    )
