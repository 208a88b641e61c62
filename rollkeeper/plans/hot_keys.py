"""Detect hot (skewed) keys that have too many rows for one task, such as placeholder ids.

Hot keys are detected by sampling, unless an earlier step has already computed key counts. Detection only affects
partitioning: every plan that uses the result returns the same rows regardless of which keys are marked hot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType

# A key with fewer rows than this is never worth splitting.
MIN_ROWS_SETTING = "spark.rollkeeper.minHotKeyRows"
DEFAULT_MIN_ROWS = 20_000

# Expected number of sampled rows for a key of that size.
SAMPLE_HITS = 20

# Caps the number of hot keys and range boundaries collected into a plan, regardless of data or cluster size.
MAX_SPLITS = 20_000


def get_num_splits(spark: SparkSession) -> int:
    """Return the number of splits a table needs to keep all cores busy."""
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return min(2 * num_tasks, MAX_SPLITS)


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count that a key must exceed to be considered hot."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def key_hash(key_cols: Sequence[str]) -> Column:
    """Return a non-null hash of the key columns."""
    return xxhash64(*key_cols) if key_cols else lit(0)


def row_salt(df: DataFrame) -> Column:
    """Return a per-row salt below ``get_num_splits`` that, unlike a random salt, is stable across task retries.

    The salt hashes the row's simple-typed columns and its partition id, so even exact duplicates are spread out.
    This reads all of those columns, so drop any that aren't needed first.
    """
    simple_types = (StringType, NumericType, DateType, TimestampNTZType)
    hash_cols = (
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, simple_types)
    )
    return pmod(
        F.hash(spark_partition_id(), *hash_cols), get_num_splits(df.sparkSession)
    )


@dataclass(frozen=True)
class KeyCounts:
    """Precomputed table statistics: the ``total`` row count and the maximum row count (``most``) per ``key``.

    ``saved`` contains at least the keys above ``get_min_hot_key_rows``; ``size`` names its row count column.
    """

    saved: DataFrame
    key: Sequence[str]
    size: str
    total: int
    most: int

    def hashes_over(self, threshold: int) -> list[int]:
        """Return the hashes of keys with more than ``threshold`` rows. Skips the read if there are none."""
        if self.most <= threshold:
            return []
        hashes_df = (
            self.saved.filter(col(self.size) > threshold)
            .select(key_hash(self.key))
            .distinct()
        )
        return sorted(hashed for (hashed,) in hashes_df.collect())


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with more than ``share_rows`` rows. Falsy if there are none."""

    key: Sequence[str]
    hashes: Sequence[int] = ()
    share_rows: int = DEFAULT_MIN_ROWS

    @classmethod
    def find(
        cls, df: DataFrame, key_cols: Sequence[str], counts: KeyCounts | None = None
    ) -> "HotKeys":
        """Find the keys that exceed one split's share of the rows. There are at most ``get_num_splits`` of them.

        Scans the key columns once. If ``df`` is expensive to compute, pass its source table instead.
        Passing ``counts`` for the key or a subset of its columns skips the scan. Streaming DataFrames can't be
        sampled and are left to adaptive query execution.
        """
        if df.isStreaming:
            return cls(key_cols)
        spark = df.sparkSession
        num_splits = get_num_splits(spark)
        min_rows = get_min_hot_key_rows(spark)
        if counts:
            threshold = max(min_rows, round(counts.total / num_splits))
            return cls(counts.key, counts.hashes_over(threshold), threshold)

        rate = min(SAMPLE_HITS / min_rows, 1.0)
        sample_df = df.select(key_hash(key_cols).alias("hash")).sample(rate, seed=0)
        hits = dict(
            sample_df.rollup("hash").count().orderBy(desc("count")).take(num_splits + 1)
        )
        threshold = max(min_rows, round(hits.pop(None, 0) / rate / num_splits))
        return cls(
            key_cols,
            sorted(
                hashed for hashed, count in hits.items() if count / rate > threshold
            ),
            threshold,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return key_hash(self.key).isin(*self.hashes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
        return df.filter(~self.is_hot()), df.filter(self.is_hot())
