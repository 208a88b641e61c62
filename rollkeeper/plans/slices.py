"""Range-partition ordered rows into similarly sized slices using sampled boundaries."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    get,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from rollkeeper.functions.literals import number_array
from rollkeeper.functions.times import TIMESTAMP_FORMAT_OPTIONS
from rollkeeper.plans.hot_keys import SAMPLE_HITS, key_hash, row_salt, get_num_splits

# Sorted output is written as one file per partition, so this minimum avoids small files.
MIN_PART_ROWS = 2_000


@dataclass(frozen=True)
class Cuts:
    """Range boundaries: a sorted array literal of ``count`` points, each a key hash and a sort key value."""

    point: Column
    points: Column
    count: int

    @classmethod
    def sample(
        cls, df: DataFrame, key_cols: Sequence[str], sort_key: Column, slice_rows: int
    ) -> "Cuts":
        """Sample a boundary about every ``slice_rows`` rows per key. Choose a value that yields few boundaries."""
        point = struct(key_hash(key_cols).alias("key"), sort_key.alias("position"))
        step = min(SAMPLE_HITS, slice_rows)
        sample_df = df.select(point.alias("point")).sample(step / slice_rows, seed=0)
        row_num = row_number().over(
            Window.partitionBy("point.key").orderBy("point.position")
        )
        bounds_df = sample_df.withColumn("place", row_num).filter(
            col("place") % step == 0
        )

        # Serialize as JSON so the points enter the plan as a single literal, with no time zone conversion.
        json_points = {
            text
            for (text,) in bounds_df.select(
                to_json("point", TIMESTAMP_FORMAT_OPTIONS)
            ).collect()
        }
        point_type = sample_df.schema["point"].dataType.toNullable()
        points = from_json(
            lit(f"[{','.join(json_points)}]"),
            ArrayType(point_type),
            TIMESTAMP_FORMAT_OPTIONS,
        )
        return cls(point.cast(point_type), sort_array(points), len(json_points))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` id that increases with the sort key: odd on a boundary, even between boundaries.

        The binary search is unrolled into projections, which use codegen; a lambda would be interpreted.
        """
        df = df.withColumns({"_slice": lit(0), "_point": self.point})
        for bit in reversed(range((2 * self.count).bit_length())):
            candidate = col("_slice") + (1 << bit)
            boundary = get(self.points, shiftright(candidate - 1, 1))
            reaches_boundary = (
                boundary < col("_point") if bit else boundary <= col("_point")
            )
            df = df.withColumn(
                "_slice", when(reaches_boundary, candidate).otherwise(col("_slice"))
            )
        return df.drop("_point")

    def in_lanes(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` id and a ``_lane`` salt within each slice.

        Rows exactly on a boundary are tied, so range partitioning can't split them. They are salted instead.
        """
        is_on_boundary = col("_slice") % 2 == 1
        return self.numbered(df).withColumn(
            "_lane", when(is_on_boundary, row_salt(df)).otherwise(0)
        )


def sort_with_rank(
    df: DataFrame, sort_col: str, rank_col: str, values: DataFrame | None = None
) -> DataFrame:
    """Sort ``df`` globally by one column, nulls first, and prepend a rank column, using a single shuffle.

    Exact slice sizes determine each slice's starting rank and output position. ``values`` can be a
    cheaper DataFrame with exactly the same values in ``sort_col``.
    """
    values = (df if values is None else values).select(sort_col)
    total_rows = max(values.count(), 1)
    num_splits = get_num_splits(df.sparkSession)
    boundaries = Cuts.sample(
        values, (), col(sort_col), slice_rows=total_rows // num_splits + 1
    )
    counts_by_slice = dict(
        boundaries.numbered(values).groupBy("_slice").count().collect()
    )
    slice_sizes = [
        counts_by_slice.get(slice_id, 0) for slice_id in range(2 * boundaries.count + 1)
    ]
    slice_size = get(number_array(slice_sizes, "long"), "_slice")
    slice_offset = get(
        number_array(accumulate(slice_sizes, initial=0), "long"), "_slice"
    )

    # Tied rows can go anywhere within their slice, so the salt spreads them across the partitions it spans.
    position = slice_offset + floor(slice_size * col("_lane") / num_splits)
    num_partitions = min(num_splits // 2, total_rows // MIN_PART_ROWS + 1)
    sliced_df = boundaries.in_lanes(df).withColumn(
        "_part", floor(position / total_rows * num_partitions).cast("int")
    )
    rank = slice_offset + F.rank().over(
        Window.partitionBy("_part", "_slice").orderBy(sort_col)
    )
    ranked_df = sliced_df.repartitionById(num_partitions, "_part").withColumn(
        rank_col, rank
    )
    return ranked_df.sortWithinPartitions("_part", "_slice", sort_col).select(
        rank_col, *df.columns
    )
