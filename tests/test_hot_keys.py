"""Skew-aware plans match their naive equivalents and spread hot keys across tasks."""

import random
import re
from bisect import bisect_left
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    length,
    lit,
    nullif,
    spark_partition_id,
    struct,
    to_json,
    upper,
    when,
)

from rollkeeper.plans.as_of import as_of_join
from rollkeeper.plans.groups import (
    GROUP_LIMIT_SETTING,
    first_per_key,
    with_key_aggregates,
    reduce_and_partition_by_key,
    top_n_per_group,
)
from rollkeeper.plans.hot_keys import HotKeys
from rollkeeper.plans.joins import lookup_join, salted_lookup_join
from rollkeeper.plans.ordered import (
    next_non_null,
    apply_ordered_by_key,
    previous_non_null,
    running_total,
)
from rollkeeper.plans.slices import sort_with_rank
from rollkeeper.schemas import LONG, STRING, TIMESTAMP, layout
from tests.support import row_multiset, make_df, plan_text, session_settings

ROWS = 240_000
TASKS = 24


@pytest.fixture
def many_small_tasks(spark):
    """Simulate cluster-scale shuffles by disabling auto-broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.shuffle.partitions": str(TASKS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark, many_small_tasks):
    """Return a DataFrame where the key 'hot' has a third of the rows and other keys have about ten each."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").otherwise((row_id % 24_001).cast("string"))
    value = when(row_id % 7 > 1, F.hash(row_id) % 1000)
    return spark.range(ROWS, numPartitions=TASKS).select(
        key.alias("key"), "id", value.alias("value")
    )


def largest_task_share(df):
    """Return the fraction of rows processed by the largest task in the final stage."""
    sizes = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


def assert_same_rows(actual_df, expected_df):
    def checksum(df):
        return df.agg(
            F.count("*"),
            F.sum(F.hash(to_json(struct(*expected_df.columns))).cast("long")),
        ).first()

    assert checksum(actual_df) == checksum(expected_df)


def test_only_high_frequency_keys_are_detected_as_hot(skewed):
    _, hot_df = HotKeys.find(skewed, ["key"]).split(skewed)
    assert row_multiset(hot_df.select("key").distinct()) == {("hot",): 1}
    assert not HotKeys.find(skewed, ["id"])


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_distributes_exact_duplicates(skewed, how):
    keys_df = skewed.select("key")
    lookup_df = (
        keys_df.distinct().filter(length("key") != 4).withColumn("fact", upper("key"))
    )
    joined_df = salted_lookup_join(keys_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, keys_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.2


def test_salted_join_distributes_hot_key_from_single_partition(skewed):
    joined_df = salted_lookup_join(
        skewed.coalesce(1), skewed.groupBy("key").count(), ["key"]
    )
    assert largest_task_share(joined_df) < 0.2


def test_small_lookup_table_is_broadcast_without_shuffle(spark, skewed, capsys):
    lookup_df = make_df(
        spark, layout(key=STRING, fact=LONG), [{"key": "hot", "fact": 1}]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1mb"}):
        salted_lookup_join(skewed, lookup_df, ["key"]).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "_salt" not in plan
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_batch_prefilters_large_table_with_semi_join(spark, skewed, capsys, how):
    batch_df = make_df(
        spark, layout(id=LONG), [{"id": row_id} for row_id in (7, 7, -1, None)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        joined_df = salted_lookup_join(batch_df, skewed, ["id"], how)
        joined_df.explain()
        assert row_multiset(joined_df) == row_multiset(batch_df.join(skewed, "id", how))
    assert re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)


def test_hot_key_is_reduced_before_partitioning_by_key(skewed):
    def get_latest_per_value(df):
        return first_per_key(df, ["key", "value"], [desc("id")])

    reducer_inputs = []
    reduced_df = reduce_and_partition_by_key(
        skewed,
        ["key"],
        lambda df: reducer_inputs.append(df) or get_latest_per_value(df),
    )
    assert_same_rows(
        reduced_df, skewed.groupBy("key", "value").agg(F.max("id").alias("id"))
    )
    assert all(largest_task_share(df) < 0.2 for df in reducer_inputs)


def test_aqe_splits_skewed_join_with_aggregated_lookup(spark, skewed):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        assert (
            largest_task_share(
                lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
            )
            < 0.2
        )


def test_key_aggregates_handle_hot_null_key(skewed):
    df = skewed.withColumn("key", nullif("key", lit("hot")))
    result_df = with_key_aggregates(df, ["key"], least=F.min("value"))
    assert_same_rows(
        result_df,
        df.withColumn("least", F.min("value").over(Window.partitionBy("key"))),
    )
    assert largest_task_share(result_df) < 0.2


def test_sliced_scans_match_window_functions(skewed):
    value = col("value")
    scans = {
        "before": previous_non_null("value"),
        "after": next_non_null("value"),
        "total": running_total(coalesce(value, lit(0))),
    }
    result_df = apply_ordered_by_key(
        skewed, ["key"], lambda df, scanner: scanner.scan(df, [col("id")], **scans)
    )

    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    asc_window, desc_window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("id"), desc("id"))
    )
    expected_columns = {
        "before": last(value, True).over(asc_window),
        "after": last(value, True).over(desc_window),
        "total": F.sum(coalesce(value, lit(0))).over(cumulative_window),
    }
    assert_same_rows(result_df, skewed.withColumns(expected_columns))
    assert largest_task_share(result_df) < 0.2


def test_sort_with_rank_orders_globally_and_splits_ties_across_files(skewed, tmp_path):
    df = skewed.withColumn("key", when(col("id") % 1000 != 1, col("key")))
    sort_with_rank(df, "key", "rank").write.parquet(str(tmp_path / "sorted"))
    files = [
        pq.read_table(path) for path in sorted(Path(tmp_path, "sorted").glob("part-*"))
    ]

    keys = [
        (key is not None, key or "")
        for file in files
        for key in file["key"].to_pylist()
    ]
    assert len(keys) == ROWS and keys == sorted(keys)
    assert [rank for file in files for rank in file["rank"].to_pylist()] == [
        bisect_left(keys, key) + 1 for key in keys
    ]
    assert max(file.num_rows for file in files) < 0.2 * ROWS


def test_top_n_applies_group_limit_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2).filter(
        col("key") == "hot"
    )
    assert row_multiset(top_df, "id", "position", "group_size") == {
        (ROWS - 3, 1, ROWS // 3): 1,
        (ROWS - 6, 2, ROWS // 3): 1,
    }
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(("size", "optimizer_limit"), [(1000, "1000"), (2, "-1")])
def test_top_n_uses_salting_without_group_limit_pushdown(
    spark, skewed, size, optimizer_limit
):
    with session_settings(spark, {GROUP_LIMIT_SETTING: optimizer_limit}):
        top_df = top_n_per_group(skewed, ["key"], [desc("id")], size).filter(
            col("key") == "hot"
        )
        assert row_multiset(top_df, "id", "position") == {
            (ROWS - 3 * rank, rank): 1 for rank in range(1, size + 1)
        }
        assert re.search(r"hashpartitioning\(key#\d+, _salt", plan_text(top_df))


@pytest.mark.usefixtures("small_keys_are_hot")
def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(0)
    times = [
        None,
        *(
            datetime(2024, 3, 10) + timedelta(minutes=20 * step)
            for step in [*range(12), 5, 5, 5, 5]
        ),
    ]

    def make_events(count, id_column):
        keys = ["hot"] * 20 + [None, *map(str, range(30))]
        return [
            {"key": rng.choice(keys), "time": rng.choice(times), id_column: i}
            for i in range(count)
        ]

    rows = make_events(400, "row")
    entries = make_events(300, "entry")
    joined_df = as_of_join(
        make_df(spark, layout(key=STRING, time=TIMESTAMP, row=LONG), rows),
        make_df(spark, layout(key=STRING, time=TIMESTAMP, entry=LONG), entries),
        ["key"],
        "time",
    )

    def get_expected_match(row):
        candidates = [
            e
            for e in entries
            if row["key"] and row["time"] and e["time"] and e["key"] == row["key"]
        ]
        earlier = [
            (entry["time"], -entry["entry"])
            for entry in candidates
            if entry["time"] <= row["time"]
        ]
        next_time = min(
            (entry["time"] for entry in candidates if entry["time"] > row["time"]),
            default=None,
        )
        return row["row"], -max(earlier)[1] if earlier else None, next_time

    assert row_multiset(joined_df, "row", "latest.entry", "next_time") == {
        get_expected_match(row): 1 for row in rows
    }
