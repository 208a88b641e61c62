"""Tests for source mixing: hand-calculated target sizes and the sampling used to reach them."""

import pytest
from pyspark.sql.functions import lit

from rollkeeper.llm.mixing import (
    weights_by_source,
    mix_sources,
    cyclic_weights,
    compute_sampling_rates,
)
from tests.llm.corpora import make_documents, with_clashing_columns
from tests.support import row_multiset, plan_text


def compute_targets(spark, source_sizes, *args):
    rates_df = compute_sampling_rates(
        spark.createDataFrame(list(source_sizes.items()), "source string, size long"),
        *args,
    )
    return dict(rates_df.select("source", "target").collect())


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # Splitting 1,500 words 5:2:1:5 caps B at 20. Null would get 925 of the rest but is capped at 800, then "a" at 400.
    targets = compute_targets(
        spark,
        {"B": 10, "a": 200, "é": 390, None: 400},
        cyclic_weights([5, 2, 1]),
        1.5,
        2,
    )
    assert targets == pytest.approx({"B": 20, "a": 400, "é": 280, None: 800})


def test_empty_or_zero_weight_sources_get_zero_target_even_when_under_budget(spark):
    targets = compute_targets(
        spark,
        {"empty": 0, "unlisted": 90, "small": 10},
        weights_by_source({"empty": 9, "small": 1}),
        1,
        3,
    )
    assert targets == {"empty": 0, "unlisted": 0, "small": 30}


@pytest.mark.usefixtures("small_keys_are_hot")
def test_replicates_by_integer_rate_and_samples_remainder_deterministically(spark):
    documents_df = make_documents(
        spark,
        *((n, "two words", None, "down" if n % 3 else "up") for n in range(6_000)),
    )
    options = {"weigh": weights_by_source({"up": 3, "down": 1}), "total_share": 1.0}
    mixed_df = mix_sources(documents_df, **options)
    copy_counts = row_multiset(mixed_df, "source", "copy")
    expected = {("up", 0): 2_000, ("up", 1): 2_000, ("up", 2): 500, ("down", 0): 1_500}
    assert (
        copy_counts == pytest.approx(expected, rel=0.1)
        and copy_counts["up", 1] == 2_000
    )
    assert (
        row_multiset(mixed_df)
        == row_multiset(mix_sources(documents_df.repartition(7), **options))
        != row_multiset(mix_sources(documents_df, **options, seed=1))
    )
    assert "Python" not in plan_text(mixed_df)


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, "a b", None, None),
        (1, None, None, None),
        (2, "", None, "s"),
        *[(3, "x " * 100_000, None, "s")] * 2,
    ]
    documents_df = with_clashing_columns(make_documents(spark, *rows)).withColumn(
        "copy", lit("theirs")
    )
    mixed_df = mix_sources(documents_df, cyclic_weights([1]), total_share=2, max_rate=2)
    assert mixed_df.columns == documents_df.columns
    assert row_multiset(mixed_df.drop("copy")) == row_multiset(
        documents_df.union(documents_df).drop("copy")
    )
    assert row_multiset(mixed_df, "copy") == {(0,): 5, (1,): 5}
    assert mix_sources(documents_df.limit(0), cyclic_weights([1])).isEmpty()
