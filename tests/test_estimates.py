"""Tests comparing approximate aggregations and samples with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from rollkeeper.analytics.queries import approx_changed_members, approx_claim_delay
from rollkeeper.analytics.sketches import find_heavy_keys
from rollkeeper.audits.impact import sample_changes
from rollkeeper.catalog import sql_statement
from rollkeeper.dataset import Dataset
from tests.support import (
    row_multiset,
    make_feed_df,
    read_rows,
    feed_record,
    run_sql,
    make_status_df,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    ids_by_group = defaultdict(set)
    for row in read_rows(data_dir, "status_history"):
        if row["transaction_date"]:
            sponsor = row["sponsor_id"]
            month = row["transaction_date"].date().replace(day=1)
            grains = [
                ("sponsor_month", sponsor, month),
                ("sponsor", sponsor, None),
                ("month", None, month),
            ]
            for group in [*grains, ("total", None, None)]:
                ids_by_group[group].add(row["platform_id"])

    estimates = {
        tuple(row[:3]): row.people
        for row in approx_changed_members(spark, data_dir).collect()
    }
    assert estimates.keys() == ids_by_group.keys()
    for group, ids in ids_by_group.items():
        assert abs(estimates[group] - len(ids)) <= max(0.05 * len(ids), 2), group


def test_claim_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for sponsor, _, microseconds in run_sql(data_dir, sql_statement("claim_delays"))[1]:
        if microseconds is not None:
            for group in (sponsor, None):
                delays[group].append(microseconds // 1_000_000)

    rows = approx_claim_delay(spark, data_dir).collect()
    assert {row.sponsor_id: row.claims for row in rows} == {
        group: len(values) for group, values in delays.items()
    }
    for sponsor, claim_count, *estimates in rows:
        sorted_delays = sorted(delays[sponsor])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * claim_count)
            max_rank = math.ceil((quantile + 0.005) * claim_count)
            assert estimate in sorted_delays[max(min_rank - 1, 0) : max_rank]


def test_heavy_key_threshold_is_inclusive(spark):
    records = (
        [feed_record("", "false")] * 4
        + [feed_record("almost", "false")] * 3
        + [feed_record(None, "false")] * 50
    )
    feed_df = make_feed_df(
        spark, *records, *(feed_record(f"p{i}", "false") for i in range(33))
    )
    assert row_multiset(find_heavy_keys(feed_df, share=0.1)) == {("", "s1", 4, 40): 1}
    assert (
        sum(
            row.estimated_rows
            for row in find_heavy_keys(feed_df, share=1e-30).collect()
        )
        == 40
    )


def test_stratified_sample_has_expected_size_and_weight_and_ignores_duplicates(
    spark, odd_dir
):
    dataset = Dataset(spark, odd_dir)
    changes = {
        change
        for change in run_sql(odd_dir, sql_statement("changed_status"))[1]
        if None not in change[:2]
    }
    stratum_sizes = Counter(change[1:] for change in changes)
    sample = row_multiset(sample_changes(dataset.feed, dataset.current, size=5, seed=1))

    assert set(sample.values()) == {1} and {row[:3] for row in sample} <= changes
    assert Counter(row[1:] for row in sample) == {
        (*stratum, size, size / min(size, 5)): min(size, 5)
        for stratum, size in stratum_sizes.items()
    }
    assert (
        row_multiset(
            sample_changes(
                dataset.feed.union(dataset.feed).repartition(3),
                dataset.current,
                size=5,
                seed=1,
            )
        )
        == sample
    )
    assert (
        row_multiset(sample_changes(dataset.feed, dataset.current, size=5, seed=2))
        != sample
    )


def test_changes_are_sampled_uniformly(spark):
    num_sponsors, num_members = 1000, 8
    feed_df = make_feed_df(
        spark,
        *(
            feed_record(f"p{p}", "true", f"s{s}")
            for s in range(num_sponsors)
            for p in range(num_members)
        ),
    )
    sample_counts = row_multiset(
        sample_changes(feed_df, make_status_df(spark), size=2, seed=1), "platform_id"
    )
    mean = num_sponsors * 2 / num_members
    stddev = math.sqrt(num_sponsors * 0.25 * 0.75)
    assert len(sample_counts) == num_members and all(
        abs(count - mean) < 4 * stddev for count in sample_counts.values()
    )
