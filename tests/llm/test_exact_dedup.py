"""Tests for exact deduplication with the digest index across deliveries and sessions."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from rollkeeper.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    open_digest_index,
)
from tests.llm.corpora import (
    make_documents,
    numbered,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, row_multiset, fail_first_attempt, plan_text


@pytest.fixture
def index(spark, tmp_path):
    with open_digest_index(spark, str(tmp_path / "o'index"), buckets=3) as digest_index:
        yield digest_index


def test_deduplicates_later_delivery_against_reopened_index(spark, tmp_path):
    def ingest(*rows, **index_options):
        with open_digest_index(spark, str(tmp_path), **index_options) as index:
            assert index.buckets == 3
            return find_exact_duplicates(make_documents(spark, *rows), index).select(
                "doc_id", "keep_id", "kept"
            )

    assert_rows(
        ingest((7, "a b"), (5, "a \n b"), (6, "a b "), buckets=3),
        (5, 5, True),
        (6, 6, True),
        (7, 5, False),
    )
    for _ in range(2):
        assert_rows(
            ingest((1, "a\tb"), (2, "A b"), (3, "A b")),
            (1, 5, False),
            (2, 2, True),
            (3, 2, False),
        )
    assert_rows(spark.read.parquet(str(tmp_path)).select("keep_id"), (2,), (5,), (6,))


def test_index_is_sorted_and_not_shuffled(spark, index, tmp_path):
    find_exact_duplicates(
        numbered(spark, [random_text(seed, 2) for seed in range(60)]), index
    )
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 3 and all(
        a < b for digests in digests_per_file for a, b in pairwise(digests)
    )

    plan = plan_text(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert re.search(r"SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.usefixtures("small_keys_are_hot")
def test_handles_edge_case_rows_and_hot_key(spark, index, monkeypatch):
    monkeypatch.setattr("rollkeeper.llm.documents.MAX_BROADCAST_BLOCKS", 0)
    long_text = random_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "nameless"),
        (4, "b"),
        (4, "a"),
        (4, "a"),
    ]
    rows += [
        (5, f"{long_text} x"),
        (6, f"{long_text} y"),
        *((doc_id, "hot") for doc_id in range(10, 400)),
    ]
    documents_df = with_clashing_columns(make_documents(spark, *rows))
    deduplicated_df = drop_exact_duplicates(documents_df, index)
    assert deduplicated_df.columns == documents_df.columns and row_multiset(
        deduplicated_df
    ) <= row_multiset(documents_df)
    last_chars_df = deduplicated_df.selectExpr("doc_id", "right(text, 1)")
    assert_rows(
        last_chars_df, (1, None), (3, " "), (4, "a"), (5, "x"), (6, "y"), (10, "t")
    )
    assert drop_exact_duplicates(documents_df.limit(0), index).isEmpty()


def test_task_retries_do_not_duplicate_digests(spark, index):
    duplicates_df = find_exact_duplicates(
        fail_first_attempt(numbered(spark, ["a", "b", "a"])), index
    )
    assert_rows(duplicates_df.select("doc_id", "keep_id"), (0, 0), (1, 1), (2, 0))
    assert index.entries().count() == 2
