"""Tests for filtering documents by ID."""

import pytest

from rollkeeper.llm.documents import filter_by_ids, exclude_ids
from tests.llm.corpora import make_documents
from tests.support import assert_rows, plan_text


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("max_blocks", [100, 0], ids=["broadcast", "shuffled"])
def test_filters_ids_at_block_boundaries(spark, monkeypatch, max_blocks):
    monkeypatch.setattr("rollkeeper.llm.documents.MAX_BROADCAST_BLOCKS", max_blocks)
    matched_rows = [
        (doc_id,) for doc_id in (-(2**63), -65, -1, 0, 31, 63, 63, 128, 2**63 - 1)
    ]
    unmatched_rows = [
        (doc_id,) for doc_id in (None, -64, -2, 1, 32, 64, 127, 2**63 - 2)
    ]
    documents_df = make_documents(
        spark, *matched_rows, *unmatched_rows
    ).withColumnsRenamed({"lang": "block", "source": "bits"})
    ids_df = make_documents(spark, *matched_rows, (None,))
    assert_rows(filter_by_ids(documents_df, ids_df).select("doc_id"), *matched_rows)
    assert_rows(exclude_ids(documents_df, ids_df).select("doc_id"), *unmatched_rows)
    assert_rows(
        exclude_ids(documents_df, ids_df.limit(0)).select("doc_id"),
        *matched_rows,
        *unmatched_rows,
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_contiguous_ids_avoid_shuffle_up_to_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("rollkeeper.llm.documents.MAX_BROADCAST_BLOCKS", 100)
    documents_df = spark.range(10_000).toDF("doc_id")
    assert "hashpartitioning" not in plan_text(
        exclude_ids(documents_df, documents_df.filter("doc_id < 6400"))
    )
    assert "Broadcast" not in plan_text(
        exclude_ids(documents_df, documents_df.filter("doc_id <= 6400"))
    )
