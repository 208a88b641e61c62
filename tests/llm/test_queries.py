"""Test the built-in text queries against their reference SQL, including on edge-case and empty tables."""

import pytest

from rollkeeper.llm import definitions, queries
from tests.llm.corpora import assert_matches_duckdb
from tests.support import row_multiset, plan_text

QUERIES_WITH_SQL = [
    pytest.param(queries.source_mix, definitions.SOURCE_MIX_SQL, id="mix"),
    pytest.param(queries.exact_copies, definitions.EXACT_COPIES_SQL, id="copies"),
    pytest.param(
        queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL, id="overlap"
    ),
]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_sql_on_sample_and_empty_data(
    spark, data_root, empty_corpus_dir, query, statement
):
    for data_dir in (f"{data_root}/sf0.01", empty_corpus_dir):
        assert_matches_duckdb(query(spark, data_dir), data_dir, statement)


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_corpus_dir, query, statement):
    assert_matches_duckdb(query(spark, odd_corpus_dir), odd_corpus_dir, statement)


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.simhash_groups, queries.secret_findings],
)
def test_one_row_per_document(spark, odd_corpus_dir, empty_corpus_dir, query):
    for data_dir in (odd_corpus_dir, empty_corpus_dir):
        assert row_multiset(query(spark, data_dir), "doc_id") == row_multiset(
            queries.read_table(spark, data_dir, "documents"), "doc_id"
        )


@pytest.mark.parametrize(
    "query", [queries.document_languages, queries.benchmark_overlap]
)
def test_scoring_is_single_pass_without_shuffle(spark, data_root, query):
    plan = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan and plan.count("in_blocks(") == 1
    assert "struct<doc_id:bigint,text:string>" in plan
