"""Test that each pipeline stage removes exactly the rows it targets."""

import corpus_pipeline
from rollkeeper.llm.queries import read_table
from rollkeeper.plans.scratch import materialize
from tests.llm.corpora import make_documents, random_text, with_clashing_columns
from tests.support import row_multiset


def test_each_stage_removes_only_expected_rows(spark, odd_corpus_dir):
    clean = [
        (doc_id, random_text(doc_id, 400), "en", ["a", "b", None][doc_id % 3])
        for doc_id in range(100, 130)
    ]
    long_text = random_text(7, 50_000)
    to_drop = {
        "language_id": [
            (1, None, "en"),
            (2, ""),
            (3, "123 456", "en"),
            (4, "текст на другом языке"),
        ],
        "exact_dedup": [
            (200, clean[0][1].replace(" ", "\n")),
            clean[1],
            (None, random_text(8, 400), "en"),
        ],
        "simhash_near_dedup": [(301, f"{long_text} and more")],
        "decontamination": [(400, f"{random_text(9, 400)} {random_text(1, 9)}", "en")],
    }
    rows = [
        *clean,
        (300, long_text),
        *(row for cases in to_drop.values() for row in cases),
    ]
    docs = with_clashing_columns(make_documents(spark, *rows))

    *filters, (_, mix) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = materialize(stage(spark, docs, odd_corpus_dir), name)
        assert result.dtypes == docs.dtypes and row_multiset(result) <= row_multiset(
            docs
        )
        assert row_multiset(docs, "doc_id") - row_multiset(result, "doc_id") == {
            (row[0],): 1 for row in to_drop[name]
        }
        docs = result
    copy_counts = row_multiset(mix(spark, docs, odd_corpus_dir).drop("copy"))
    assert (
        copy_counts.keys() <= row_multiset(docs).keys()
        and max(copy_counts.values()) == 2
    )


def test_pipeline_end_to_end(spark, data_root, empty_corpus_dir):
    data_dir = f"{data_root}/sf0.01"
    documents = read_table(spark, data_dir, "documents")
    mixed = corpus_pipeline.run(spark, data_dir)
    assert row_multiset(mixed.drop("copy")).keys() <= row_multiset(documents).keys()
    assert 1.2 < mixed.count() / documents.count() < 1.5
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
