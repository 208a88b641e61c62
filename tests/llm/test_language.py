"""Tests for language identification against an unhashed n-gram naive Bayes reference and on held-out documents."""

import math
from collections import Counter

import numpy as np

from rollkeeper.llm import language
from rollkeeper.llm.language import (
    NGrams,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from rollkeeper.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    make_documents,
    approx_row,
    numbered,
    random_text,
    with_clashing_columns,
)
from tests.support import row_multiset

EXAMPLES = [
    (1, "Abab aba", "x"),
    (2, "bab ba", "x"),
    (3, "écé bé", "y"),
    (4, "zzz", None),
    (5, None, "z"),
]


def reference_ngrams(text, max_n):
    padded = f" {text.lower()} "
    return Counter(
        padded[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(padded) - n + 1)
    )


def test_scores_match_unhashed_naive_bayes(spark):
    counts = {
        "x": reference_ngrams("Abab aba", 2) + reference_ngrams("bab ba", 2),
        "y": reference_ngrams("écé bé", 2),
    }
    vocab = counts["x"].keys() | counts["y"].keys()

    def predict_reference(text):
        ngrams = reference_ngrams(text, 2)
        odds = {"x": 2.0, "y": 1.0}
        for lang, lang_counts in counts.items():
            odds[lang] *= math.prod(
                ((lang_counts[ngram] + 1) / (lang_counts.total() + len(vocab)))
                ** ngrams[ngram]
                for ngram in vocab
            )
        best_lang = max(odds, key=odds.get)
        return best_lang, odds[best_lang] / sum(odds.values()) * np.mean(
            [char in vocab for char in f" {text.lower()} "]
        )

    texts = ["b", "É", "ab cé", "ba?q"]
    model = fit_language_model(
        make_documents(spark, *EXAMPLES), NGrams(longest=2), smoothing=1
    )
    actual = (
        identify_languages(numbered(spark, texts), model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        approx_row(predict_reference(text), 1e-5) for text in texts
    ]


def test_chunking_long_texts_preserves_ngram_counts(monkeypatch):
    def build_count_matrix():
        dense = np.zeros((3, NGrams(bits=8).buckets))
        for rows, buckets, counts in NGrams(bits=8).counts(
            [random_text(0, 40), "", random_text(1, 3)]
        ):
            np.add.at(dense, (rows, buckets), counts)
        return dense

    unchunked = build_count_matrix()
    monkeypatch.setattr(language, "PIECE_CHARACTERS", 7)
    assert (build_count_matrix() == unchunked).all() and unchunked[
        0
    ].sum() == reference_ngrams(random_text(0, 40), 4).total()


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    outcomes = row_multiset(
        predictions_df.filter("held_out").selectExpr(
            "lang = lang_pred AND score BETWEEN 0.5 AND 1"
        )
    )
    assert outcomes[(True,)] >= 0.99 * outcomes.total() > 250


def test_handles_edge_case_rows(spark):
    model = fit_language_model(make_documents(spark, *EXAMPLES))
    long_text = "aba " * 2_000 + "écé " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 - 3"),
        (4, "日本語のテキスト"),
        (None, "aba"),
        (None, "aba"),
        (5, long_text),
    ]
    documents_df = with_clashing_columns(
        make_documents(spark, *rows)
    ).withColumnRenamed("rate", "score")

    predictions_df = identify_languages(documents_df, model)
    assert row_multiset(predictions_df.filter("doc_id < 4"), "lang_pred", "score") == {
        ("und", 0.0): 3
    }
    assert row_multiset(filter_by_language(documents_df, model), "doc_id", "score") == {
        (None, "theirs"): 2,
        (5, "theirs"): 1,
    }
    assert row_multiset(filter_by_language(documents_df, model, ["y"]), "doc_id") == {
        (5,): 1
    }


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    documents_df = make_documents(spark, (1, "same", "y"), (2, "same", "x"))
    assert row_multiset(
        identify_languages(documents_df, fit_language_model(documents_df)),
        "lang_pred",
        "score",
    ) == {("x", 0.5): 2}
    empty_model = fit_language_model(make_documents(spark))
    assert row_multiset(identify_languages(documents_df, empty_model), "lang_pred") == {
        ("und",): 2
    }
    assert filter_by_language(documents_df, empty_model).isEmpty()
