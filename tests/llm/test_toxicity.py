"""Test the ordinal regression model on data with known parameters and on held-out documents."""

import random

import numpy as np
import pytest

from rollkeeper.llm.ordinal import SparseRows, fit_cumulative_link, level_probabilities
from rollkeeper.llm.queries import is_held_out, read_table
from rollkeeper.llm.toxicity import fit_toxicity_model, grade_toxicity
from tests.llm.corpora import (
    make_documents,
    random_words,
    numbered,
    with_clashing_columns,
)
from tests.support import row_multiset


def make_labels(spark, *pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, grade int")


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 3.0])
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )

    params = fit_cumulative_link(
        SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape), levels, 0.01, 1e-9
    )
    assert np.concatenate(params) == pytest.approx([*weights, *thresholds], abs=0.08)
    mean_probabilities = level_probabilities(dense @ params[0], params[1]).mean(axis=0)
    assert mean_probabilities == pytest.approx(
        np.bincount(levels) / len(levels), abs=0.005
    )


def test_predicts_four_severity_grades_on_unseen_texts(spark):
    # The texts and toxic words are synthetic: each grade has three more toxic words than the previous one.
    rng = random.Random(0)
    neutral_words = random_words(0, 300)
    toxic_words = random_words(1, 12)
    grades = [0, 1, 2, 5]
    levels = [doc_id % 4 for doc_id in range(1_200)]
    texts = [
        " ".join(rng.choices(neutral_words, k=50) + rng.sample(toxic_words, 3 * level))
        for level in levels
    ]
    documents = numbered(spark, texts)
    labels = make_labels(
        spark, *((doc_id, grades[levels[doc_id]]) for doc_id in range(900))
    )
    model = fit_toxicity_model(documents, labels, max_examples=800)

    predictions = grade_toxicity(documents.where("doc_id >= 900"), model).toPandas()
    true_grades = np.take(grades, predictions.doc_id % 4)
    assert list(model.grades) == grades and (np.diff(model.thresholds) > 0).all()
    assert (predictions.grade == true_grades).mean() > 0.97 and (
        predictions.severity - true_grades
    ).abs().mean() < 0.1
    assert (predictions.toxic == (true_grades > 0)).mean() > 0.99


def test_accuracy_on_held_out_documents(spark, data_root):
    documents, labels = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    labels = labels.selectExpr("doc_id", "toxic AS grade", "toxic = 1 AS truth")
    model = fit_toxicity_model(documents, labels.where(~is_held_out("doc_id")))
    held_out = documents.join(labels.where(is_held_out("doc_id")), "doc_id")
    confusion = row_multiset(grade_toxicity(held_out, model), "truth", "toxic")
    true_pos = confusion[True, True]
    # About one in twelve texts labelled toxic contains no abusive word, so some false negatives are unavoidable.
    assert (
        true_pos > 100
        and confusion[True, False] <= 0.1 * true_pos
        and confusion[False, True] <= 0.03 * true_pos
    )


def test_training_and_scoring_handle_edge_cases(spark):
    rows = [(doc_id, ["kind words", "VILE words"][doc_id % 2]) for doc_id in range(20)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(20)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (99, 1),
    ]
    model = fit_toxicity_model(
        make_documents(spark, *rows, *rows[:3], (None, None)),
        make_labels(spark, *labels),
    )

    docs = make_documents(
        spark,
        (1, None),
        (2, ""),
        *[(None, "vile")] * 2,
        (3, "kind " * 50_000 + "vile " * 150_000),
    )
    graded = grade_toxicity(
        with_clashing_columns(docs).withColumnRenamed("rate", "grade"), model
    )
    assert row_multiset(graded, "doc_id", "grade") == {
        (1, 0): 1,
        (2, 0): 1,
        (None, 1): 2,
        (3, 1): 1,
    }
    assert grade_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(0, 2)], 2), ([(0, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_yield_constant_severity(spark, labels, expected):
    documents = numbered(spark, ["one", None])
    graded = grade_toxicity(
        documents, fit_toxicity_model(documents, make_labels(spark, *labels))
    )
    assert row_multiset(graded, "severity") == {(expected,): 2}
