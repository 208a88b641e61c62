"""Grade toxicity using cumulative-link ordinal regression on sparse word features.

Features are the square roots of the relative frequencies of a text's lowercased words and their stems. Stemming
lets rare word forms share a weight with other forms. The square root keeps a few toxic words significant even
in a long text. Every row, including duplicates, is graded on its own full text. Empty input produces empty output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    sqrt,
    xxhash64,
)

from rollkeeper.llm.batches import to_list_array, map_texts, run_starts, to_struct_array
from rollkeeper.llm.documents import deduplicate_by_id
from rollkeeper.llm.ordinal import SparseRows, fit_cumulative_link, level_probabilities
from rollkeeper.llm.words import ALPHANUMERIC_TOKEN_TABLE, Words
from rollkeeper.plans.scratch import materialized

_STEM_BYTES = 5

# A feature id is either the stem's bytes or a word hash with one extra flag bit set.
_FEATURE_BITS = 8 * _STEM_BYTES + 1

# Examples with a feature must average this many standard deviations above the mean grade. Excludes common words.
_MIN_LIFT = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with a weight per feature in the sorted ``vocabulary`` and thresholds between ``grades``."""

    grades: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``severity`` (expected grade), ``grade`` (median) and ``p_toxic`` for the full text.

        ``p_toxic`` is the probability of a grade above 0. Predictions for null, empty and out-of-vocabulary texts
        depend only on the thresholds.
        """
        return map_texts(
            text, self._predict_block, "severity double, grade long, p_toxic double"
        )

    def _predict_block(self, texts: list[bytes]) -> pa.Array:
        rows, features, values = _extract_features(texts)
        in_vocab = np.isin(features, self.vocabulary, kind="sort")
        columns = np.searchsorted(self.vocabulary, features[in_vocab])
        scores = SparseRows(
            rows[in_vocab], columns, values[in_vocab], (len(texts), len(self.weights))
        ).times(self.weights)
        probabilities = level_probabilities(scores, self.thresholds)
        return to_struct_array(
            severity=probabilities @ self.grades,
            grade=self.grades[np.searchsorted(self.thresholds, scores)],
            p_toxic=probabilities[:, self.grades > 0].sum(axis=1).clip(0, 1),
        )


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as (row, feature, value) arrays, sorted by row."""
    words = Words.split(
        [text.decode(errors="replace").lower().encode() for text in texts],
        ALPHANUMERIC_TOKEN_TABLE,
    )
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _FEATURE_BITS, words.counts
    )
    hashes = words.hashes() >> (64 - _FEATURE_BITS) | 1 << (_FEATURE_BITS - 1)
    stems = words.stems(_STEM_BYTES)
    entry_keys = np.sort(
        np.concatenate([row_keys | hashes, (row_keys | stems)[stems > 0]]).view(
            np.int64
        )
    )
    starts = run_starts(entry_keys)
    rows, features = np.divmod(entry_keys[starts], 1 << _FEATURE_BITS)
    return (
        rows,
        features,
        np.sqrt(np.diff(starts, append=len(entry_keys)) / words.counts[rows]),
    )


def _feature_lists(texts: list[bytes]) -> pa.Array:
    rows, features, values = _extract_features(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return to_list_array(
        offsets, to_struct_array(feature=features, value=values.astype(np.float32))
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 20_000,
    max_values: int = 2_000_000,
    penalty: float = 1e-4,
    tolerance: float = 1e-5,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``grade``). Integer grades increase with severity, from 0 for harmless.

    Training uses the ``max_examples`` labelled ids with the lowest hashes. Spark extracts their features and ranks
    those strongly associated with high grades. Up to ``max_features`` top features are collected to the driver,
    capped at ``max_values`` nonzero entries in total.

    Null labels are ignored, the highest grade per id is used, and duplicate document ids are handled as in
    ``deduplicate_by_id``. With only one distinct grade the model always predicts it; with none it predicts 0.
    """
    max_grades = (
        labels.select("doc_id", col("grade").cast("long"))
        .dropna()
        .groupBy("doc_id")
        .max("grade")
    )
    sampled_labels = (
        max_grades.toDF("doc_id", "grade")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = deduplicate_by_id(
        documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    features = map_texts(
        col("text"), _feature_lists, "array<struct<feature: long, value: float>>"
    )

    with materialized(
        texts.select("doc_id", "grade", features.alias("features")), "examples"
    ) as examples:
        targets = examples.select("doc_id", "grade").toArrow().sort_by("doc_id")
        grades, levels = np.unique(targets["grade"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return ToxicityModel(
                np.append(grades, 0)[:1],
                np.zeros(0, np.int64),
                np.zeros(0),
                np.zeros(0),
            )
        entries = examples.select("doc_id", "grade", inline("features"))
        vocabulary = _select_features(
            entries, targets["grade"].to_numpy(), max_features, max_values
        )
        vocabulary_df = broadcast(
            examples.sparkSession.createDataFrame(pa.table({"feature": vocabulary}))
        )
        selected_entries = (
            entries.drop("grade").join(vocabulary_df, "feature", "left_semi").toArrow()
        )

    selected_entries = selected_entries.sort_by(
        [("doc_id", "ascending"), ("feature", "ascending")]
    )
    rows = pc.index_in(selected_entries["doc_id"], targets["doc_id"]).to_numpy()
    columns = np.searchsorted(vocabulary, selected_entries["feature"].to_numpy())
    matrix = SparseRows(
        rows,
        columns,
        selected_entries["value"].to_numpy(),
        (len(levels), len(vocabulary)),
    )
    return ToxicityModel(
        grades, vocabulary, *fit_cumulative_link(matrix, levels, penalty, tolerance)
    )


def _select_features(
    entries: DataFrame, grades: np.ndarray, max_features: int, max_values: int
) -> np.ndarray:
    """Return the sorted features most correlated with high grades that pass the z-score and lift thresholds."""
    value = col("value").cast("double")
    lift = (col("grade") - float(grades.mean())) / float(grades.std())
    sum_of_squares = greatest(
        F.sum(value**2) - F.sum(value) ** 2 / len(grades), lit(1e-12)
    )
    # Round so that floating-point summation order doesn't affect feature selection.
    z_score = F.round(F.sum(value * lift) / sqrt(sum_of_squares), 6).alias("z_score")
    scored = entries.groupBy("feature").agg(
        z_score, F.round(avg(lift), 6).alias("lift"), count("*").alias("rows")
    )
    # As in the Bayesian information criterion, the threshold increases with the number of examples.
    is_significant = (col("z_score") > math.sqrt(2 * math.log(len(grades)))) & (
        col("lift") >= _MIN_LIFT
    )
    ranked = scored.filter(is_significant & (col("rows") > 1)).orderBy(
        desc("z_score"), "feature"
    )
    top_features = ranked.limit(max_features).toArrow()
    return np.sort(
        top_features["feature"].to_numpy()[
            np.cumsum(top_features["rows"].to_numpy()) <= max_values
        ]
    )


def grade_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or overwrite the ``severity``, ``grade``, ``p_toxic`` and ``toxic`` columns.

    A text is toxic if ``p_toxic`` exceeds the threshold. No shuffle is required.
    """
    prediction = model.predict(col("text"))
    columns = {name: prediction[name] for name in ("severity", "grade", "p_toxic")}
    return documents.withColumns(
        {**columns, "toxic": prediction["p_toxic"] > threshold}
    )
