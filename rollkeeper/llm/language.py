"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each row, including duplicates, is classified independently on its full text, without truncation. Empty input
produces empty output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rollkeeper.llm.batches import (
    block_slices,
    sizes_to_offsets,
    map_texts,
    run_starts,
    to_struct_array,
)

UNDETERMINED = "und"

# Upper bound on buckets * languages, which limits the size of the per-task counts and the broadcast matrix.
MAX_CELLS = 1 << 25

# N-grams are sorted in chunks of this many characters, small enough to fit in the CPU cache.
PIECE_CHARACTERS = 1 << 15

_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Hashed n-grams of up to ``longest`` characters of lowercased text, with ``2 ** bits`` buckets per length."""

    longest: int = 4
    bits: int = 16

    @property
    def buckets(self) -> int:
        return self.longest << self.bits

    def counts(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded-size (rows, buckets, counts) chunks that sum to the sparse text-by-bucket count matrix."""
        padded = [f" {text.lower()} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        text_offsets = sizes_to_offsets([len(text) for text in padded])
        row_shift = (self.buckets - 1).bit_length()
        row_keys = (np.arange(len(texts)) << row_shift).astype(
            np.min_scalar_type(len(texts) << row_shift)
        )
        for start in range(0, len(code_points), PIECE_CHARACTERS):
            chunk = code_points[start : start + PIECE_CHARACTERS + self.longest - 1]
            rows = np.repeat(
                row_keys, np.diff(text_offsets.clip(start, start + len(chunk)))
            )
            hashes, cells = np.ones(len(chunk), np.uint32), []
            for offset in range(min(self.longest, len(chunk))):
                size = min(PIECE_CHARACTERS, len(chunk) - offset)
                hashes = (hashes[:size] + chunk[offset : offset + size]) * _MULTIPLIER
                within_text = rows[:size] == rows[offset : offset + size]
                cells.append(
                    (rows[:size] | hashes >> (32 - self.bits) | offset << self.bits)[
                        within_text
                    ]
                )
            sorted_cells = np.sort(np.concatenate(cells))
            cell_starts = run_starts(sorted_cells)
            unique_cells = sorted_cells[cell_starts].astype(np.int64)
            yield unique_cells >> row_shift, unique_cells & (
                (1 << row_shift) - 1
            ), np.diff(cell_starts, append=len(sorted_cells))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted naive Bayes language classifier.

    ``log_probabilities`` holds a bucket-by-language matrix. Rows for buckets never seen in training are 0.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast
    ngrams: NGrams

    def predict(self, text: Column) -> Column:
        """Return a struct with the most probable language of the full text, ``lang_pred``, and its ``score``.

        The score is the posterior probability times the fraction of the text's characters seen in training,
        so it is low for unknown scripts. Ties go to the first language in code point order. Nulls and texts
        with no letters get ``und`` and a score of 0, as do all texts if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        return map_texts(text, self._predict_block, "lang_pred string, score double")

    def _predict_block(self, block: list[bytes]) -> pa.Array:
        texts = _decode_texts(block)
        log_probs = self.log_probabilities.value
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        seen_chars = np.zeros(len(texts))
        total_chars = np.zeros(len(texts))
        for rows, buckets, counts in self.ngrams.counts(texts):
            row_starts = run_starts(rows)
            for label, column in enumerate(log_probs.T):
                log_joint[rows[row_starts], label] += np.add.reduceat(
                    column[buckets] * counts, row_starts
                )
            unigrams = np.flatnonzero(buckets >> self.ngrams.bits == 0)
            seen_chars += np.bincount(
                rows[unigrams],
                counts[unigrams] * (log_probs[buckets[unigrams], 0] < 0),
                len(texts),
            )
            total_chars += np.bincount(rows[unigrams], counts[unigrams], len(texts))
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        label_names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        return to_struct_array(
            lang_pred=label_names.take(predictions),
            score=has_letter * posterior * seen_chars / total_chars,
        )


def fit_language_model(
    training_df: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit the classifier on all rows with a non-null ``text`` and ``lang``, including duplicates.

    Each task emits one partial count per language and bucket, so no text is shuffled.
    """
    examples = training_df.select(
        col("lang").cast("string"), col("text").cast("string").cast("binary")
    )
    max_languages = MAX_CELLS // ngrams.buckets
    languages = sorted(
        lang
        for (lang,) in examples.select("lang")
        .dropna()
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"The lang column has more than {max_languages} different values; choose fewer buckets"
        )

    # The last row holds the document counts used for the priors.
    counts = np.zeros((ngrams.buckets + 1, len(languages)))
    partial_counts = examples.dropna().mapInArrow(
        lambda batches: _count_ngrams(batches, languages, ngrams),
        "cell long, count long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    has_texts = counts[-1] > 0
    languages, counts, doc_counts = (
        list(compress(languages, has_texts)),
        counts[:-1, has_texts],
        counts[-1, has_texts],
    )

    is_seen = counts.any(axis=1)
    smoothed = counts[is_seen] + smoothing
    log_probs = np.zeros(counts.shape, np.float32, order="F")
    log_probs[is_seen] = np.log(smoothed / smoothed.sum(axis=0))
    broadcast_log_probs = training_df.sparkSession.sparkContext.broadcast(log_probs)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), broadcast_log_probs, ngrams
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], ngrams: NGrams
) -> Iterator[pa.RecordBatch]:
    label_by_language = {language: label for label, language in enumerate(languages)}
    totals = np.zeros((ngrams.buckets + 1) * len(languages), np.int64)
    for batch in batches:
        for block in block_slices(batch["text"]):
            labels = np.array(
                [
                    label_by_language[language]
                    for language in batch["lang"][block].to_pylist()
                ]
            )
            totals[-len(languages) :] += np.bincount(labels, minlength=len(languages))
            for rows, buckets, counts in ngrams.counts(
                _decode_texts(batch["text"][block].to_pylist())
            ):
                np.add.at(totals, buckets * len(languages) + labels[rows], counts)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "count": totals[cells]})


def _decode_texts(block: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in block]


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, without a shuffle."""
    prediction = model.predict(col("text"))
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with a score of at least ``min_score``, unchanged.

    ``languages`` defaults to all languages the model was trained on.
    """
    prediction = model.predict(col("text"))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return documents.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )
