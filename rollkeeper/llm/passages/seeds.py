"""Extract minimizer seeds and build anchors linking each shared seed to its first occurrence in the corpus."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from rollkeeper.llm.batches import (
    combine_hashes,
    to_list_array,
    map_texts,
    to_struct_array,
)
from rollkeeper.llm.passages.rules import PassageRules
from rollkeeper.llm.words import WHITESPACE_TOKEN_TABLE, Words
from rollkeeper.plans.hot_keys import HotKeys
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize

# Grouping keys per hash. A hash is compared only among seeds whose shorter hashes also match.
_KEYS = {
    "short": ["short"],
    "middle": ["short", "middle"],
    "long": ["short", "middle", "long"],
}


def seeds(documents: DataFrame, rules: PassageRules) -> DataFrame:
    """Return ``doc_id``, ``position`` and three hashes for each minimizer (the lowest-hash k-mer in a window).

    ``short`` hashes the k-mer itself, so nearby edits don't affect it. As the corpus grows, however, more k-mers
    are common phrases that first occur in an unrelated document. ``middle`` and ``long`` therefore cover more
    words, if enough remain, and still identify a document that shares a passage with few or no edits.
    """
    schema = "array<struct<position: int, short: long, middle: int, long: long>>"
    return documents.select(
        "doc_id",
        inline(map_texts(col("text"), partial(_minimizers, rules=rules), schema)),
    )


def _minimizers(texts: list[bytes], rules: PassageRules) -> pa.Array:
    words = Words.split(texts, WHITESPACE_TOKEN_TABLE)
    total_words = words.bounds[-1]
    k = rules.seed_words
    words_left = np.repeat(words.bounds[1:], words.counts) - np.arange(total_words)

    def shift_by_offsets(values: np.ndarray, offsets: range) -> list[np.ndarray]:
        padded = np.pad(values, len(offsets))
        return [padded[len(offsets) + offset :][:total_words] for offset in offsets]

    hashes = combine_hashes(*shift_by_offsets(words.hashes(), range(k)))
    minima = reduce(np.minimum, shift_by_offsets(hashes, range(rules.window))) * (
        words_left >= k + rules.window - 1
    )
    positions = np.flatnonzero(
        hashes
        == reduce(np.maximum, shift_by_offsets(minima, range(1 - rules.window, 1)))
    )

    def hash_extended_seeds(name: str, dtype: type) -> pa.Array:
        length = rules.seed_lengths[name]
        parts = (
            hashes.take(positions + offset, mode="clip")
            for offset in [*range(0, length - k, k), length - k]
        )
        return pa.array(
            combine_hashes(*parts).astype(dtype), mask=words_left[positions] < length
        )

    seed_offsets = np.searchsorted(positions, words.bounds)
    seed_structs = to_struct_array(
        position=(
            positions - np.repeat(words.bounds[:-1], np.diff(seed_offsets))
        ).astype(np.int32),
        short=hashes[positions].view(np.int64),
        middle=hash_extended_seeds("middle", np.int32),
        long=hash_extended_seeds("long", np.int64),
    )
    return to_list_array(seed_offsets, seed_structs)


def shared_seeds(materialized_seeds: DataFrame) -> DataFrame:
    """Return a superset of the seeds shared across documents, with the first occurrence of each of their hashes.

    ``all_count`` is the number of times the seed occurs in the corpus.
    """
    hot_keys = HotKeys.find(materialized_seeds, ["short"])
    regular_seeds, hot_seeds = hot_keys.split(materialized_seeds)
    annotated = _first_occurrences_by_window(regular_seeds)
    if hot_keys:
        annotated = annotated.unionByName(_first_occurrences_by_lookup(hot_seeds))
    return annotated.drop("middle", "long")


def find_anchors(shared_df: DataFrame, rules: PassageRules) -> DataFrame:
    """Pair each seed with its first occurrence, if that is in a document with a smaller id.

    Each seed yields at most three rows (``doc_id``, ``position``, ``source_doc_id``, ``source_position``,
    ``length``), regardless of how many documents share it.
    """
    anchors, longer_first = [], lit(None)
    for name, length in reversed(rules.seed_lengths.items()):
        first = col(f"first_{name}")
        source_cols = (
            first[field].alias(f"source_{field}") for field in ("doc_id", "position")
        )
        anchors.append(
            when(
                ~first.eqNullSafe(longer_first),
                struct(*source_cols, lit(length).alias("length")),
            )
        )
        longer_first = first
    return shared_df.select("doc_id", "position", inline(array(*anchors))).filter(
        "source_doc_id < doc_id"
    )


def _first_occurrence() -> Column:
    return F.min(struct("doc_id", "position"))


def _first_occurrences_by_window(seeds_df: DataFrame) -> DataFrame:
    """Add first occurrences for all hashes in one shuffle, since matching longer seeds share a short hash."""
    short_window = Window.partitionBy("short")
    aggregates = {
        "first_short": _first_occurrence(),
        "last_id": F.max("doc_id"),
        "all_count": count("*"),
    }
    annotated = seeds_df.withColumns(
        {name: agg.over(short_window) for name, agg in aggregates.items()}
    )
    shared_df = annotated.filter(col("first_short.doc_id") < col("last_id")).drop(
        "last_id"
    )
    for name in ("long", "middle"):
        first = _first_occurrence().over(Window.partitionBy(*_KEYS[name]))
        shared_df = shared_df.withColumn(f"first_{name}", when(isnotnull(name), first))
    return shared_df


def _first_occurrences_by_lookup(seeds_df: DataFrame) -> DataFrame:
    """Add first occurrences using salted joins, for hot seeds with too many rows for one task."""
    annotated = seeds_df
    for name, keys in _KEYS.items():
        counts = [count("*").alias("all_count")] if name == "short" else []
        lookup = materialize(
            seeds_df.groupBy(*keys).agg(
                _first_occurrence().alias(f"first_{name}"), *counts
            ),
            "first-seeds",
        )
        annotated = salted_lookup_join(annotated, lookup, keys, like=seeds_df)
    return annotated
