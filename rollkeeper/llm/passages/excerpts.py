"""Vectorized prefilter that drops chains for which no alignment can produce a passage.

Most chains are just a shared line. A word in a chain's gap can only align with a word in the corresponding source
gap, so a passage requires a span with a high enough density of words that also occur there.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollkeeper.llm.batches import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from rollkeeper.llm.passages.chaining import Match
from rollkeeper.llm.passages.rules import PassageRules

# Approximate number of words in the working arrays at a time.
_WORDS_PER_CHUNK = 1 << 15

# The source hash table has over 2 ** _SPARE_BITS slots per word. A collision only costs an extra chain alignment.
_SPARE_BITS = 4


def find_candidate_chains(
    rows: pa.RecordBatch, rules: PassageRules
) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[Match]]]:
    """Yield each candidate's row index, two excerpts and excerpt-relative matches, with no false negatives."""
    sizes = sum(
        rows[name].value_lengths().to_numpy() for name in ("words", "source_words")
    )
    for start, end in pairwise(
        [*run_starts(np.cumsum(sizes) // _WORDS_PER_CHUNK).tolist(), len(rows)]
    ):
        target, source = (
            _Excerpts(rows[start:end], prefix) for prefix in ("", "source_")
        )
        for row in _dense_rows(target, _may_be_equal(target, source), rules).tolist():
            span = slice(*target.match_bounds[row : row + 2])
            chain = map(
                Match,
                target.starts[span].tolist(),
                source.starts[span].tolist(),
                target.lengths[span].tolist(),
            )
            yield start + row, target.words_of(row), source.words_of(row), list(chain)


class _Excerpts:
    """The target or source side of a batch of chains: flattened ``words`` and excerpt-relative match ``starts``."""

    def __init__(self, rows: pa.RecordBatch, prefix: str):
        words = rows[f"{prefix}words"]
        matches = rows["matches"].flatten()
        counts = rows["matches"].value_lengths().to_numpy()
        self.words = words.flatten().to_numpy()
        self.bounds = sizes_to_offsets(words.value_lengths().to_numpy())
        self.lengths = matches.field("length").to_numpy()
        self.match_bounds = sizes_to_offsets(counts)
        self.starts = matches.field(f"{prefix}start").to_numpy() - np.repeat(
            rows[f"{prefix}offset"].to_numpy(), counts
        )
        self.first_words = self.starts + np.repeat(self.bounds[:-1], counts)

    def words_of(self, row: int) -> np.ndarray:
        return self.words[self.bounds[row] : self.bounds[row + 1]]

    def slots(self, bits: int) -> np.ndarray:
        """Hash each word together with the index of its segment (gap or match), which is the same on both sides."""
        boundaries = np.sort(
            np.concatenate(
                [self.bounds, self.first_words, self.first_words + self.lengths]
            )
        )
        segment_keys = np.repeat(
            np.arange(len(boundaries) - 1, dtype=np.uint64) << 32, np.diff(boundaries)
        )
        return (
            (segment_keys + self.words.view(np.uint32)) * HASH_MULTIPLIER >> 64 - bits
        ).view(np.int64)


def _may_be_equal(target: _Excerpts, source: _Excerpts) -> np.ndarray:
    """Return a mask of the target words that are inside a match or may occur in the corresponding source gap."""
    bits = len(source.words).bit_length() + _SPARE_BITS
    table = np.zeros(1 << bits, bool)
    table[source.slots(bits)] = True
    is_matchable = table[target.slots(bits)]
    is_matchable[concat_ranges(target.first_words, target.lengths)] = True
    return is_matchable


def _dense_rows(
    target: _Excerpts, is_matchable: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return the rows that have a span whose matchable words meet both ``min_matches`` and ``min_similarity``."""
    positions = np.flatnonzero(is_matchable)
    rows = np.repeat(
        np.arange(len(target.bounds) - 1),
        np.diff(np.searchsorted(positions, target.bounds)),
    )
    # Offset each row's scores far enough below the previous row's that no span can cross a row boundary.
    scores = (
        np.arange(len(positions))
        - rules.min_similarity * positions
        - rows * len(is_matchable)
    )
    ends = slice(rules.min_matches - 1, None)
    gains = scores[ends] - np.minimum.accumulate(scores)[: len(scores[ends])]
    return np.unique(rows[ends][gains >= rules.min_similarity - 1 - 1e-3])
