"""Collinear chaining: find the best sequences of matches that are in order in both documents.

With a linear gap cost, the score a match gains from a predecessor separates into one term per match.
Finding the best predecessor is then a prefix maximum query, which a Fenwick tree answers in logarithmic time
(Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005).
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollkeeper.llm.batches import Arrays, run_starts, rebatch_by_key
from rollkeeper.llm.passages.rules import PassageRules


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in a document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length

    def gap_after(self, previous: "Match") -> int:
        """Return the gap in words after ``previous``, taking the larger of the two documents' gaps."""
        return max(self.start - previous.end, self.source_start - previous.source_end)


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries over indices 1 to ``size``. Values can only increase."""

    def __init__(self, size: int, initial_value: tuple):
        self._nodes = [initial_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def up_to(self, index: int) -> tuple:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def chain_scores(
    matches: list[Match], gap_cost: float
) -> list[tuple[float, int | None]]:
    """Return the score and predecessor index of the best chain ending at each match. Matches must be sorted by start."""
    source_ends = sorted({match.source_end for match in matches})
    tree = MaxFenwickTree(len(source_ends), (-np.inf, None))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores = []
    for match in matches:
        while (previous := matches[pending[-1]]).end <= match.start:
            adjusted_score = scores[pending[-1]][0] + gap_cost * (
                previous.end + previous.source_end
            )
            tree.raise_to(
                bisect_right(source_ends, previous.source_end),
                (adjusted_score, pending.pop()),
            )
        adjusted_score, predecessor = tree.up_to(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(
            (match.length + gain, predecessor) if gain > 0 else (match.length, None)
        )
    return scores


def best_chains(matches: list[Match], rules: PassageRules) -> Iterator[list[Match]]:
    """Group a document pair's matches into chains, best first, yielding those with at least ``2 * seed_words`` words.

    Matches on either side of an insertion can overlap by chance, so the end of each match is trimmed here.
    The alignment step recovers the trimmed words.
    """
    trim_length = rules.seed_words // 4
    matches = sorted(
        match._replace(length=match.length - trim_length) for match in matches
    )
    scores = chain_scores(matches, rules.gap_cost)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: (-scores[index][0], index)):
        chain = []
        while index in unused and not (
            chain and chain[-1].gap_after(matches[index]) > rules.max_gap
        ):
            unused.remove(index)
            chain.append(matches[index])
            index = scores[index][1]
        if sum(match.length + trim_length for match in chain) >= 2 * rules.seed_words:
            yield chain[::-1]


def chains(anchors: DataFrame, rules: PassageRules) -> DataFrame:
    """Return one row per chain, with ``doc_id``, ``source_doc_id`` and the ordered ``matches``.

    Anchors are partitioned by the later document, which has at most three per word, rather than by source document.
    """
    schema = "doc_id long, source_doc_id long, matches array<struct<start: long, source_start: long, length: long>>"
    return (
        anchors.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_chain_anchors, rules=rules), schema)
    )


def _chain_anchors(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    matches_type = pa.list_(pa.struct(dict.fromkeys(Match._fields, pa.int64())))
    row_type = pa.struct(
        {"doc_id": pa.int64(), "source_doc_id": pa.int64(), "matches": matches_type}
    )
    for anchors in rebatch_by_key(batches, "doc_id"):
        doc_ids, source_ids, matches = _merged(_prune_overlapping_anchors(anchors))
        records = [
            (doc_ids[start], source_ids[start], chain)
            for start, end in pairwise([*run_starts(doc_ids, source_ids), len(matches)])
            for chain in best_chains(matches[start:end], rules)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(records, row_type))


def _prune_overlapping_anchors(anchors: Arrays) -> Arrays:
    """Prune overlapping anchors that share a source position, as in periodic text, while covering the same words."""
    keys = [
        anchors[name]
        for name in ("doc_id", "source_doc_id", "source_position", "length")
    ]
    order = np.lexsort([anchors["position"], *keys])
    group_starts = run_starts(
        *(key[order] for key in [*keys, anchors["position"] // anchors["length"]])
    )
    boundary_indices = np.unique(
        order[np.concatenate([group_starts, group_starts - 1])]
    )
    return {name: values[boundary_indices] for name, values in anchors.items()}


def _merged(anchors: Arrays) -> tuple[np.ndarray, np.ndarray, list[Match]]:
    """Merge overlapping or adjacent anchors on the same diagonal into matches, ordered by document pair."""
    diagonal_keys = [
        anchors["doc_id"],
        anchors["source_doc_id"],
        anchors["position"] - anchors["source_position"],
    ]
    order = np.lexsort([anchors["position"], *diagonal_keys[::-1]])
    doc_ids, source_ids, shifts = diagonal_keys = [
        values[order] for values in diagonal_keys
    ]
    starts = anchors["position"][order]

    # Offset each diagonal into its own range so that all of them can be merged in a single pass.
    diagonal_starts = run_starts(*diagonal_keys)
    global_starts = (
        np.repeat(diagonal_starts << 32, np.diff(diagonal_starts, append=len(order)))
        + starts
    )
    max_ends = np.maximum.accumulate(global_starts + anchors["length"][order])
    group_starts = np.flatnonzero(global_starts > np.concatenate([[-1], max_ends[:-1]]))
    lengths = max_ends[np.roll(group_starts, -1) - 1] - global_starts[group_starts]
    matches = map(
        Match,
        starts[group_starts].tolist(),
        (starts - shifts)[group_starts].tolist(),
        lengths.tolist(),
    )
    return doc_ids[group_starts], source_ids[group_starts], list(matches)
