"""Word-level alignment of a chain, and extraction of the segments that meet the similarity threshold."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import numpy as np

from rollkeeper.llm.passages.chaining import Match
from rollkeeper.llm.passages.rules import PassageRules


def align_chain(
    words: np.ndarray, source: np.ndarray, chain: list[Match]
) -> list[Match]:
    """Return the chain's matches plus those from an edit-distance alignment of each gap and both margins."""
    matches = []
    for left, right in pairwise(
        [Match(0, 0, 0), *chain, Match(len(words), len(source), 0)]
    ):
        gap_matches = align_words(
            words[left.end : right.start].tolist(),
            source[left.source_end : right.source_start].tolist(),
        )
        matches += [
            Match(left.end + start, left.source_end + source_start, length)
            for start, source_start, length in gap_matches
            if length
        ]
        matches.append(right)

    merged = []
    for match in matches:
        if merged and not match.gap_after(merged[-1]):
            merged[-1] = Match(
                merged[-1].start,
                merged[-1].source_start,
                merged[-1].length + match.length,
            )
        elif match.length:
            merged.append(match)
    return merged


def align_words(words: list[int], source: list[int]) -> list[tuple[int, int, int]]:
    """Return the matches of a minimum edit-distance alignment as (start, source start, length) tuples."""
    if set(words).isdisjoint(source):
        return [(0, 0, 0), (len(words), len(source), 0)]
    prefix_len = len(commonprefix([words, source]))
    suffix_len = len(
        commonprefix([words[prefix_len:][::-1], source[prefix_len:][::-1]])
    )
    end = len(words) - suffix_len
    source_end = len(source) - suffix_len
    pairs = _equal_pairs(words[prefix_len:end], source[prefix_len:source_end])
    return [
        (0, 0, prefix_len),
        *sorted((prefix_len + row, prefix_len + column, 1) for row, column in pairs),
        (end, source_end, suffix_len),
    ]


def _equal_pairs(words: list[int], source: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of matching words by tracing back through the edit-distance matrix.

    Each column is stored as two bit vectors that mark its positive and negative vertical deltas.

    See Myers, "A fast bit-vector algorithm for approximate string matching", 1999, and Hyyrö, "A note on
    bit-parallel alignment computation", 2004.
    """
    match_masks = defaultdict(int)
    full_mask = (1 << len(words)) - 1
    for row, word in enumerate(words):
        match_masks[word] |= 1 << row
    vertical_pos, vertical_neg = [full_mask], [0]
    for word in source:
        match_mask = match_masks[word]
        prev_pos = vertical_pos[-1]
        prev_neg = vertical_neg[-1]
        diagonal_zero = (
            (((match_mask & prev_pos) + prev_pos) ^ prev_pos) | match_mask | prev_neg
        )
        horizontal_pos = (prev_neg | ~(diagonal_zero | prev_pos)) << 1 | 1
        horizontal_neg = (diagonal_zero & prev_pos) << 1
        vertical_pos.append(
            (horizontal_neg | ~(diagonal_zero | horizontal_pos)) & full_mask
        )
        vertical_neg.append(horizontal_pos & diagonal_zero & full_mask)

    row, column = len(words) - 1, len(source) - 1
    while row >= 0 and column >= 0:
        if vertical_pos[column + 1] >> row & 1:
            row -= 1
        elif vertical_neg[column] >> row & 1:
            column -= 1
        else:
            if words[row] == source[column]:
                yield row, column
            row, column = row - 1, column - 1


def similarity(matches: list[Match]) -> float:
    """Return the fraction of matching words in an alignment."""
    matched_words = sum(match.length for match in matches)
    return matched_words / (
        matched_words + sum(right.gap_after(left) for left, right in pairwise(matches))
    )


def split_into_passages(
    alignment: list[Match], rules: PassageRules
) -> Iterator[list[Match]]:
    """Split an alignment where the texts diverge, and yield the passages with enough matching words.

    Segments below ``rules.min_similarity`` are split again with a stricter edit cost.
    """
    strict_cost = rules.min_similarity / max(1 - rules.min_similarity, 1e-9)
    for segment in _maximal_scoring_segments(alignment, 1):
        passages = (
            [segment]
            if similarity(segment) >= rules.min_similarity
            else _maximal_scoring_segments(segment, strict_cost)
        )
        yield from (
            passage
            for passage in passages
            if sum(match.length for match in passage) >= rules.min_matches
        )


def _maximal_scoring_segments(
    matches: list[Match], edit_cost: float
) -> list[list[Match]]:
    """Return all maximal-scoring segments, where each matching word scores 1 (Ruzzo and Tompa, 1999).

    Each candidate segment tracks the cumulative score before and after it, and the index of the nearest earlier
    segment with a lower starting score.
    """
    segments, score = [], 0.0
    for i, match in enumerate(matches):
        start_score = score - edit_cost * match.gap_after(matches[i - 1]) if i else 0.0
        score, start, predecessor = start_score + match.length, i, len(segments) - 1
        while predecessor >= 0:
            prev_start_score, prev_end_score, prev_start, _, prev_predecessor = (
                segments[predecessor]
            )
            if prev_start_score < start_score:
                if prev_end_score >= score:
                    break
                start_score, start = prev_start_score, prev_start
                del segments[predecessor:]
            predecessor = prev_predecessor
        segments.append((start_score, score, start, i + 1, predecessor))
    return [matches[start:end] for _, _, start, end, _ in segments]
