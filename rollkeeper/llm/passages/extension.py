"""Seed extension: find the first earlier occurrence of a seed whose context extends it to a passage.

Prefix filtering keeps the number of aligned pairs small. A passage tolerates only a limited number of mismatches around
the seed, so its source must contain some of the rarest context words, and an inverted index finds those occurrences
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rollkeeper.llm.batches import concat_ranges, run_starts
from rollkeeper.llm.passages.alignment import align_chain, split_into_passages
from rollkeeper.llm.passages.chaining import Match
from rollkeeper.llm.passages.rules import PassageRules

# Chunk sizes for the working arrays: the number of rows or pairs, and the number of index entries.
_ROWS_PER_CHUNK = 1 << 10
_ENTRIES_PER_CHUNK = 1 << 19

# The shape of a pair table that fits in cache, and the cost of one index entry measured in table pairs.
_TABLE_ROWS, _TABLE_HOLDERS = 64, 1 << 10
_ENTRY_COST = 4

# Occurrences are searched in ranges that grow by this factor, so heavily duplicated text needn't scan every copy.
_RANGE_GROWTH = 32

# Padding for positions outside a text. The two values are far apart so that their tokens never match either.
_OWN_FILLER, _SOURCE_FILLER = 0, 1 << 30

_SIDES = np.array([[0], [1]])


class SeedOccurrences:
    """Seed occurrences with their context ``words``, sorted by ``cell``, ``doc_id`` and ``position``.

    All rows in a cell share a seed. Each row's words start at ``offset`` in its document.
    """

    def __init__(self, rows: pa.RecordBatch, rules: PassageRules):
        self._rules = rules
        self._cells = rows["cell"].to_numpy()
        self._doc_ids = rows["doc_id"].to_numpy()
        self._words = rows["words"].values.to_numpy().view(np.uint32)
        self._bounds = rows["words"].offsets.to_numpy()
        self._seed_starts = rows["position"].to_numpy() - rows["offset"].to_numpy()

        # Inverted index: each entry packs a token into its upper 32 bits and a row containing it into the lower 32.
        index = np.empty((len(rows), 2, rules.reach), np.int64)
        for chunk in _iter_chunks(np.arange(len(rows))):
            index[chunk] = (
                _hash_context_tokens(self._sides(chunk, _SOURCE_FILLER))
                + chunk[:, None, None]
            )
        self._index = index.ravel()
        self._index.sort()

    def first_passages(
        self, rows: np.ndarray
    ) -> Iterator[tuple[int, int, list[Match]]]:
        """Yield ``(row, source row, passage)`` for each row's first source that produces a passage, if any."""
        cell_starts = run_starts(self._cells)
        document_starts = run_starts(self._cells, self._doc_ids)
        is_resolved = np.zeros(len(self._cells), bool)
        for chunk in _iter_chunks(rows):
            starts = cell_starts[np.searchsorted(cell_starts, chunk, "right") - 1]
            ends = document_starts[np.searchsorted(document_starts, chunk, "right") - 1]
            step = _RANGE_GROWTH
            while (is_pending := (starts < ends) & ~is_resolved[chunk]).any():
                range_ends = np.minimum(starts + step, ends)
                for targets, sources in self._candidates(
                    chunk[is_pending], starts[is_pending], range_ends[is_pending]
                ):
                    yield from self._settle(targets, sources, is_resolved)
                starts, step = range_ends, step * _RANGE_GROWTH

    def _candidates(
        self, rows: np.ndarray, range_starts: np.ndarray, range_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ordered candidate pairs of each row with the source rows in its ``range_starts:range_ends``."""
        tokens = _hash_context_tokens(self._sides(rows, _OWN_FILLER))
        starts, counts = self._entries_between(
            tokens + range_starts[:, None, None], tokens + range_ends[:, None, None]
        )

        # Raise each row's rare-word frequency cutoff until the common words alone cannot form a passage.
        cutoffs = np.zeros((len(rows), 1, 1), np.int64)
        pending = np.arange(len(rows))
        while len(
            pending := pending[
                _min_additional_matches(counts[pending] > cutoffs[pending], self._rules)
                <= 0
            ]
        ):
            cutoffs[pending] = 2 * cutoffs[pending] + 1
        # Treating a few more words as rare forces a source to match several of them, which seldom happens by chance.
        is_common = counts > 2 * cutoffs
        min_hits = _min_additional_matches(is_common, self._rules)
        counts[is_common] = 0

        # When even the rare words match much of a range, a dense table of the range is faster than lists of pairs.
        totals = counts.sum(axis=(1, 2))
        is_dense = totals * _ENTRY_COST > range_ends - range_starts
        for start in np.unique(range_starts[is_dense]):
            dense_indices = np.flatnonzero(is_dense & (range_starts == start))
            if totals[dense_indices].sum() > _ROWS_PER_CHUNK:
                yield from self._dense_candidates(
                    rows[dense_indices], start, range_ends[dense_indices]
                )
                counts[dense_indices] = totals[dense_indices] = 0

        for chunk in np.split(
            np.arange(len(rows)),
            run_starts(np.cumsum(totals) // _ENTRIES_PER_CHUNK)[1:],
        ):
            sources = self._listed(starts[chunk].ravel(), counts[chunk].ravel())
            pairs, hits = np.unique(
                np.repeat(chunk << 32, totals[chunk]) + sources, return_counts=True
            )
            pairs = pairs[hits >= min_hits[pairs >> 32]]
            targets = rows[pairs >> 32]
            sources = pairs & 0xFFFFFFFF
            is_candidate = np.zeros(len(pairs), bool)
            for pair_chunk in _iter_chunks(np.arange(len(pairs))):
                words, source = self._by_step(targets[pair_chunk], sources[pair_chunk])
                is_candidate[pair_chunk] = _may_extend(
                    ((source == word).any(axis=0) for word in words[::-1]), self._rules
                )
            yield targets[is_candidate], sources[is_candidate]

    def _dense_candidates(
        self, rows: np.ndarray, range_start: int, range_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate pairs using a dense word-by-source membership table."""
        for chunk in _iter_chunks(np.arange(len(rows)), _TABLE_ROWS):
            words = (
                self._sides(rows[chunk], _OWN_FILLER).astype(np.int64) + _SIDES
            ) << 32
            tokens, token_indices = np.unique(words.T, return_inverse=True)
            is_candidate = (
                np.arange(range_start, range_ends[chunk].max())
                < range_ends[chunk, None]
            )
            for start in range(0, is_candidate.shape[1], _TABLE_HOLDERS):
                block = is_candidate[:, start : start + _TABLE_HOLDERS]
                starts, ends = np.searchsorted(
                    self._index, tokens + range_start + start + [[0], [block.shape[1]]]
                )
                table = np.zeros((len(tokens), block.shape[1]), bool)
                sources = self._listed(starts, ends - starts) - range_start - start
                table[np.repeat(np.arange(len(tokens)), ends - starts), sources] = True
                block &= _may_extend(
                    (table.take(step, axis=0) for step in token_indices[::-1]),
                    self._rules,
                )
            targets, sources = np.divmod(
                np.flatnonzero(is_candidate), is_candidate.shape[1]
            )
            yield rows[chunk][targets], range_start + sources

    def _entries_between(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and count of the index entries in each range. Lookups are sorted for cache locality."""
        order, (starts, ends) = np.argsort(low, axis=None), np.empty(
            (2, low.size), np.int64
        )
        starts[order], ends[order] = (
            np.searchsorted(self._index, bounds.ravel()[order])
            for bounds in (low, high)
        )
        return starts.reshape(low.shape), (ends - starts).reshape(low.shape)

    def _listed(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._index[concat_ranges(starts, counts)] & 0xFFFFFFFF

    def _settle(
        self, rows: np.ndarray, sources: np.ndarray, is_resolved: np.ndarray
    ) -> Iterator[tuple]:
        """Try candidates round-robin across rows, resolving each row at the first one that produces a passage."""
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        for pairs in _iter_chunks(np.argsort(ranks, kind="stable")):
            if not len(pairs := pairs[~is_resolved[rows[pairs]]]):
                continue
            pairs = pairs[
                _may_align(*self._by_step(rows[pairs], sources[pairs]), self._rules)
            ]
            for row, source in zip(rows[pairs].tolist(), sources[pairs].tolist()):
                if not is_resolved[row] and (passage := self._passage(row, source)):
                    is_resolved[row] = True
                    yield row, source, passage

    def _passage(self, row: int, source: int) -> list[Match] | None:
        seed = Match(*self._seed_starts[[row, source]].tolist(), self._rules.seed_words)
        excerpts = (
            self._words[self._bounds[index] : self._bounds[index + 1]]
            for index in (row, source)
        )
        passages = split_into_passages(align_chain(*excerpts, [seed]), self._rules)
        return next(
            (
                matches
                for matches in passages
                if matches[0].start <= seed.start < matches[-1].end
            ),
            None,
        )

    def _sides(self, rows: np.ndarray, pad_value: int) -> np.ndarray:
        """Return each row's left and right context words, both ordered from the seed outwards."""
        steps = np.arange(self._rules.reach)
        starts = self._bounds[rows, None, None]
        ends = self._bounds[rows + 1, None, None]
        positions = (
            starts
            + self._seed_starts[rows, None, None]
            + np.array([-1 - steps, self._rules.seed_words + steps])
        )
        return np.where(
            (starts <= positions) & (positions < ends),
            self._words.take(positions, mode="clip"),
            pad_value,
        )

    def _by_step(
        self, rows: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target and source contexts, indexed by (distance from the seed, side, pair)."""
        return (
            self._sides(rows, _OWN_FILLER).T.copy(),
            self._sides(sources, _SOURCE_FILLER).T.copy(),
        )


def _iter_chunks(
    indices: np.ndarray, size: int = _ROWS_PER_CHUNK
) -> Iterator[np.ndarray]:
    return (indices[start : start + size] for start in range(0, len(indices), size))


def _hash_context_tokens(contexts: np.ndarray) -> np.ndarray:
    """Hash each word, its side and its number of repeats closer to the seed on that side into the upper 32 bits."""
    steps = np.arange(contexts.shape[2])
    packed = np.sort((contexts.astype(np.int64) << 32) + steps)
    words = packed >> 32
    tokens = np.empty_like(packed)
    repeats = steps - np.maximum.accumulate(
        steps * (words != np.roll(words, 1, axis=2)), axis=2
    )
    np.put_along_axis(
        tokens, packed & 0xFFFFFFFF, (words + 2 * repeats + _SIDES) << 32, axis=2
    )
    return tokens


def _min_additional_matches(is_match: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Return the minimum number of matching words needed beyond ``is_match`` for a passage to contain the seed."""
    seed = np.ones((len(is_match), rules.seed_words), bool)
    match_counts = np.cumsum(
        np.hstack([~seed[:, :1], is_match[:, 0, ::-1], seed, is_match[:, 1]]), axis=1
    )
    scores = match_counts - rules.min_similarity * np.arange(match_counts.shape[1])
    ends = np.arange(rules.reach + rules.seed_words, match_counts.shape[1])
    prefix_min = np.minimum.accumulate(scores[:, : rules.reach + 1], axis=1)
    best = (
        scores[:, ends] - prefix_min[:, np.minimum(ends - rules.span, rules.reach)]
    ).max(axis=1)
    return np.ceil(-best - 1e-6)


def _may_extend(hit_masks: Iterator[np.ndarray], rules: PassageRules) -> np.ndarray:
    """Return a mask of the pairs that could have enough matching words for a passage.

    ``hit_masks`` gives, from the outermost word inwards, whether each word occurs on the same side of the source.
    Counted from either end, a passage always has more matches than edits, which bounds how far it can extend.
    """
    score = match_counts = np.min_scalar_type(2 * rules.reach).type(0)
    for is_hit in hit_masks:
        hits = is_hit.view(np.uint8)
        score += hits + hits
        score -= (score > 0).view(np.uint8)
        match_counts += hits
        match_counts *= (score > 0).view(np.uint8)
    return match_counts[0] + match_counts[1] >= rules.min_matches - rules.seed_words


def _may_align(
    words: np.ndarray, source: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the pairs whose best alignments from the seed outwards could form a passage.

    A matching word scores 1 and an edit costs 1. Values are encoded as ``score * scale + matching words``.
    """
    int_type = np.min_scalar_type(-4 * (rules.reach + 1) ** 2).type
    scale = int_type(rules.reach + 1)
    lengths = np.arange(rules.reach + 1, dtype=int_type)[:, None, None]
    best = _best_by_length(words, source, scale)

    is_candidate = (best.max(axis=0) % scale).sum(
        axis=0
    ) + rules.seed_words >= rules.min_matches
    side_scores = best[:, :, is_candidate] // scale
    score = side_scores[:, None, 0] + side_scores[None, :, 1] + rules.seed_words
    length = lengths + lengths.reshape(1, -1, 1) + rules.seed_words
    min_score = (2 * rules.min_similarity - 1) * np.maximum(length, rules.span) - 1e-6
    is_candidate[is_candidate] = (
        (score >= np.ceil(min_score).astype(int_type)) & (length >= rules.min_matches)
    ).any(axis=(0, 1))
    return is_candidate


def _best_by_length(
    words: np.ndarray, source: np.ndarray, scale: np.integer
) -> np.ndarray:
    """Return the best alignment value for each length, defined as the larger of the two texts' aligned word counts.

    The dynamic programming table is filled by anti-diagonals, whose cells consume the same total number of words.
    These cells are independent, so each anti-diagonal is computed for all pairs in one vectorized step.
    """
    reach = len(words)
    best, prev2_diagonal, prev_diagonal, diagonal = np.zeros(
        (4, reach + 1, *words.shape[1:]), scale.dtype
    )
    best[1] = prev_diagonal[:2] = -scale
    for total_words in range(2, 2 * reach + 1):
        if total_words <= reach:
            best[total_words] = diagonal[0] = diagonal[total_words] = (
                -scale * total_words
            )
        start = max(1, total_words - reach)
        middle = (total_words + 1) // 2
        end = min(reach + 1, total_words)
        prev_slice = slice(start - 1, end - 1)
        cells = diagonal[start:end]
        np.multiply(
            words[prev_slice] == source[prev_slice][::-1], 2 * scale + 1, out=cells
        )
        cells += prev2_diagonal[prev_slice]
        for gap_values in (prev_diagonal[prev_slice], prev_diagonal[start:end]):
            np.maximum(cells, gap_values, out=cells)
        cells -= scale
        for by_length in (cells, cells[::-1]):
            np.maximum(
                best[middle:end], by_length[middle - start :], out=best[middle:end]
            )
        prev2_diagonal, prev_diagonal, diagonal = (
            prev_diagonal,
            diagonal,
            prev2_diagonal,
        )
    return best
