"""Multi-pattern search by block shifts (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994)."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from rollkeeper.llm.batches import HASH_MULTIPLIER, sliding_uint64, run_starts

# Maximum prefix length used to filter candidates before the full comparison. Also caps the shift distance.
MAX_PREFIX_BYTES = 32

# The text is split into lanes of this many bytes, whose cursors all advance in one vectorized operation.
LANE_BYTES = 512


class ShiftTable(NamedTuple):
    """Shift and hash tables for patterns of at least ``head`` bytes, using a block size of ``block`` bytes.

    ``shifts`` maps the hash of the block before a cursor to the distance to the next position where a pattern's
    ``head``-byte prefix could end. ``keys`` is sorted. Each key holds the hash of the prefix's last block in its high
    32 bits, so each bucket is a contiguous range, and the hash of the first block in its low 32 bits.
    """

    head: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray

    @classmethod
    def build(
        cls,
        source: bytes,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
        prefix_length: int,
    ) -> "ShiftTable":
        block_size = min(8, (prefix_length + 1) // 2)
        windows = sliding_uint64(source)
        hash_bits = min(max((len(starts) * prefix_length * 4).bit_length(), 10), 26)
        shifts = np.full(1 << hash_bits, prefix_length - block_size + 1, np.uint8)
        for offset in range(prefix_length - block_size + 1):
            shifts[
                _block_hashes(windows, starts + offset, block_size) >> (32 - hash_bits)
            ] = (prefix_length - block_size - offset)
        keys = _block_hash_keys(windows, starts, prefix_length, block_size)
        order = np.argsort(keys)
        return cls(prefix_length, block_size, shifts, keys[order], pattern_ids[order])

    def sort_buckets(self, get_pattern_bytes: Callable[[int], bytes]) -> None:
        """Sort patterns that share a key lexicographically, in place."""
        bounds = np.append(run_starts(self.keys), len(self.keys))
        for i in np.flatnonzero(np.diff(bounds) > 1):
            bucket = self.patterns[bounds[i] : bounds[i + 1]]
            bucket[:] = sorted(bucket, key=get_pattern_bytes)

    def candidates(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate start position with the ids of the patterns to verify there."""
        windows = sliding_uint64(text)
        unused_bits = 33 - len(self.shifts).bit_length()
        cursors = np.arange(self.head, len(text) + 1, LANE_BYTES)
        limits = np.minimum(cursors + LANE_BYTES, len(text) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_hashes(windows, cursors - self.block, self.block) >> unused_bits
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]

        starts = np.concatenate(candidate_ends) - self.head
        keys = _block_hash_keys(windows, starts, self.head, self.block)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")
        for i in np.flatnonzero(bucket_starts < bucket_ends):
            yield starts[i], self.patterns[bucket_starts[i] : bucket_ends[i]]


class Patterns(NamedTuple):
    """Compiled patterns, stored as plain data for broadcasting. Pattern ``i`` is ``source[starts[i]:ends[i]]``."""

    source: bytes
    starts: np.ndarray
    ends: np.ndarray
    tables: list[tuple]

    @classmethod
    def compile(cls, source: bytes, starts: np.ndarray, ends: np.ndarray) -> "Patterns":
        """Build one shift table per length class, so short patterns don't limit the shift distance of longer ones."""
        prefix_lengths = np.minimum(ends - starts, MAX_PREFIX_BYTES)
        length_classes = np.ceil(np.log2(prefix_lengths))
        compiled = cls(source, starts.astype(np.int32), ends.astype(np.int32), [])
        for pattern_ids in (
            np.flatnonzero(length_classes == length_class).astype(np.int32)
            for length_class in np.unique(length_classes)
        ):
            table = ShiftTable.build(
                source,
                starts[pattern_ids],
                pattern_ids,
                int(prefix_lengths[pattern_ids].min()),
            )
            table.sort_buckets(compiled.spelling)
            compiled.tables.append(tuple(table))
        return compiled

    def spelling(self, pattern_id: int) -> bytes:
        return self.source[self.starts[pattern_id] : self.ends[pattern_id]]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield every match, including overlaps, as its position and the ids of all patterns equal to the matched bytes."""
        for table in self.tables:
            for position, bucket in ShiftTable(*table).candidates(text):
                yield from (
                    (position, pattern_ids)
                    for pattern_ids in self._confirmed(bucket, text, position)
                )

    def _confirmed(
        self, bucket: np.ndarray, text: bytes, position: int
    ) -> Iterator[np.ndarray]:
        """Verify candidates by binary search, since patterns from the same template all hash to one bucket."""

        def slice_text(pattern: bytes) -> bytes:
            return text[position : position + len(pattern)]

        end = bisect_left(
            bucket,
            True,
            key=lambda pattern_id: (pattern := self.spelling(pattern_id))
            > slice_text(pattern),
        )
        while end:
            candidate = self.spelling(bucket[end - 1])
            if candidate == slice_text(candidate):
                start = bisect_left(bucket, candidate, hi=end - 1, key=self.spelling)
                yield bucket[start:end]
                end = start
            else:
                shared_prefix = commonprefix([candidate, slice_text(candidate)])
                end = bisect_right(bucket, shared_prefix, hi=end - 1, key=self.spelling)


def _block_hashes(
    windows: np.ndarray, positions: np.ndarray, block_size: int
) -> np.ndarray:
    return (
        windows[positions] & np.uint64((1 << 8 * block_size) - 1)
    ) * HASH_MULTIPLIER >> 32


def _block_hash_keys(
    windows: np.ndarray, starts: np.ndarray, prefix_length: int, block_size: int
) -> np.ndarray:
    return _block_hashes(
        windows, starts + prefix_length - block_size, block_size
    ) << 32 | _block_hashes(windows, starts, block_size)
