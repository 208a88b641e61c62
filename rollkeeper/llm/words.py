"""Tokenize a batch of texts into words."""

import string
from dataclasses import dataclass

import numpy as np
import xxhash

from rollkeeper.llm.batches import (
    sizes_to_offsets,
    sliding_uint64,
    combine_hashes,
    concat_ranges,
)

# ASCII whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that maps separators to spaces and lowercases A-Z."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TOKEN_TABLE = _build_translation_table(string.whitespace.encode())

# All non-ASCII bytes are treated as letters.
ALPHANUMERIC_TOKEN_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    ``joined`` holds all words, with a single space before and after each. Word ``i`` is
    ``joined[starts[i]:starts[i + 1] - 1]``, and text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    joined: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], translation_table: bytes) -> "Words":
        codes = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = codes != _SPACE
        word_offsets = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        bounds = np.searchsorted(
            word_offsets, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        packed = codes[in_word | np.concatenate([[True], in_word[:-1]])]
        return cls(packed.tobytes(), np.flatnonzero(packed == _SPACE) + 1, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Length plus the first and last 8 bytes identify words of up to 16 bytes."""
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        windows = sliding_uint64(self.joined)
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        affixes = (
            windows[start] << excess_bits
            for start in (starts, starts + np.maximum(lengths - 8, 0))
        )
        hashes = combine_hashes(lengths.astype(np.uint64), *affixes)
        for i in np.flatnonzero(lengths > 16):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.joined[starts[i] : starts[i] + lengths[i]]
            )
        return hashes

    def stems(self, length: int) -> np.ndarray:
        """Pack each word's first ``length`` bytes (at most 8) into an integer; 0 for words of ``length`` bytes or fewer."""
        prefixes = sliding_uint64(self.joined)[self.starts[:-1]] & np.uint64(
            (1 << 8 * length) - 1
        )
        return prefixes * (np.diff(self.starts) > length + 1)

    def shingle_counts(self, length: int) -> np.ndarray:
        """Count the ``length``-word shingles in each text. A shorter, non-empty text counts as one shingle."""
        return np.where(self.counts > 0, np.maximum(self.counts - length + 1, 1), 0)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end (exclusive) word indices of each shingle, in order."""
        counts = self.shingle_counts(length)
        shingle_starts = concat_ranges(self.bounds[:-1], counts)
        return shingle_starts, np.minimum(
            shingle_starts + length, np.repeat(self.bounds[1:], counts)
        )
