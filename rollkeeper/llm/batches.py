"""Executor-side NumPy and Arrow helpers that keep memory usage independent of partition size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Intermediate arrays are a few dozen times larger than their input text and should fit in the CPU cache.
BLOCK_BYTES = 1 << 18

# 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Arrays = dict[str, np.ndarray]


def block_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of whole texts, each at most ``BLOCK_BYTES`` larger than its longest text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    split_points = np.flatnonzero(np.diff(end_offsets // BLOCK_BYTES)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *split_points, len(texts)])
    ]


def map_texts(
    text: Column, block_fn: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``block_fn`` to blocks of UTF-8 texts, producing one value per text. Nulls are passed as empty texts."""

    @arrow_udf(result_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(texts[block].to_pylist()) for block in block_slices(texts)]
        )

    return map_blocks(coalesce(text.cast("string"), lit("")).cast("binary"))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[Arrays]:
    """Rebatch numeric columns so that no key spans two batches. The input must be sorted by ``key``."""
    pending = None
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        if pending:
            columns = {
                name: np.concatenate([pending[name], values])
                for name, values in columns.items()
            }
        last_group_start = np.searchsorted(columns[key], columns[key][-1])
        if last_group_start:
            yield {name: values[:last_group_start] for name, values in columns.items()}
        pending = {name: values[last_group_start:] for name, values in columns.items()}
    if pending:
        yield pending


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys: index 0 and every index where any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def sliding_uint64(text: bytes) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine uint64 arrays element-wise into order-sensitive 64-bit hashes."""
    hashes = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        hashes += part
        for _ in range(2):
            hashes ^= hashes >> 32
            hashes *= HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array whose rows are the slices of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
