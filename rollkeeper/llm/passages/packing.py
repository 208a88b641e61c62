"""Pack a text's word hashes into one binary value that Spark can write, shuffle and slice without per-word overhead."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollkeeper.llm.batches import sizes_to_offsets, to_list_array, map_texts
from rollkeeper.llm.words import WHITESPACE_TOKEN_TABLE, Words

_HASH_DTYPE = np.dtype("<i4")


def packed_words(text: Column) -> Column:
    """Return the text's word hashes as a packed binary column."""
    return map_texts(text, _pack_word_hashes, "binary")


def _pack_word_hashes(texts: list[bytes]) -> pa.Array:
    words = Words.split(texts, WHITESPACE_TOKEN_TABLE)
    hashes_by_text = np.split(words.hashes().astype(_HASH_DTYPE), words.bounds[1:-1])
    return pa.array([hashes.tobytes() for hashes in hashes_by_text], pa.binary())


def packed_slice(words: Column, offset: Column, length: Column) -> Column:
    """Return up to ``length`` packed words, starting at the zero-based ``offset``."""
    return words.substr(
        (offset * _HASH_DTYPE.itemsize + 1).cast("int"),
        (length * _HASH_DTYPE.itemsize).cast("int"),
    )


def unpack_columns(rows: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    """Return the batch with the given binary columns unpacked into lists of hashes."""
    for name in columns:
        packed = rows[name].to_numpy(zero_copy_only=False).tolist()
        offsets = (
            sizes_to_offsets([len(words) for words in packed]) // _HASH_DTYPE.itemsize
        )
        hashes = to_list_array(offsets, np.frombuffer(b"".join(packed), _HASH_DTYPE))
        rows = rows.set_column(rows.schema.get_field_index(name), name, hashes)
    return rows
