"""Group near-duplicate documents using SimHash fingerprints, a similarity join and connected components.

Texts are never truncated, and empty input produces an empty result.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from rollkeeper.llm.batches import sizes_to_offsets, map_texts
from rollkeeper.llm.documents import deduplicate_by_id, exclude_ids
from rollkeeper.llm.popcount_grid import PopcountGrid, find_spanning_edges
from rollkeeper.llm.words import WHITESPACE_TOKEN_TABLE, Words
from rollkeeper.plans.components import connected_components
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize

HASH_SEED = 42


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    Shingles are n-grams of whitespace-delimited words, ASCII-lowercased and joined by single spaces. A text with
    fewer than ``shingle_words`` words is one shingle. A bit is 1 if it is set in more than half of the shingles'
    XXH64 hashes, counting duplicates. Null texts and texts with no words return 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    words = Words.split(texts, WHITESPACE_TOKEN_TABLE)
    start_indices, end_indices = words.shingles(shingle_words)
    spans = map(
        slice, words.starts[start_indices].data, (words.starts[end_indices] - 1).data
    )
    shingles = map(words.joined.__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(start_indices),
    )

    counts = words.shingle_counts(shingle_words)
    nonempty = np.flatnonzero(counts)
    offsets = sizes_to_offsets(counts)[nonempty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[nonempty] |= (2 * votes > counts[nonempty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, grid: PopcountGrid = PopcountGrid()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's component.

    Fingerprints are connected if they differ in at most ``grid.max_distance`` bits; 0 is not a special case.
    Fingerprints are deduplicated before the search. Null and duplicate ids are handled as in
    ``deduplicate_by_id``, and other columns are ignored.
    """
    return _group_documents(deduplicate_by_id(documents), shingle_words, grid)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, grid: PopcountGrid = PopcountGrid()
) -> DataFrame:
    """Keep the lowest-id document, with all its columns, in each group from ``find_near_duplicate_groups``."""
    documents = deduplicate_by_id(documents)
    groups = _group_documents(documents, shingle_words, grid)
    return exclude_ids(documents, groups.filter(col("doc_id") != col("component_id")))


def _group_documents(
    documents: DataFrame, shingle_words: int, grid: PopcountGrid
) -> DataFrame:
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    return group_fingerprints(
        materialize(documents.select("doc_id", fingerprint), "fingerprints"), grid
    )


def group_fingerprints(
    fingerprints: DataFrame, grid: PopcountGrid = PopcountGrid()
) -> DataFrame:
    """Add ``component_id`` to a materialized table of non-null ``doc_id`` and ``fingerprint`` values."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    components = connected_components(
        find_spanning_edges(distinct, grid)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(components.join(distinct, "fingerprint"), "linked")
    min_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("least_id")),
        "least-ids",
    )
    labels = salted_lookup_join(members, min_ids, ["component"]).select(
        "fingerprint", "least_id"
    )
    component_id = coalesce("least_id", "first_id").alias("component_id")
    lookup = materialize(
        distinct.join(labels, "fingerprint", "left").select(
            "fingerprint", component_id
        ),
        "classes",
    )
    return salted_lookup_join(
        fingerprints.select("doc_id", "fingerprint"), lookup, ["fingerprint"], "inner"
    )
