"""Benchmark contamination detection, using a Wu-Manber search for every window of the benchmark items.

Words are runs of letters and digits, with A-Z lowercased; null text has no words. A window is ``window_words``
consecutive words of an item, and a shorter, non-empty item forms a single window. Null item ids become the empty
string, and rows sharing an id count as one item. Each document row is checked independently on its full text,
without truncation, including duplicate rows and rows with a null id. Empty input produces empty output, and an
empty benchmark matches nothing.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from rollkeeper.llm.batches import to_list_array, map_texts, to_struct_array
from rollkeeper.llm.documents import with_derived_columns
from rollkeeper.llm.words import ALPHANUMERIC_TOKEN_TABLE, Words
from rollkeeper.llm.wu_manber import Patterns
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize

# The search tables for this much benchmark text take about 150 MB in each Python worker.
SHARD_BYTES = 16 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace the ``n_words``, ``hit_words`` and ``item_ids`` columns of ``documents``.

    ``hit_words`` holds the zero-based positions of words covered by a matching window, and ``item_ids`` holds
    the matching items' ids, sorted as strings. A benchmark (``item_id``, ``text``) of up to ``shard_bytes``
    takes one pass with no shuffle. A larger one takes an extra pass per additional shard, plus a join.
    """
    add_hits = partial(
        _with_hits,
        searches=list(_build_shard_searches(benchmark, window_words, shard_bytes)),
    )
    return with_derived_columns(
        documents, ["text"], add_hits, ["n_words", "hit_words", "item_ids"]
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, leaving the other rows unchanged."""
    searches = list(_build_shard_searches(benchmark, window_words, shard_bytes))
    return with_derived_columns(
        documents,
        ["text"],
        lambda rows: _with_hits(rows, searches).filter(size("item_ids") == 0),
        [],
    )


def _with_hits(rows: DataFrame, searches: list[Column]) -> DataFrame:
    first_search, *other_searches = searches
    searched = rows.withColumns(
        {name: first_search[name] for name in ("n_words", "hit_words", "item_ids")}
    )
    if not other_searches:
        return searched

    # Search each extra shard in its own stage so no worker holds two, then join the hits back on the text hash.
    text_hash = sha2("text", 256)
    hit_cols = ("hit_words", "item_ids")
    shard_hits = (
        rows.select(
            text_hash.alias("content"), *(search[name].alias(name) for name in hit_cols)
        )
        for search in other_searches
    )
    hits = reduce(DataFrame.union, shard_hits).filter(size("item_ids") > 0).distinct()
    extra_hits = hits.groupBy("content").agg(
        *(flatten(collect_list(name)).alias(f"more_{name}") for name in hit_cols)
    )
    joined = salted_lookup_join(
        searched.withColumn("content", text_hash),
        materialize(extra_hits, "hits"),
        ["content"],
    )
    merged_cols = {
        name: sort_array(array_union(name, coalesce(f"more_{name}", name)))
        for name in hit_cols
    }
    return joined.withColumns(merged_cols)


def _build_shard_searches(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield one expression per benchmark shard that searches ``text`` for that shard's windows."""
    sc = benchmark.sparkSession.sparkContext
    for shard in _shard_benchmark(benchmark, shard_bytes):
        words = Words.split(shard["text"].to_pylist(), ALPHANUMERIC_TOKEN_TABLE)
        starts, ends = words.shingles(window_words)
        # Include the surrounding spaces so that a window matches whole words only.
        patterns = Patterns.compile(
            words.joined, words.starts[starts] - 1, words.starts[ends]
        )
        item_indices = np.repeat(
            np.arange(len(shard), dtype=np.int32), words.shingle_counts(window_words)
        )
        windows = (
            tuple(patterns),
            (ends - starts).astype(np.int32),
            item_indices,
            shard["item_id"].to_pylist(),
        )
        search = partial(_search, windows=sc.broadcast(windows))
        yield map_texts(
            col("text"),
            search,
            "n_words long, hit_words array<int>, item_ids array<string>",
        )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items into shards, each at most ``shard_bytes`` larger than its longest item."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = (
        benchmark.select(item_id, col("text").cast("string").cast("binary"))
        .dropna()
        .distinct()
    )
    item_bytes, num_shards = octet_length("text") + octet_length("item_id"), 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), num_shards)
        excess = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        if excess.filter(col("bytes") > shard_bytes).isEmpty():
            return (items.filter(shard_id == i).toArrow() for i in range(num_shards))
        num_shards *= 2


def _search(texts: list[bytes], windows: Broadcast) -> pa.Array:
    patterns, lengths, item_indices, item_ids = windows.value
    words = Words.split(texts, ALPHANUMERIC_TOKEN_TABLE)
    is_hit = np.zeros(words.bounds[-1], bool)
    matches_by_row = [{} for _ in texts]
    for position, window_ids in Patterns(*patterns).occurrences(words.joined):
        start = words.starts.searchsorted(position + 1)
        window_id = window_ids[0]
        row = words.bounds.searchsorted(start, "right") - 1
        if start + lengths[window_id] <= words.bounds[row + 1]:
            is_hit[start : start + lengths[window_id]] = True
            matches_by_row[row][window_id] = window_ids

    hits = np.flatnonzero(is_hit)
    offsets = np.searchsorted(hits, words.bounds)
    hit_positions = (hits - np.repeat(words.bounds[:-1], np.diff(offsets))).astype(
        np.int32
    )
    ids_by_row = (
        {
            item_ids[i]
            for window_ids in matches.values()
            for i in item_indices[window_ids]
        }
        for matches in matches_by_row
    )
    matched_ids = pa.array([sorted(ids) for ids in ids_by_row], pa.list_(pa.string()))
    return to_struct_array(
        n_words=words.counts,
        hit_words=to_list_array(offsets, hit_positions),
        item_ids=matched_ids,
    )
