"""Compare seeds that no passage covers yet against all their earlier occurrences.

A seed's first occurrence may be just a common phrase, while a later one is in the passage's actual source.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollkeeper.llm.passages.alignment import similarity
from rollkeeper.llm.passages.chaining import Match
from rollkeeper.llm.passages.extension import SeedOccurrences
from rollkeeper.llm.passages.packing import packed_slice, unpack_columns
from rollkeeper.llm.passages.rules import PassageRules
from rollkeeper.plans.hot_keys import DEFAULT_MIN_ROWS, MIN_ROWS_SETTING
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize, observe_metrics

# A hash table of this many unresolved seeds takes about 100 MB.
MAX_BROADCAST_SEEDS = 1_000_000

_NUMBERS = (
    "doc_id",
    "position",
    "start",
    "end",
    "source_doc_id",
    "source_position",
    "source_start",
    "source_end",
)
_EXTENSION_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_NUMBERS, "equal_words"], pa.int64()),
        "similarity": pa.float64(),
        "matches": pa.list_(pa.struct(dict.fromkeys(Match._fields, pa.int64()))),
    }
)


def find_uncovered_seeds(
    seeds: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the seeds that are not fully contained in any passage."""
    spans = passages.select("doc_id", "start", "end").toDF(
        "span_doc_id", "span_start", "span_end"
    )
    is_within = col("position").between(
        col("span_start"), col("span_end") - rules.seed_words
    )
    return seeds.join(
        spans, (col("doc_id") == col("span_doc_id")) & is_within, "left_anti"
    )


def find_documents_with_unresolved_seeds(
    shared_seeds: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each ``doc_id`` with its ``seeds`` that are unresolved in that document or in a later one.

    A seed is unresolved (``is_open``) if it occurs in an earlier document and no passage covers it.
    """
    seed_columns = ("doc_id", "position", "short", "all_count")
    repeated = shared_seeds.where(col("first_short.doc_id") < col("doc_id")).select(
        *seed_columns
    )
    unresolved = materialize(
        find_uncovered_seeds(repeated, passages, rules), "open-places"
    )
    counts = unresolved.groupBy("short").agg(
        count("*").alias("open_count"), F.max("doc_id").alias("last_open_id")
    )
    counts, observation = observe_metrics(counts, seeds=count("*"))
    unresolved_counts = materialize(counts, "open-seeds")

    flagged = shared_seeds.select(*seed_columns, lit(False).alias("is_open")).union(
        unresolved.withColumn("is_open", lit(True))
    )
    if observation.get["seeds"] <= MAX_BROADCAST_SEEDS:
        occurrences = flagged.join(broadcast(unresolved_counts), "short")
    else:
        occurrences = salted_lookup_join(
            flagged, unresolved_counts, ["short"], "inner", like=shared_seeds
        )
    seed = struct("position", "short", "is_open", "all_count", "open_count")
    by_document = occurrences.where("is_open OR doc_id < last_open_id").groupBy(
        "doc_id"
    )
    document_seeds = by_document.agg(sort_array(collect_list(seed)).alias("seeds"))

    # Deduplicate by position: an unresolved seed can appear twice, and its ``is_open`` entry sorts last.
    def is_last(entry: Column, index: Column) -> Column:
        return ~entry["position"].eqNullSafe(get("seeds", index + 1)["position"])

    return document_seeds.withColumn("seeds", F.filter("seeds", is_last))


def extended_seeds(
    document_seeds: DataFrame, words: DataFrame, rules: PassageRules
) -> DataFrame:
    """Extend each unresolved seed to a passage with its ``matches``, using the first source that produces one.

    These passages extend at most ``rules.reach`` words from the seed.
    """
    rows = document_seeds.join(words, "doc_id").select(
        "doc_id", "words", inline("seeds")
    )
    offset = greatest(col("position") - rules.reach, lit(0))
    length = col("position") + rules.seed_words + rules.reach - offset
    cells = _assign_grid_cells(
        rows.withColumns(
            {"offset": offset, "words": packed_slice(col("words"), offset, length)}
        )
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", "doc_id", "position"
    )
    extensions = sorted_cells.mapInArrow(
        partial(_extend_seeds, rules=rules), from_arrow_schema(_EXTENSION_SCHEMA)
    )
    earliest = min_by(struct("*"), struct("source_doc_id", "source_position"))
    return (
        extensions.groupBy("doc_id", "position")
        .agg(earliest.alias("first"))
        .select("first.*")
    )


def _assign_grid_cells(rows: DataFrame) -> DataFrame:
    """Spread hot seeds across tasks with a grid that pairs each block of unresolved rows with each block of all rows."""
    rows_per_block = int(
        rows.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))
    )
    num_blocks, num_open_blocks = (
        ceil(col(name) / rows_per_block) for name in ("all_count", "open_count")
    )
    row_block = pmod(xxhash64("doc_id", "position"), num_blocks)
    row_open_block = pmod(xxhash64("doc_id", "position"), num_open_blocks)

    # Replicate each row to every cell of its block, and unresolved rows also to the other cells of their open block.
    num_replicas = num_open_blocks + when(col("is_open"), num_blocks - 1).otherwise(0)
    replica = col("copy")
    block = when(replica < num_open_blocks, row_block).otherwise(
        (row_block + replica - num_open_blocks + 1) % num_blocks
    )
    open_block = when(replica < num_open_blocks, replica).otherwise(row_open_block)
    return rows.withColumn("copy", explode(sequence(lit(0), num_replicas - 1))).select(
        xxhash64("short", block, open_block).alias("cell"),
        (col("is_open") & (open_block == row_open_block)).alias("is_open"),
        *("doc_id", "position", "offset", "words"),
    )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for rows in map(_deduplicate_occurrences, _rebatch_by_cell(batches)):
        locations = np.column_stack(
            [rows[name].to_numpy() for name in ("doc_id", "position", "offset")]
        )
        unresolved_rows = np.flatnonzero(rows["is_open"].to_numpy(zero_copy_only=False))
        records = []
        for row, source, matches in SeedOccurrences(
            unpack_columns(rows, "words"), rules
        ).first_passages(unresolved_rows):
            (*seed, offset), (*source_seed, source_offset) = locations[
                [row, source]
            ].tolist()
            matches = [
                Match(offset + start, source_offset + source_start, length)
                for start, source_start, length in matches
            ]
            target_fields = *seed, matches[0].start, matches[-1].end
            source_fields = (
                *source_seed,
                matches[0].source_start,
                matches[-1].source_end,
            )
            records.append(
                (
                    *target_fields,
                    *source_fields,
                    sum(match.length for match in matches),
                    similarity(matches),
                    matches,
                )
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_EXTENSION_SCHEMA))
        )


def _deduplicate_occurrences(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate occurrences by context, as only the first can be the earliest source. Keep all unresolved rows."""
    seed_starts = rows["position"].to_numpy() - rows["offset"].to_numpy()
    columns = (
        rows["cell"].to_numpy(),
        seed_starts,
        rows["words"].to_numpy(zero_copy_only=False),
    )
    keys = zip(*(column.tolist() for column in columns))
    first_row_by_key = {}
    is_first = [
        first_row_by_key.setdefault(key, row) == row for row, key in enumerate(keys)
    ]
    return rows.filter(rows["is_open"].to_numpy(zero_copy_only=False) | is_first)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``cell`` so that no cell is split across batches."""
    buffer = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        if last_cell_start:
            yield pa.concat_batches([*buffer, batch[:last_cell_start]])
            buffer = []
        buffer.append(batch[last_cell_start:])
    if buffer:
        yield pa.concat_batches(buffer)
