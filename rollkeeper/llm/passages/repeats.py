"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Text is split into words on whitespace and compared with A-Z lowercased; null text has no words. A document is
earlier than another if its id is smaller. Repeats within a document are ignored. Missing and duplicate ids are
handled as in ``deduplicate_by_id``, and other columns are ignored. Texts are searched in full regardless of
length, and empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollkeeper.llm.documents import (
    with_derived_columns,
    deduplicate_by_id,
    filter_by_ids,
)
from rollkeeper.llm.passages.alignment import (
    align_chain,
    split_into_passages,
    similarity,
)
from rollkeeper.llm.passages.chaining import Match, chains
from rollkeeper.llm.passages.excerpts import find_candidate_chains
from rollkeeper.llm.passages.holders import (
    extended_seeds,
    find_documents_with_unresolved_seeds,
    find_uncovered_seeds,
)
from rollkeeper.llm.passages.packing import packed_slice, packed_words, unpack_columns
from rollkeeper.llm.passages.rules import PassageRules
from rollkeeper.llm.passages.seeds import find_anchors, seeds, shared_seeds
from rollkeeper.llm.words import WHITESPACE_CHARS
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize, materialized

_SPAN_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
)
_PASSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_SPAN_COLUMNS, "equal_words"], pa.int64()),
        "similarity": pa.float64(),
    }
)


def find_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per repeated passage: the word span ``start:end`` in ``doc_id`` and its earlier source.

    The source is ``source_start:source_end`` in ``source_doc_id``. ``equal_words`` is the number of matching words
    and ``similarity`` is their fraction. Each duplicate is linked to the first document containing its text, not to
    every other copy. Passages nested inside another are dropped. If the first document contains only part of an
    exact repeat, up to ``window - 1`` words at either end of it may go unreported.

    Seeds are first matched to their first occurrences. Those still not covered by a passage are then compared with
    all their earlier occurrences, so a source is found no matter how many documents before it share its phrases.
    """
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("long"), "text"))
    with materialized(seeds(texts, rules), "seeds") as all_seeds:
        shared = materialize(shared_seeds(all_seeds), "shared-seeds")
    direct_passages = _build_passages_from_anchors(
        find_anchors(shared, rules), texts, rules
    )
    _free_finished_shuffles(documents.sparkSession)

    with materialized(
        find_documents_with_unresolved_seeds(shared, direct_passages, rules), "holders"
    ) as document_seeds:
        extensions = materialize(
            extended_seeds(
                document_seeds, _get_packed_words(texts, document_seeds), rules
            ),
            "extended-seeds",
        )
    if extensions.isEmpty():
        return _drop_nested_passages(direct_passages)
    # Chaining merges seed extensions into longer passages. If the alignment misses a seed, keep its original extension.
    merged_passages = _build_passages_from_anchors(
        _extract_anchors(extensions, rules), texts, rules
    )
    uncovered_extensions = find_uncovered_seeds(
        extensions, merged_passages, rules
    ).select(*_PASSAGE_SCHEMA.names)
    return _drop_nested_passages(
        direct_passages.union(merged_passages).union(uncovered_extensions)
    )


def _free_finished_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, since Spark only deletes unused shuffle files after one."""
    spark._jvm.System.gc()


def _extract_anchors(extensions: DataFrame, rules: PassageRules) -> DataFrame:
    matches = extensions.select("doc_id", "source_doc_id", inline("matches")).where(
        col("length") >= rules.seed_words
    )
    return matches.withColumnsRenamed(
        {"start": "position", "source_start": "source_position"}
    )


def _build_passages_from_anchors(
    anchors: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Chain the anchors, align the chains and materialize the resulting passages."""
    chain_rows = materialize(chains(anchors, rules), "chains")
    _free_finished_shuffles(texts.sparkSession)
    doc_ids = chain_rows.select(
        explode(array("doc_id", "source_doc_id")).alias("doc_id")
    )
    with materialized(_get_packed_words(texts, doc_ids), "words") as words:
        excerpts = chain_rows
        for prefix in ("source_", ""):
            side_words = filter_by_ids(
                words, chain_rows.select(col(f"{prefix}doc_id").alias("doc_id"))
            )
            excerpts = _with_excerpt(
                excerpts, side_words, prefix, rules.margin, like=chain_rows
            )
        return materialize(
            excerpts.mapInArrow(
                partial(_align_batches, rules=rules), from_arrow_schema(_PASSAGE_SCHEMA)
            ),
            "passages",
        )


def _get_packed_words(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return filter_by_ids(texts, ids).select(
        "doc_id", packed_words(col("text")).alias("words")
    )


def _with_excerpt(
    chain_rows: DataFrame, words: DataFrame, prefix: str, margin: int, like: DataFrame
) -> DataFrame:
    """Add the words each chain spans in one of its documents, plus the margin, along with their ``offset``."""
    first = element_at("matches", 1)
    last = element_at("matches", -1)
    offset = greatest(first[f"{prefix}start"] - margin, lit(0))
    length = last[f"{prefix}start"] + last["length"] + margin - offset
    excerpt = packed_slice(col("all_words"), offset, length)
    joined = salted_lookup_join(
        chain_rows,
        words.toDF(f"{prefix}doc_id", "all_words"),
        [f"{prefix}doc_id"],
        "inner",
        like=like,
    )
    return joined.select(
        *chain_rows.columns,
        offset.alias(f"{prefix}offset"),
        excerpt.alias(f"{prefix}words"),
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        locations = batch.select(
            ["doc_id", "offset", "source_doc_id", "source_offset"]
        ).columns
        locations = np.column_stack([column.to_numpy() for column in locations])
        records = [
            _passage(matches, *locations[row].tolist())
            for row, words, source, chain in find_candidate_chains(
                unpack_columns(batch, "words", "source_words"), rules
            )
            for matches in split_into_passages(align_chain(words, source, chain), rules)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_PASSAGE_SCHEMA))
        )


def _passage(
    matches: list[Match],
    doc_id: int,
    offset: int,
    source_doc_id: int,
    source_offset: int,
) -> tuple:
    first, last = matches[0], matches[-1]
    target_fields = doc_id, offset + first.start, offset + last.end
    source_fields = (
        source_doc_id,
        source_offset + first.source_start,
        source_offset + last.source_end,
    )
    return (
        *target_fields,
        *source_fields,
        sum(match.length for match in matches),
        similarity(matches),
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    sort_keys = ["start", desc("end"), desc("similarity"), *_SPAN_COLUMNS[3:]]
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = coalesce(F.max("end").over(preceding_window), lit(0))
    return (
        passages.withColumn("reached", max_previous_end)
        .where(col("end") > col("reached"))
        .drop("reached")
    )


def remove_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove repeated passages from each document's ``text``, including the whitespace before each removed word."""
    documents = deduplicate_by_id(documents)
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_by_document = materialize(
        find_repeated_passages(documents, rules).groupBy("doc_id").agg(spans), "cuts"
    )

    def remove_passages(df: DataFrame) -> DataFrame:
        text = when(isnull("spans"), col("text")).otherwise(
            _remove_spans(col("text"), col("spans"))
        )
        return df.join(spans_by_document, "doc_id", "left").withColumn("text", text)

    return with_derived_columns(
        documents, ["doc_id", "text"], remove_passages, ["text"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    keep_starts = array_prepend(spans["end"], 0)
    keep_ends = array_append(spans["start"], F.length(text).cast("long"))

    def slice_retained_words(words: Column) -> Column:
        return zip_with(
            keep_starts,
            keep_ends,
            lambda start, end: F.slice(words, start + 1, greatest(start, end) - start),
        )

    # Wrap the words in a single-element array so that they are extracted once rather than once per span.
    words = array(
        regexp_extract_all(
            text, lit(f"[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]*"), 0
        )
    )
    return array_join(flatten(transform(words, slice_retained_words)[0]), "")
