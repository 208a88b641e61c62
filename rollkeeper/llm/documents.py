"""Filter and deduplicate documents by id, avoiding a shuffle of their text where possible."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    shiftright,
    struct,
    to_json,
)

from rollkeeper.plans.groups import first_per_key
from rollkeeper.plans.scratch import materialize, observe_metrics

# Each block is a bitmap of 64 consecutive ids. A hash table of this many blocks takes about 130 MB.
MAX_BROADCAST_BLOCKS = 2_000_000


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return _join_ids(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return _join_ids(documents, ids, "left_anti")


def _join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join against ids packed into bitmap blocks. Broadcast the blocks if few enough; otherwise shuffle both sides."""
    block, bit = _block_and_bit(col("doc_id"))
    bitmap = bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("bits")
    blocks, metrics = observe_metrics(
        ids.groupBy(block.alias("block")).agg(bitmap), blocks=count("*")
    )
    blocks = materialize(blocks, "id-blocks")
    if metrics.get["blocks"] <= MAX_BROADCAST_BLOCKS:
        blocks = broadcast(blocks)
    block, bit = _block_and_bit(documents["doc_id"])
    return documents.join(
        blocks, (block == blocks["block"]) & (bit_get(blocks["bits"], bit) == 1), how
    )


def _block_and_bit(doc_id: Column) -> tuple[Column, Column]:
    long_id = doc_id.cast("long")
    return shiftright(long_id, 6), long_id.bitwiseAND(63).cast("int")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null ``doc_id`` are dropped. Among duplicates, the row whose text sorts first is kept, with
    the other columns as tie-breakers. If ids are already unique, this costs one scan of the id column.
    """
    valid_docs = documents.filter(isnotnull("doc_id"))
    duplicate_ids = materialize(
        valid_docs.groupBy("doc_id").count().filter(col("count") > 1), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicates = filter_by_ids(valid_docs, duplicate_ids).select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = first_per_key(
        duplicates, ["doc_id"], [asc_nulls_last("row.text"), to_json("row")]
    )
    return exclude_ids(valid_docs, duplicate_ids).union(deduplicated.select("row.*"))


def with_derived_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    transform: Callable[[DataFrame], DataFrame],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add or replace the ``output_cols`` of ``df``, computed by ``transform`` from ``input_cols``.

    The original columns are packed into a single ``row`` struct, so they cannot collide with intermediate
    columns created by ``transform``.
    """
    transformed = transform(df.select(*input_cols, struct("*").alias("row")))
    row = col("row")
    for name in output_cols:
        row = row.withField(name, col(name))
    return transformed.select(row.alias("row")).select("row.*")
