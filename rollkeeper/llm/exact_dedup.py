"""Exact deduplication against a persistent digest index. Uses only native DataFrame operations.

Texts are compared after collapsing each run of whitespace to one space; null is treated as empty. For each
text, the document kept is the one with the smallest ``doc_id`` in the first batch that contains that text.
Null and duplicate ids are handled as in ``deduplicate_by_id``, and other columns are ignored. Texts are
compared in full regardless of length. An empty batch returns no rows and leaves the index unchanged.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, sha2, unhex

from rollkeeper.llm.documents import deduplicate_by_id, exclude_ids
from rollkeeper.llm.words import WHITESPACE_CHARS
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.sources.folders import Folder


@dataclass(frozen=True)
class DigestIndex:
    """A table with one row (``digest``, ``keep_id``) per distinct text seen, bucketed and sorted by digest.

    Only the incoming batch's digests are shuffled, to match the index's buckets for a sort-merge join.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    table: str
    buckets: int

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows of ``digests`` (one per digest) that are not in the index."""
        return self._merged(digests, "left_anti")

    def admit(self, digests: DataFrame) -> None:
        """Append the ``unseen`` rows. Idempotent: a retry, even after a partial failure, adds only missing rows."""
        self.unseen(digests).select("digest", "keep_id").write.insertInto(self.table)

    def keepers(self, digests: DataFrame) -> DataFrame:
        """Return ``digests`` (one row per digest) with ``keep_id`` looked up from the index."""
        return self._merged(digests.drop("keep_id"), "inner")

    def _merged(self, digests: DataFrame, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


@contextmanager
def open_digest_index(
    spark: SparkSession, location: str, buckets: int | None = None
) -> Iterator[DigestIndex]:
    """Register the index at ``location`` in the catalog for the duration of the context. Its files persist on exit.

    A new index gets ``buckets`` buckets, by default one per shuffle partition. The count is fixed at creation.
    """
    requested_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = Folder(spark, location).claim_record(
        "_layout", {"buckets": requested_buckets}
    )["buckets"]
    table = f"digest_index_{uuid.uuid4().hex}"
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"
    )
    try:
        yield DigestIndex(spark, table, buckets)
    finally:
        spark.sql(f"DROP TABLE {table}")


def find_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and return ``doc_id``, ``digest``, ``keep_id`` and ``kept`` for each document.

    Texts are read once and never shuffled. Reprocessing the same documents returns the same rows.
    """
    return _flag_duplicates(deduplicate_by_id(documents), index)


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and return its deduplicated documents with all their columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents, _flag_duplicates(documents, index).filter(~col("kept"))
    )


def _flag_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    normalised = regexp_replace(
        coalesce("text", lit("")), f"[{WHITESPACE_CHARS}]+", " "
    )
    digests = materialize(
        documents.select("doc_id", unhex(sha2(normalised, 256)).alias("digest")),
        "digests",
    )
    unique_digests = materialize(
        digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id")), "texts"
    )
    index.admit(unique_digests)
    joined = salted_lookup_join(
        digests,
        materialize(index.keepers(unique_digests), "keepers"),
        ["digest"],
        "inner",
    )
    return joined.withColumn("kept", col("doc_id") == col("keep_id"))
