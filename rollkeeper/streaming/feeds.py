"""Streaming services that route, deduplicate and count incoming feed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from rollkeeper.functions.status import derived_status, is_change, terminates
from rollkeeper.functions.text import fingerprint
from rollkeeper.operators.feed import conform_feed, rejection_reason
from rollkeeper.operators.status import with_stored_status
from rollkeeper.plans.groups import first_per_key
from rollkeeper.plans.joins import prefilter_by_keys
from rollkeeper.schemas import BACKLOG_SCHEMA, DATE, LONG, STRING, layout
from rollkeeper.sources.store import Run, Store
from rollkeeper.sources.tables import PartitionSpec, Table, by_week
from rollkeeper.streaming.sinks import start_idempotent_runs, start_update_runs

ROUTED = "records"
FIRST_RECORDS = "first_records"
DAILY_COUNTS = "daily_counts"

# The columns that ``start_daily_counts`` reads.
COUNTED_COLUMNS = ("delivered_by", "batch_date", "transaction_date", "is_terminated")

DAILY_COUNTS_SCHEMA = layout(
    delivered_by=STRING,
    record_day=DATE,
    records=LONG,
    terminations=LONG,
    null_flags=LONG,
    late_records=LONG,
)


def route_records(records: DataFrame, current: DataFrame) -> DataFrame:
    """Add each record's ``status`` and ``route`` (null_key, other_sponsor, new, changed or unchanged)."""
    stored_status = col("stored")
    status = col("status")
    enriched_df = with_stored_status(conform_feed(records, ["delivered_by"]), current)
    change_type = (
        when(stored_status.isNull(), "new")
        .when(is_change(status, stored_status), "changed")
        .otherwise("unchanged")
    )
    route = coalesce(rejection_reason(), change_type)
    return (
        enriched_df.withColumn("status", derived_status(stored_status))
        .withColumn("route", route)
        .drop("stored")
    )


def start_routing(
    records: DataFrame, current: DataFrame, folder: str, **trigger: object
) -> StreamingQuery:
    """Classify records against a static ``current`` table and write them to ``<folder>/records/route=<route>``.

    Each micro-batch is sampled separately for hot keys, and small batches avoid shuffling the table.
    """
    store = _routed_store(
        current.sparkSession, folder, conform_feed(records, ["delivered_by"]).schema
    )

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        run.add(ROUTED, route_records(batch_df, current))

    return start_idempotent_runs(records, store, "routing", process_batch, trigger)


def read_routed_records(
    spark: SparkSession, folder: str, schema: StructType = BACKLOG_SCHEMA
) -> DataFrame:
    """Read all records written by ``start_routing``."""
    return _routed_store(spark, folder, schema).read(ROUTED)


def _routed_store(spark: SparkSession, folder: str, schema: StructType) -> Store:
    output_schema = layout(schema, status=STRING, route=STRING)
    table = Table(
        f"{folder}/{ROUTED}",
        schema=output_schema,
        division=PartitionSpec("route", "route"),
    )
    return Store(spark, f"{folder}/journal", {ROUTED: table})


def first_records_store(
    spark: SparkSession, folder: str, schema: StructType = BACKLOG_SCHEMA
) -> Store:
    """Return the store for deduplicated ``first_records`` with their ``fingerprint``, partitioned by event week."""
    output_schema = layout(schema, fingerprint=BinaryType())
    table = Table(
        f"{folder}/{FIRST_RECORDS}",
        schema=output_schema,
        division=by_week("transaction_date"),
    )
    return Store(spark, f"{folder}/journal", {FIRST_RECORDS: table})


def start_deduplication(
    records: DataFrame, store: Store, **trigger: object
) -> StreamingQuery:
    """Append each distinct record once to a ``first_records_store``, with its earliest ``batch_date``.

    Duplicates can arrive arbitrarily late, so the output's fingerprint column serves as the deduplication state.
    They share a ``transaction_date``, so a batch reads only the weekly partitions of its own records. A streaming
    ``dropDuplicates`` would shuffle all copies of a record to one task and keep an arbitrary ``batch_date``.
    """
    content_hash = fingerprint(name for name in records.columns if name != "batch_date")

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        deduplicated_df = first_per_key(batch_df, ["fingerprint"], [asc("batch_date")])
        existing_fingerprints = prefilter_by_keys(
            run.read_near(FIRST_RECORDS, batch_df).select("fingerprint"),
            batch_df,
            ["fingerprint"],
        )
        run.add(
            FIRST_RECORDS,
            deduplicated_df.join(existing_fingerprints, "fingerprint", "left_anti"),
        )

    return start_idempotent_runs(
        records.withColumn("fingerprint", content_hash),
        store,
        "deduplication",
        process_batch,
        trigger,
    )


def daily_counts_store(spark: SparkSession, folder: str) -> Store:
    """Return the store for ``daily_counts``, keyed by delivering sponsor and day."""
    table = Table(
        f"{folder}/{DAILY_COUNTS}",
        schema=DAILY_COUNTS_SCHEMA,
        key=("delivered_by", "record_day"),
    )
    return Store(spark, f"{folder}/journal", {DAILY_COUNTS: table})


def start_daily_counts(
    records: DataFrame, store: Store, late_after_days: int = 7, **trigger: object
) -> StreamingQuery:
    """Upsert counts by event date into a ``daily_counts_store``. Late-arriving records update earlier counts."""
    dated_df = records.filter(isnotnull("transaction_date"))
    dated_df = dated_df.withColumn("record_day", col("transaction_date").cast("date"))
    counts = dated_df.groupBy("delivered_by", "record_day").agg(
        count("*").alias("records"),
        count_if(terminates()).alias("terminations"),
        count_if(isnull("is_terminated")).alias("null_flags"),
        count_if(datediff("batch_date", "record_day") > late_after_days).alias(
            "late_records"
        ),
    )
    return start_update_runs(
        counts,
        store,
        "daily-counts",
        lambda run, batch_df: run.add(DAILY_COUNTS, batch_df),
        trigger,
    )
