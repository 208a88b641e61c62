"""Ingest deliveries, routing valid rows to an accepted partition and invalid rows to a quarantine partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rollkeeper.operators.feed import conform_feed, rejection_reason
from rollkeeper.sources.feed_lines import LINE_PARSERS
from rollkeeper.sources.tables import write_partitioned

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def ingest_lines(lines: DataFrame, line_format: str, folder: str) -> DataFrame:
    """Parse 'csv' or 'json' lines, writing typed records to ``route=accepted`` and the rest to ``route=quarantine``.

    Returns both partitions, read back from storage. Quarantined lines keep their raw text.
    """
    return _write_by_validity(LINE_PARSERS[line_format](lines), col("is_valid"), folder)


def quarantine_invalid_records(feed: DataFrame, folder: str) -> DataFrame:
    """Partition a feed into ``route=accepted`` and ``route=quarantine``, and return both, read back from storage.

    Records are quarantined with a ``reason`` if a sponsor's run would silently drop them (an
    incomplete key) or misclassify them (another sponsor's member).
    """
    validated = conform_feed(feed, ["delivered_by"]).withColumn(
        "reason", rejection_reason()
    )
    return _write_by_validity(validated, col("reason").isNull(), folder)


def _write_by_validity(df: DataFrame, is_valid: Column, folder: str) -> DataFrame:
    return write_partitioned(
        df.withColumn("route", when(is_valid, ACCEPTED).otherwise(QUARANTINE)),
        "route",
        folder,
    )
