"""Correction queries that run against working copies of a data folder's tables and return the changed rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollkeeper.corrections import feed, job
from rollkeeper.corrections.members import OMISSION_LIMIT
from rollkeeper.dataset import Dataset
from rollkeeper.sources.status_tables import CURRENT, create_working_copy

EVENT_ID = "correction-1"
RUN_TIME = datetime(2024, 1, 1)


def mended_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose mistyped key or misspelled termination flag can be corrected before the job runs."""
    dataset = Dataset(spark, data_dir)
    return feed.mended_records(feed.correct_feed(dataset.feed, dataset.current))


def reinstate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that reinstate returning members and restore any previously claimed account."""
    dataset = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=dataset.current, history=dataset.history)
    return job.reinstate(store, dataset.feed, EVENT_ID, RUN_TIME).written_rows(CURRENT)


def terminate_omitted_members(
    spark: SparkSession, data_dir: str, limit: float = OMISSION_LIMIT
) -> DataFrame:
    """Return the rows that terminate live members missing from their sponsor's full snapshot."""
    dataset = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=dataset.current)
    return job.terminate_omitted(
        store, dataset.feed, EVENT_ID, RUN_TIME, limit
    ).written_rows(CURRENT)


def refresh_member_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that update stale member ids and groups, preserving status and account."""
    dataset = Dataset(spark, data_dir)
    store = create_working_copy(spark, current=dataset.current)
    return job.refresh_attributes(store, dataset.feed, EVENT_ID, RUN_TIME).written_rows(
        CURRENT
    )
