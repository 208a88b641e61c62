"""Audit queries that run against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from rollkeeper.audits import deliveries, impact, quality, queue
from rollkeeper.dataset import Dataset
from rollkeeper.plans.scratch import new_scratch_path


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery's required columns for nulls, blanks, padding, distinct values and length."""
    return quality.profile_columns(Dataset(spark, data_dir).feed)


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate member keys in the feed and count the rows the job would produce for each."""
    dataset = Dataset(spark, data_dir)
    return quality.find_key_conflicts(dataset.feed, dataset.current)


def flag_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each sponsor spells the termination flag and which spellings the job misses."""
    dataset = Dataset(spark, data_dir)
    return quality.audit_flag_spellings(dataset.feed, dataset.current)


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed keys that would create new members but match a stored key after normalization."""
    dataset = Dataset(spark, data_dir)
    return quality.find_near_miss_keys(dataset.feed, dataset.current)


def foreign_row_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored statuses that another sponsor's run would overwrite."""
    dataset = Dataset(spark, data_dir)
    return impact.find_cross_sponsor_overwrites(dataset.feed, dataset.current)


def members_missing_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live members who are missing from their sponsor's feed but silently remain eligible."""
    dataset = Dataset(spark, data_dir)
    return impact.find_missing_members(dataset.feed, dataset.current)


def blocked_reinstatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminated members who are listed as active again and need manual action."""
    dataset = Dataset(spark, data_dir)
    return impact.find_blocked_reinstatements(dataset.feed, dataset.current)


def destructive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who would lose their status or their account link in the next run."""
    dataset = Dataset(spark, data_dir)
    return impact.find_destructive_changes(dataset.feed, dataset.current)


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose member id or group has changed in the feed but not in the current table."""
    dataset = Dataset(spark, data_dir)
    return impact.find_attribute_drift(dataset.feed, dataset.current)


def change_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of the changes, stratified by sponsor and new status."""
    dataset = Dataset(spark, data_dir)
    return impact.sample_changes(dataset.feed, dataset.current, size, seed)


def mass_termination_guard(
    spark: SparkSession, data_dir: str, limit: float = deliveries.TERMINATION_LIMIT
) -> DataFrame:
    """Return a hold or release decision for each delivery, based on the fraction of live members it terminates."""
    dataset = Dataset(spark, data_dir)
    scratch_path = new_scratch_path(spark, "guarded-feed")
    return deliveries.guard_mass_termination(
        dataset.feed, dataset.current, limit, scratch_path
    ).verdicts


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each backlog delivery with the same sponsor's previous delivery."""
    return deliveries.compare_deliveries(Dataset(spark, data_dir).backlog)


def doubtful_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued writes that would create, reactivate or reassign a member, or overwrite a newer row."""
    dataset = Dataset(spark, data_dir)
    return queue.find_suspicious_writes(dataset.writes, dataset.current)
