"""Entry points that run the analytics queries on a data directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rollkeeper.analytics import (
    billing,
    census,
    coverage,
    lifecycle,
    persons,
    sketches,
    sponsors,
    timeline,
)
from rollkeeper.dataset import Dataset
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import KEY_COLUMNS, STATUS_COLUMNS

FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2023, 12, 31)
HORIZON = datetime(2024, 1, 1)


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the history to validity intervals, one per consecutive run of the same status."""
    return timeline.status_periods(Dataset(spark, data_dir).history)


def monthly_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per sponsor and month, with the mean time spent in the previous status."""
    return timeline.monthly_transitions(Dataset(spark, data_dir).history)


def status_flapping(
    spark: SparkSession, data_dir: str, flips: int = 4, days: int = 60
) -> DataFrame:
    """Find members whose status changes repeatedly, a sign of conflicting records or a shared placeholder id."""
    return timeline.find_flapping_members(
        Dataset(spark, data_dir).history, flips, timedelta(days)
    )


def feed_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status as of each backlog record's transaction date, and whether a newer one superseded it."""
    data = Dataset(spark, data_dir)
    return timeline.status_as_of(
        data.backlog, data.history.union(data.writes.select(*STATUS_COLUMNS))
    )


def month_end_census(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count members per sponsor and status at the end of each month."""
    return census.count_members_at_month_end(
        Dataset(spark, data_dir).history, first, last
    )


def eligible_member_days(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Compute eligible member-days and member-months per sponsor and month, the basis for billing."""
    return census.eligible_member_days(Dataset(spark, data_dir).history, first, last)


def continuous_enrollment(
    spark: SparkSession, data_dir: str, year: int = 2023, allowed_gap_days: int = 45
) -> DataFrame:
    """Return each member's eligible days, coverage gaps and continuous enrollment flag for a year."""
    history = Dataset(spark, data_dir).history
    return coverage.continuous_enrollment(
        history, date(year, 1, 1), date(year, 12, 31), allowed_gap_days
    )


def payer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer order for people who are eligible under multiple sponsors."""
    data = Dataset(spark, data_dir)
    return coverage.payer_order(data.feed, data.current, data.history)


def late_terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days members stayed eligible after their leave date, per sponsor and backlog batch."""
    data = Dataset(spark, data_dir)
    return billing.late_terminations(data.backlog, data.current)


def duplicate_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live memberships with a duplicate sponsor and member id, each with the platform id to keep."""
    return billing.duplicate_memberships(Dataset(spark, data_dir).current)


def claim_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each monthly cohort who claimed within 7, 30 and 90 days, or ever."""
    return lifecycle.claim_cohorts(Dataset(spark, data_dir).history)


def approx_claim_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of time from enrollment to claim, per sponsor and overall."""
    return lifecycle.claim_delay_quantiles(Dataset(spark, data_dir).history)


def coverage_survival(
    spark: SparkSession, data_dir: str, horizon: datetime = HORIZON
) -> DataFrame:
    """Compute each sponsor's retention curve by days since its members became eligible."""
    return lifecycle.coverage_survival(Dataset(spark, data_dir).history, horizon)


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member counts by status and the claim rate per group, per sponsor and overall."""
    return sponsors.status_rollup(Dataset(spark, data_dir).current)


def sponsor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people with dual coverage for each pair of sponsors."""
    return sponsors.sponsor_overlap(Dataset(spark, data_dir).current)


def sponsor_moves(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Find people who were terminated by one sponsor and became eligible under another within ``days``."""
    return sponsors.sponsor_moves(Dataset(spark, data_dir).history, timedelta(days))


def approx_changed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people with history rows at four grains, using materialized monthly sketches."""
    monthly_sketches = materialize(
        sketches.people_sketches(Dataset(spark, data_dir).history), "people-sketches"
    )
    return sketches.estimate_people(monthly_sketches)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.0005
) -> DataFrame:
    """Find heavy-hitter keys, usually placeholder ids, across the feed and the backlog."""
    data = Dataset(spark, data_dir)
    return sketches.find_heavy_keys(
        data.feed.select(*KEY_COLUMNS).union(data.backlog.select(*KEY_COLUMNS)), share
    )


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster memberships by person using shared platform ids, member ids and accounts."""
    data = Dataset(spark, data_dir)
    return persons.person_clusters(data.current.union(data.history))
