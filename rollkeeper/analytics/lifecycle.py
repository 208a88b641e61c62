"""Time-to-claim and retention metrics for members."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    extract,
    get,
    isnotnull,
    lit,
    percentile_approx,
    product,
    when,
)

from rollkeeper.functions.status import CLAIMED, TERMINATED, UNCLAIMED, is_live
from rollkeeper.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    month_start,
    seconds_between,
)
from rollkeeper.plans.groups import aggregate_at_grains, with_key_aggregates
from rollkeeper.schemas import KEY_COLUMNS

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _first_start_and_end_times(
    history: DataFrame, is_start: Column, is_end: Column, *, strictly_later: bool
) -> DataFrame:
    """Return each member's earliest ``start`` and the earliest subsequent ``end``, or null if there is none."""
    time = col("transaction_date")
    start = col("start")
    dated = history.filter(time.isNotNull() & (is_start | is_end))
    events = dated.select(*KEY_COLUMNS, time, is_end.alias("is_end"))
    events = with_key_aggregates(
        events, KEY_COLUMNS, start=F.min(when(~col("is_end"), time))
    )
    is_in_order = time > start if strictly_later else time >= start
    members = events.filter(start.isNotNull()).groupBy(*KEY_COLUMNS, "start")
    return members.agg(F.min(when(col("is_end") & is_in_order, time)).alias("end"))


def claim_delays(history: DataFrame) -> DataFrame:
    """Return each member's first enrollment time and the ``seconds`` to the first claim at or after it, if any."""
    status = col("status")
    members = _first_start_and_end_times(
        history, status == UNCLAIMED, status == CLAIMED, strictly_later=False
    )
    seconds = seconds_between(col("start"), col("end"))
    return members.select(
        *KEY_COLUMNS, col("start").alias("enrolled_at"), seconds.alias("seconds")
    )


def claim_cohorts(
    history: DataFrame, within_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Count members who claimed within each ``within_days`` threshold, or ever, per sponsor and enrollment month."""
    cohorts = claim_delays(history).groupBy(
        "sponsor_id", month_start(col("enrolled_at")).alias("cohort_month")
    )
    return cohorts.agg(
        count("*").alias("members"),
        *(
            count_if(col("seconds") <= days * SECONDS_PER_DAY).alias(f"claimed_{days}d")
            for days in within_days
        ),
        count("seconds").alias("claimed_ever"),
    )


def claim_delay_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of time to claim in whole seconds, per sponsor and overall (null ``sponsor_id``).

    Quantile summaries have a bounded size and merge on the map side, so no group needs to be sorted.
    """
    delays = claim_delays(history).filter(isnotnull("seconds"))
    quantiles = percentile_approx(
        col("seconds").cast("long"), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    grains = {"sponsor": ["sponsor_id"], "total": []}
    groups = aggregate_at_grains(
        delays,
        grains,
        count("sponsor_id").alias("claims"),
        quantiles.alias("quantiles"),
    )
    columns = (
        get("quantiles", index).alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    )
    return groups.select("sponsor_id", "claims", *columns)


def coverage_survival(history: DataFrame, horizon: datetime) -> DataFrame:
    """Compute each sponsor's Kaplan-Meier survival curve over whole days from eligibility to termination.

    Members not terminated before ``horizon`` are right-censored at that time. The curve is computed from one
    row per sponsor and duration, so window partition size is bounded by the number of days.
    """
    observed = history.filter(col("transaction_date") < timestamp_literal(horizon))
    members = _first_start_and_end_times(
        observed, is_live(), col("status") == TERMINATED, strictly_later=True
    )
    duration = extract(
        lit("day"), coalesce("end", timestamp_literal(horizon)) - col("start")
    )
    durations = members.groupBy("sponsor_id", duration.alias("duration_days")).agg(
        count("*").alias("members"), count("end").alias("ended")
    )

    sponsor_window = Window.partitionBy("sponsor_id")
    at_risk = F.sum("members").over(sponsor_window.orderBy(desc("duration_days")))
    risk_table = durations.select(
        "sponsor_id", "duration_days", at_risk.alias("at_risk"), "ended"
    ).filter("ended > 0")
    survival = product(1 - col("ended") / col("at_risk")).over(
        sponsor_window.orderBy("duration_days")
    )
    return risk_table.withColumn("survival", survival)
