"""Detect deliveries that are truncated or have inverted or missing termination flags.

Each fault is scored by the log-likelihood ratio (LLR) of the delivery under that fault versus the sponsor's
baseline, so a small delivery must deviate further than a large one to be reported. Baseline flag rates are
estimated in two steps. First, rates pooled across all sponsors screen out clearly faulty deliveries. Then
each delivery is compared with its sponsor's other normal deliveries, with shrinkage towards the pooled rates
when data is sparse. Stored statuses determine which of two deliveries is the inverted one. The size score is
down-weighted for sponsors whose delivery sizes vary more.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    ln,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from rollkeeper.functions.spelling import means_terminated
from rollkeeper.functions.status import LIVE_STATUSES, TERMINATED
from rollkeeper.operators.status import get_stored_statuses
from rollkeeper.plans.joins import lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import KEY_COLUMNS

DELIVERY_KEY = ("delivered_by", "batch_date")
NORMAL = "normal"

# Report a fault if the delivery is at least 1000 times as likely under it as under the baseline.
LOG_LIKELIHOOD_RATIO_THRESHOLD = math.log(1000)

# Fault model assumptions: the fraction of members left after truncation, and the fraction of flags missing.
TRUNCATED_SIZE_RATIO = 0.4
MISSING_FLAGS_RATE = 0.9

# Prior weight, in members, for shrinking a sponsor's rates towards the pooled rates.
PRIOR_MEMBERS = 20

# Converts median absolute deviation (MAD) to standard deviation for normally distributed values.
MAD_SCALE_FACTOR = 1.4826

# Maps each flag rate to its (successes, trials) count columns.
RATES = {
    "unflagged_share": ("unflagged", "members"),
    "live_terminated_share": ("live_terminated", "live_listed"),
    "ended_terminated_share": ("ended_terminated", "ended_listed"),
    "new_terminated_share": ("new_terminated", "new_listed"),
}


def delivery_counts(backlog: DataFrame, current: DataFrame) -> DataFrame:
    """Count each delivery's members, missing flags, and termination flags for live, terminated and new members.

    Members are deduplicated within each delivery, so a heavily repeated placeholder id doesn't skew the rates.
    """
    any_terminated = bool_or(when(isnotnull("is_terminated"), means_terminated()))
    members = backlog.groupBy(*DELIVERY_KEY, *KEY_COLUMNS).agg(
        F.count("*").alias("records"), any_terminated.alias("flag")
    )
    flag = col("flag")
    status = col("stored.status")
    counts = [F.sum("records").alias("records"), F.count("*").alias("members")]
    counts.append(count_if(flag.isNull()).alias("unflagged"))
    groups = {
        "live": status.isin(*LIVE_STATUSES),
        "ended": status == TERMINATED,
        "new": isnull("stored"),
    }
    for name, is_in_group in groups.items():
        counts.append(count_if(is_in_group & flag.isNotNull()).alias(f"{name}_listed"))
        counts.append(count_if(is_in_group & flag).alias(f"{name}_terminated"))
    return (
        lookup_join(members, get_stored_statuses(current), KEY_COLUMNS)
        .groupBy(*DELIVERY_KEY)
        .agg(*counts)
    )


def detect_delivery_anomalies(backlog: DataFrame, current: DataFrame) -> DataFrame:
    """Return each delivery's observed and baseline size and flag rates, the LLR of each fault, and a ``verdict``."""
    deliveries = _with_baseline_size(
        _with_baseline_rates(
            materialize(delivery_counts(backlog, current), "delivery-counts")
        )
    )
    llr_by_fault = {
        "cut_short": _size_log_likelihood_ratio(),
        **_flag_log_likelihood_ratios({name: col(f"usual_{name}") for name in RATES}),
    }
    scored = deliveries.select(
        *DELIVERY_KEY,
        "records",
        *(column for name in ("members", *RATES) for column in (name, f"usual_{name}")),
        *(llr.alias(f"{fault}_evidence") for fault, llr in llr_by_fault.items()),
    )
    top_fault = greatest(
        *(
            struct(
                col(f"{fault}_evidence").alias("evidence"), lit(fault).alias("fault")
            )
            for fault in llr_by_fault
        )
    )
    is_anomalous = top_fault["evidence"] >= LOG_LIKELIHOOD_RATIO_THRESHOLD
    verdict = when(is_anomalous, top_fault["fault"]).otherwise(NORMAL)
    return scored.withColumns({"is_anomalous": is_anomalous, "verdict": verdict})


def _with_baseline_rates(deliveries: DataFrame) -> DataFrame:
    """Add each observed rate in ``RATES`` and its ``usual_`` baseline from the sponsor's other normal deliveries."""
    # Laplace smoothing keeps every rate strictly between 0 and 1.
    pooled_row = deliveries.agg(
        *(
            (F.sum(successes) + 1) / (F.sum(trials) + 2)
            for successes, trials in RATES.values()
        )
    ).first()
    pooled_rates = {
        name: lit(rate).cast("double") for name, rate in zip(RATES, pooled_row)
    }
    screened = deliveries.withColumn(
        "looks_sound",
        greatest(*_flag_log_likelihood_ratios(pooled_rates).values())
        < LOG_LIKELIHOOD_RATIO_THRESHOLD,
    )

    def sum_other_normal_deliveries(name: str) -> Column:
        count = when(col("looks_sound"), col(name)).otherwise(0)
        return F.sum(count).over(Window.partitionBy("delivered_by")) - count

    rates = {}
    for name, (successes, trials) in RATES.items():
        baseline_successes = (
            sum_other_normal_deliveries(successes) + PRIOR_MEMBERS * pooled_rates[name]
        )
        rates[name] = try_divide(successes, trials)
        rates[f"usual_{name}"] = baseline_successes / (
            sum_other_normal_deliveries(trials) + PRIOR_MEMBERS
        )
    return screened.withColumns(rates)


def _with_baseline_size(deliveries: DataFrame) -> DataFrame:
    """Add the sponsor's median size (``usual_members``) and MAD (``usual_deviation``), both robust to outliers."""

    def lower_median(value: Column) -> Column:
        return percentile_approx(value, 0.5).over(Window.partitionBy("delivered_by"))

    # Use the upper median as the baseline, since truncation can only reduce a delivery's size.
    with_median = deliveries.withColumn("usual_members", -lower_median(-col("members")))
    return with_median.withColumn(
        "usual_deviation", lower_median(F.abs(col("members") - col("usual_members")))
    )


def _size_log_likelihood_ratio() -> Column:
    """Return the Poisson LLR for truncation, divided by the overdispersion of the sponsor's delivery sizes."""
    baseline_size = col("usual_members")
    dispersion = greatest(
        (MAD_SCALE_FACTOR * col("usual_deviation")) ** 2 / baseline_size, lit(1.0)
    )
    return (
        col("members") * math.log(TRUNCATED_SIZE_RATIO)
        + (1 - TRUNCATED_SIZE_RATIO) * baseline_size
    ) / dispersion


def _flag_log_likelihood_ratios(rates: Mapping[str, Column]) -> dict[str, Column]:
    def binomial_llr(name: str, fault_rate: Column) -> Column:
        successes, trials = map(col, RATES[name])
        return successes * ln(fault_rate / rates[name]) + (trials - successes) * ln(
            (1 - fault_rate) / (1 - rates[name])
        )

    def inversion_llr(group: str) -> Column:
        return binomial_llr(
            f"{group}_terminated_share", 1 - rates[f"{group}_terminated_share"]
        )

    live_llr, ended_llr, new_llr = map(inversion_llr, ("live", "ended", "new"))
    return {
        # If already terminated members are still flagged, this is a real mass termination, not an inversion.
        "inverted_flags": when(
            ended_llr > -LOG_LIKELIHOOD_RATIO_THRESHOLD, live_llr + ended_llr + new_llr
        ).otherwise(ended_llr),
        "missing_flags": binomial_llr("unflagged_share", lit(MISSING_FLAGS_RATE)),
    }
