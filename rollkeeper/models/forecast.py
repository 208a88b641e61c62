"""Forecast each sponsor's member counts by status using a Markov chain of monthly transitions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from rollkeeper.analytics.census import member_period_window, month_end_spans
from rollkeeper.functions.status import CLAIMED, KNOWN_STATUSES, TERMINATED, UNCLAIMED

OTHER = "other"
STATES = (CLAIMED, UNCLAIMED, TERMINATED, OTHER)


def _state() -> Column:
    return when(col("status").isin(*KNOWN_STATUSES), col("status")).otherwise(OTHER)


def count_monthly_transitions(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count each sponsor's transitions (``moves``) from ``source`` to ``target`` between consecutive month ends.

    Self-transitions are included. The first transitions start at the end of ``first_month``.
    """
    spans = month_end_spans(history, first_month, last_month).withColumn(
        "source", _state()
    )
    spans = spans.withColumn("next_state", lead("source").over(member_period_window()))
    self_transitions = struct(
        col("source").alias("target"), (col("last") - col("first")).alias("moves")
    )
    exit_transition = struct(col("next_state").alias("target"), lit(1).alias("moves"))
    transitions = spans.select(
        "sponsor_id", "source", inline(array(self_transitions, exit_transition))
    )
    observed = transitions.filter(isnotnull("target") & (col("moves") > 0))
    return observed.groupBy("sponsor_id", "source", "target").agg(
        F.sum("moves").alias("moves")
    )


def forecast_members(
    current: DataFrame, transitions: DataFrame, months: int
) -> DataFrame:
    """Forecast each sponsor's ``expected_members`` per state for the next ``months`` months.

    ``transitions`` is the output of ``count_monthly_transitions``. A state with no observed transitions
    is treated as absorbing.
    """
    transition_probs = transitions.groupBy("sponsor_id", "source").agg(
        array(
            *(
                F.sum(_amount_if_state("target", state, col("moves"))) / F.sum("moves")
                for state in STATES
            )
        ).alias("shares")
    )
    transition_matrices = transition_probs.groupBy("sponsor_id").agg(
        map_from_entries(collect_list(struct("source", "shares"))).alias("rates")
    )
    initial_counts = (
        current.withColumn("state", _state())
        .groupBy("sponsor_id")
        .agg(
            array(
                *(F.sum(_amount_if_state("state", state, lit(1.0))) for state in STATES)
            ).alias("members")
        )
    )

    def advance_one_month(state_counts: Column, _: Column) -> Column:
        flows = [
            (
                state_counts[index],
                coalesce(
                    col("rates")[source],
                    lit([float(state == source) for state in STATES]),
                ),
            )
            for index, source in enumerate(STATES)
        ]
        target_indices = sequence(lit(0), lit(len(STATES) - 1))
        return transform(
            target_indices,
            lambda target: sum(count * probs[target] for count, probs in flows),
        )

    horizons = initial_counts.join(
        transition_matrices, "sponsor_id", "left"
    ).withColumn("months_ahead", explode(_sequence_from_one(lit(months))))
    expected_counts = aggregate(
        _sequence_from_one(col("months_ahead")), col("members"), advance_one_month
    )
    by_state = explode(map_from_arrays(lit(list(STATES)), expected_counts)).alias(
        "state", "expected_members"
    )
    return horizons.select("sponsor_id", "months_ahead", by_state)


def _amount_if_state(col_name: str, state: str, amount: Column) -> Column:
    return when(col(col_name) == state, amount).otherwise(0)


def _sequence_from_one(stop: Column) -> Column:
    return sequence(lit(1), stop)
