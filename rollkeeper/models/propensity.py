"""Termination risk and claim propensity models for active members.

Both models are L2-regularized logistic regressions on hashed categorical features. Feature hashing needs
no vocabulary and handles null and unseen values; regularization shrinks small sponsors and groups towards
the mean. Members with identical features and labels are aggregated into one weighted example, so the cost
of an iteration depends on the number of distinct examples rather than the number of members.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    right,
    when,
    xxhash64,
    year,
)

from rollkeeper.functions.literals import number_array
from rollkeeper.functions.status import CLAIMED, is_live, terminates
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import KEY_COLUMNS

log = logging.getLogger(__name__)

# Platform ids with these suffixes go to the test set, along with all of their memberships.
TEST_ID_ENDINGS = ("0", "1", "2")

# Sentinel value that the loader uses for a missing birth date.
UNKNOWN_BIRTH_DATE = "1900-01-01"

TEXT_INPUTS = ("sub_client", "relationship", "plan_code")
HASHED_FEATURES = 1 << 14
MEMBERS_PER_TASK = 100_000
YEARS_PER_AGE_BAND = 5

# Prior variance of each category's coefficient, on the log-odds scale.
PRIOR_VARIANCE = 0.15

# Training stops when the relative loss improvement falls below this. Spark also requires maxIter, so it is effectively unlimited.
TOLERANCE = 1e-6
UNLIMITED_ITERATIONS = 2**31 - 1

# Scores that are equal when rounded to this many decimals count as ties in the ROC AUC.
ROC_DECIMALS = 4


@dataclass(frozen=True)
class PropensityResult:
    """Per-member ``is_test``, ``label`` and ``score``, with evaluation metrics for the test set.

    ``area_under_roc`` is None unless the test set contains both classes.
    """

    scores: DataFrame
    test_rows: int
    area_under_roc: float | None


def termination_risk(feed: DataFrame, current: DataFrame) -> PropensityResult:
    """Estimate the termination probability of each active member in the feed.

    A low score for a member whom the feed does terminate indicates an anomaly.
    """
    stored_features = {
        "status": col("status"),
        "stored_year": year(col("transaction_date").cast("date")),
    }
    return _train_and_score(
        _get_active_feed_members(feed, current),
        col("is_leaving"),
        _feed_features() | stored_features,
    )


def claim_propensity(feed: DataFrame, current: DataFrame) -> PropensityResult:
    """Estimate the probability that each active member in the feed has claimed, using sponsor-provided features."""
    return _train_and_score(
        _get_active_feed_members(feed, current),
        col("status") == CLAIMED,
        _feed_features(),
    )


def _get_active_feed_members(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per active member in the feed, with string features hashed.

    Conflicting records resolve to the minimum hash, regardless of their flags. Unlike ``min`` over
    strings, this avoids a sort-based aggregation.
    """
    birth_date = when(col("birth_date") != UNKNOWN_BIRTH_DATE, col("birth_date"))
    feed_members = feed.groupBy(*KEY_COLUMNS).agg(
        bool_or(terminates()).alias("is_leaving"),
        F.min(birth_date).alias("birth_date"),
        *(
            F.min(when(isnotnull(name), xxhash64(name))).alias(name)
            for name in TEXT_INPUTS
        ),
    )
    return feed_members.join(
        current.filter(is_live()).select(*KEY_COLUMNS, "status", "transaction_date"),
        list(KEY_COLUMNS),
    )


def _feed_features() -> dict[str, Column]:
    return {
        "sponsor": col("sponsor_id"),
        "group": xxhash64("sponsor_id", "sub_client"),
        "relationship": col("relationship"),
        "plan": col("plan_code"),
        "age_band": floor(year("birth_date") / YEARS_PER_AGE_BAND),
    }


def _train_and_score(
    members: DataFrame, label: Column, features: Mapping[str, Column]
) -> PropensityResult:
    is_test = right("platform_id", lit(1)).isin(*TEST_ID_ENDINGS)
    feature_hashes = (
        xxhash64(lit(name), value).alias(name) for name, value in features.items()
    )
    examples = members.select(
        *KEY_COLUMNS,
        is_test.alias("is_test"),
        label.cast("int").alias("label"),
        *feature_hashes,
    )
    examples = materialize(examples, "examples")
    score = _fit(examples.filter(~col("is_test")), list(features))
    scores = examples.select(*KEY_COLUMNS, "is_test", "label", score.alias("score"))

    result = PropensityResult(scores, *compute_holdout_auc(scores.filter("is_test")))
    log.info(
        "Model tested on %d members: area under the ROC curve %s",
        result.test_rows,
        result.area_under_roc,
    )
    return result


def _fit(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its probability as a column expression, so scoring needs no vectors and stays in codegen."""
    row_count = train_df.count()
    if row_count == 0:
        return lit(0.5)
    weighted_examples = (
        train_df.groupBy(*feature_cols, "label")
        .count()
        .withColumn("terms", array(*feature_cols))
    )
    # Partition and sort based only on the training rows, so test rows cannot affect even floating-point rounding.
    num_partitions = min(
        math.ceil(row_count / MEMBERS_PER_TASK),
        train_df.sparkSession.sparkContext.defaultParallelism,
    )
    weighted_examples = (
        weighted_examples.repartition(num_partitions, *feature_cols)
        .sortWithinPartitions(*feature_cols, "label")
        .cache()
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        standardization=False,
        regParam=1 / (PRIOR_VARIANCE * row_count),
        tol=TOLERANCE,
        maxIter=UNLIMITED_ITERATIONS,
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES
    )
    try:
        model = regression.fit(hashing_tf.transform(weighted_examples))
    finally:
        weighted_examples.unpersist()

    # HashingTF indexes terms with the same Murmur3 hash as ``F.hash``.
    weights = number_array(model.coefficients.toArray().tolist(), "double")
    log_odds = model.intercept + sum(
        get(weights, pmod(F.hash(name), HASHED_FEATURES)) for name in feature_cols
    )
    return 1 / (1 + exp(-log_odds))


def compute_holdout_auc(scores: DataFrame) -> tuple[int, float | None]:
    """Return the row count and ROC AUC, computed from a fixed-size histogram of scores."""
    bins = scores.groupBy(F.round("score", ROC_DECIMALS)).agg(
        count_if(col("label") == 1), count("*")
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_size in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + (bin_size - bin_positives) / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_size - bin_positives
    return positives + negatives, (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
