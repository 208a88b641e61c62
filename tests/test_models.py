"""Test model accuracy on held-out members and on deliveries with injected anomalies."""

from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, lit, right, when

from rollkeeper.dataset import Dataset
from rollkeeper.models.anomalies import detect_delivery_anomalies
from rollkeeper.models.propensity import (
    TEST_ID_ENDINGS,
    TOLERANCE,
    claim_propensity,
    termination_risk,
)
from rollkeeper.schemas import BACKLOG_SCHEMA
from tests.support import make_df, feed_record, status_row, make_status_df

WEEKS = [date(2024, 1, 8) + timedelta(weeks=week) for week in range(6)]


def area_under_roc(scores_pdf):
    ranks = scores_pdf.score.rank()
    is_positive = scores_pdf.label == 1
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def scores_by_key(result):
    return {
        (row.platform_id, row.sponsor_id): row.score for row in result.scores.collect()
    }


@pytest.mark.parametrize(
    ("model", "least_area"), [(termination_risk, 0.7), (claim_propensity, 0.67)]
)
def test_accuracy_on_held_out_members(spark, data_root, model, least_area):
    data = Dataset(spark, f"{data_root}/sf0.1")
    result = model(data.feed, data.current)
    scores_pdf = pd.DataFrame(result.scores.collect(), columns=result.scores.columns)
    holdout_pdf = scores_pdf[scores_pdf.is_test]

    assert (
        not scores_pdf.duplicated(["platform_id", "sponsor_id"]).any()
        and scores_pdf.score.between(0, 1).all()
    )
    assert result.test_rows == len(holdout_pdf) >= 5000
    assert area_under_roc(holdout_pdf) >= least_area
    assert result.area_under_roc == pytest.approx(area_under_roc(holdout_pdf), abs=1e-3)
    assert holdout_pdf.score.mean() == pytest.approx(holdout_pdf.label.mean(), abs=0.03)


@pytest.mark.parametrize("model", [termination_risk, claim_propensity])
def test_training_converges(spark, data_root, monkeypatch, model):
    fitted_models = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    data = Dataset(spark, f"{data_root}/sf0.01")
    model(data.feed, data.current)
    *_, previous_loss, final_loss = fitted_models[0].summary.objectiveHistory
    assert 0 <= previous_loss - final_loss <= TOLERANCE * final_loss


def test_held_out_labels_do_not_leak_into_scores(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    is_test = right("platform_id", lit(1)).isin(*TEST_ID_ENDINGS)
    relabeled_feed_df = data.feed.withColumn(
        "is_terminated", when(is_test, "false").otherwise(col("is_terminated"))
    )
    is_test_claim = is_test & (col("status") == "claimed")
    relabeled_current_df = data.current.withColumn(
        "status", when(is_test_claim, "unclaimed").otherwise(col("status"))
    )

    risks = scores_by_key(termination_risk(data.feed, data.current))
    assert risks == scores_by_key(termination_risk(relabeled_feed_df, data.current))
    propensities = scores_by_key(claim_propensity(data.feed, data.current))
    assert propensities == scores_by_key(
        claim_propensity(data.feed, relabeled_current_df)
    )
    assert all(0 <= score <= 1 for score in [*risks.values(), *propensities.values()])


def test_detects_injected_anomalies_without_false_positives(spark):
    # All members and deliveries are synthetic, with deliberately injected anomalies.
    sizes = {"small": 60, "large": 400, "steady": 150}
    num_terminated = 20
    anomalies = {
        ("small", WEEKS[1]): "inverted_flags",
        ("small", WEEKS[4]): "cut_short",
        ("large", WEEKS[0]): "missing_flags",
        ("large", WEEKS[3]): "cut_short",
        ("large", WEEKS[5]): "inverted_flags",
    }

    def generate_delivery(sponsor, week):
        anomaly = anomalies.get((sponsor, week))
        for i in range(
            sizes[sponsor] // 3
            if anomaly == "cut_short"
            else sizes[sponsor] - week.day % 3
        ):
            is_terminated = (i < num_terminated or i % 25 == week.day % 25) != (
                anomaly == "inverted_flags"
            )
            flag = (
                None
                if anomaly == "missing_flags" or i % 50 == 49
                else str(is_terminated).lower()
            )
            yield feed_record(f"p{i}", flag, sponsor, batch_date=week)

    records = [
        row
        for sponsor in sizes
        for week in WEEKS
        for row in generate_delivery(sponsor, week)
    ]
    records += [feed_record("000000", "false", "steady", batch_date=WEEKS[2])] * 2000
    records += [
        feed_record(None, None, None, delivered_by="only once", batch_date=WEEKS[0])
    ]
    current_rows = [
        status_row(
            f"p{i}",
            "terminated" if i < num_terminated else "claimed",
            sponsor_id=sponsor,
        )
        for sponsor, size in sizes.items()
        for i in range(size)
    ]
    verdicts = detect_delivery_anomalies(
        make_df(spark, BACKLOG_SCHEMA, records), make_status_df(spark, *current_rows)
    ).collect()
    assert len(verdicts) == len(sizes) * len(WEEKS) + 1
    assert {
        (row.delivered_by, row.batch_date): row.verdict
        for row in verdicts
        if row.is_anomalous
    } == anomalies


def get_delivery_verdicts(spark, records):
    anomalies_df = detect_delivery_anomalies(
        make_df(spark, BACKLOG_SCHEMA, records), make_status_df(spark)
    ).where("is_anomalous")
    return {
        (row.delivered_by, row.batch_date): row.verdict
        for row in anomalies_df.collect()
    }


def test_small_delivery_is_anomalous_only_for_sponsor_with_stable_volume(spark):
    sizes = {
        "steady": [1000, 1010, 500, 990, 1000, 1020],
        "uneven": [1000, 1500, 500, 700, 1300, 800],
    }
    records = [
        feed_record(f"p{i}", "false", sponsor, batch_date=week)
        for sponsor in sizes
        for week, size in zip(WEEKS, sizes[sponsor])
        for i in range(size)
    ]
    assert get_delivery_verdicts(spark, records) == {("steady", WEEKS[2]): "cut_short"}


def test_detects_inverted_flags_without_stored_members(spark):
    records = [
        feed_record(
            f"p{i}", str((i % 8 == 0) != (week == WEEKS[3])).lower(), batch_date=week
        )
        for week in WEEKS
        for i in range(80)
    ]
    assert get_delivery_verdicts(spark, records) == {("s1", WEEKS[3]): "inverted_flags"}
