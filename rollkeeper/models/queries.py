"""Entry points that train and apply the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollkeeper.dataset import Dataset
from rollkeeper.models import anomalies, forecast, propensity


def termination_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the termination probability of each active member in the feed."""
    data = Dataset(spark, data_dir)
    return propensity.termination_risk(data.feed, data.current).scores


def claim_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the claim probability of each active member in the feed, for outreach targeting."""
    data = Dataset(spark, data_dir)
    return propensity.claim_propensity(data.feed, data.current).scores


def status_mix_forecast(
    spark: SparkSession, data_dir: str, year: int = 2023, months: int = 12
) -> DataFrame:
    """Forecast each sponsor's member counts by status for ``months`` months, using the transition rates of ``year``."""
    data = Dataset(spark, data_dir)
    transitions = forecast.count_monthly_transitions(
        data.history, date(year - 1, 12, 1), date(year, 12, 1)
    )
    return forecast.forecast_members(data.current, transitions, months)


def delivery_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every backlog delivery, marking those that appear truncated or to have inverted or missing flags."""
    data = Dataset(spark, data_dir)
    return anomalies.detect_delivery_anomalies(data.backlog, data.current)
