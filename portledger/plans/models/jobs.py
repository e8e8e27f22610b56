"""Jobs that train and apply models on the logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from portledger.plans.models import anomalies, cpu_forecast, failure_risk, profiles
from portledger.sources.tables import read_table

# Default training cutoff: the start of the last week before the default as-of time. Models train on earlier data.
_DEFAULT_CUT = datetime(2024, 1, 24)


def endpoint_profile_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a profile for each unknown endpoint, and for a holdout set used to evaluate accuracy."""
    return profiles.predict_profiles(read_table(spark, data_dir, "endpoints_data"))


def auth_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = _DEFAULT_CUT,
    horizon: timedelta = timedelta(days=7),
    training_horizons: int = 2,
) -> DataFrame:
    """Estimate each endpoint's risk of an authentication failure within `horizon` of `cut`."""
    authentications = read_table(spark, data_dir, "radius_authentications")
    return failure_risk.predict_failure_risk(
        authentications, cut, horizon, training_horizons
    )


def node_cpu_forecast(
    spark: SparkSession, data_dir: str, *, cut: datetime = _DEFAULT_CUT
) -> DataFrame:
    """Forecast each node's hourly CPU use from `cut` on, alongside the actual values."""
    return cpu_forecast.forecast_hourly_cpu(
        read_table(spark, data_dir, "system_summary"), cut
    )


def endpoint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank endpoints by deviation from their profile, which can indicate spoofing or misclassification."""
    tables = ("endpoints_data", "radius_accounting", "radius_authentications")
    return anomalies.compute_anomaly_scores(
        *[read_table(spark, data_dir, name) for name in tables]
    )
