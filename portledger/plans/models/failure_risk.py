"""Predict the probability that an endpoint will fail authentication in the near future.

Training examples are point-in-time snapshots of each endpoint, taken one or more horizons before the cutoff and
labelled by whether it failed in the following horizon. Data from the cutoff on cannot leak into a prediction.
"""

import warnings
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, exp, explode, log1p, when

from portledger.functions.times import timestamp_literal, to_whole_seconds
from portledger.plans.authentication.outcomes import FAIL
from portledger.workspace import materialize


def predict_failure_risk(
    authentications: DataFrame,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=7),
    training_horizons: int = 2,
) -> DataFrame:
    """Return the `risk` of failing within `horizon` and the `failed_later` label for each MAC seen before `cutoff`.

    Each address contributes one labelled example for each of the last `training_horizons` horizons before the cutoff.
    """
    snapshots = materialize(
        _aggregate_auth_history(authentications, cutoff, horizon, training_horizons)
    )
    is_current = col("seen_from") == timestamp_literal(cutoff)
    features = _feature_columns(horizon)
    train_df = snapshots.where(~is_current).select(
        array_to_vector(array(*features)).alias("features"),
        col("failed_later").cast("double").alias("label"),
    )
    if 0 < (train_df.agg(avg("label")).first()[0] or 0) < 1:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-3).fit(train_df)
        log_odds = sum(
            (
                feature * float(weight)
                for feature, weight in zip(features, model.coefficients)
            ),
            model.intercept,
        )
        risk = 1 / (1 + exp(-log_odds))
    else:
        warnings.warn(
            "The past shows only one outcome; risks are smoothed failure rates, not a model.",
            stacklevel=2,
        )
        risk = (col("past_failures") + 1) / (col("attempts") + 2)
    return snapshots.where(is_current).select(
        "mac", "past_failures", "failed_later", F.round(risk, 6).alias("risk")
    )


def _aggregate_auth_history(
    authentications: DataFrame,
    cutoff: datetime,
    horizon: timedelta,
    training_horizons: int,
) -> DataFrame:
    attempts = (
        authentications.where(
            col("calling_station_id").isNotNull()
            & (col("timestamp") < timestamp_literal(cutoff + horizon))
        )
        .select(
            col("calling_station_id").alias("mac"),
            "id",
            "timestamp",
            (col("passed") == FAIL).alias("failure"),
        )
        .distinct()
    )
    snapshot_times = array(
        *[
            timestamp_literal(cutoff - lag * horizon)
            for lag in range(training_horizons + 1)
        ]
    )
    event_time = col("timestamp")
    is_failure = col("failure")
    snapshot_time = col("seen_from")
    is_past = event_time < snapshot_time
    is_recent = is_past & (event_time >= snapshot_time - horizon)
    return (
        attempts.withColumn("seen_from", explode(snapshot_times))
        .groupBy("mac", "seen_from")
        .agg(
            count_if(is_past).alias("attempts"),
            count_if(is_past & is_failure).alias("past_failures"),
            count_if(is_recent).alias("recent_attempts"),
            count_if(is_recent & is_failure).alias("recent_failures"),
            F.max(when(is_past, event_time)).alias("last_attempt"),
            (
                count_if(is_failure & ~is_past & (event_time < snapshot_time + horizon))
                > 0
            ).alias("failed_later"),
        )
        .where(col("attempts") > 0)
    )


def _feature_columns(horizon: timedelta) -> list[Column]:
    idle_horizons = (
        to_whole_seconds("seen_from") - to_whole_seconds("last_attempt")
    ) / horizon.total_seconds()
    successes = col("attempts") - col("past_failures")
    raw_features = [
        successes,
        "past_failures",
        "recent_attempts",
        "recent_failures",
        idle_horizons,
    ]
    return [*map(log1p, raw_features), col("past_failures") / (col("attempts") + 1)]
