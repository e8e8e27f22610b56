"""Detect endpoints that are outliers within their profile, such as a printer with a laptop's traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from portledger.operators.joins import lookup_join
from portledger.operators.ordered import build_ordered_groups
from portledger.operators.shaping import union_by_name
from portledger.plans.accounting.usage import (
    COUNTER_COLUMNS,
    READING_ORDER,
    compute_counter_delta,
)
from portledger.plans.authentication.outcomes import FAIL
from portledger.plans.endpoints.behaviour import add_normalized_address
from portledger.plans.endpoints.listings import UNKNOWN_POLICY
from portledger.workspace import materialize

_MEANS = ("octets_per_session", "seconds_per_session")
MEASURES = ("sessions", *_MEANS, "failures")
# Number of other endpoints in a profile at which the peer and global baselines are weighted equally.
PRIOR_PEER_COUNT = 2
# Lower bound on the log-scale spread. Keeps trivial differences from scoring high when peers are nearly identical.
MIN_SPREAD = 0.5
# Session count at which the z-score of a mean gets half weight, so a single outlier session is not flagged.
PRIOR_SESSIONS = 3
# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_STDDEV_RATIO = 1.349


def compute_anomaly_scores(
    endpoints: DataFrame, accounting: DataFrame, authentications: DataFrame
) -> DataFrame:
    """Return the `MEASURES`, their robust z-scores and an overall `score` for each endpoint found in the logs.

    Measures are compared on a log scale with the median and quartiles of the endpoint's `peers`, which are robust
    to outliers. The smaller the peer group, the more its baseline is shrunk toward the global baseline.
    `score` is the L2 norm of the z-scores, and `reason` is the measure with the largest absolute z-score.
    """
    normalized_endpoints = add_normalized_address(
        endpoints.fillna({"endpoint_policy": UNKNOWN_POLICY}), "mac_address"
    )
    metrics = normalized_endpoints.join(
        _aggregate_endpoint_metrics(accounting, authentications), "address"
    )
    metrics = materialize(metrics.select("mac_address", "endpoint_policy", *MEASURES))
    quartiles = struct(
        *[
            percentile_approx(log1p(name), [0.25, 0.5, 0.75]).alias(name)
            for name in MEASURES
        ]
    )
    baselines = metrics.groupBy("endpoint_policy").agg(
        count("*").alias("peers"), quartiles.alias("of_peers")
    )
    baselines = baselines.withColumn("of_all", metrics.agg(quartiles).scalar())
    z_scores = lookup_join(metrics, materialize(baselines), "endpoint_policy").select(
        "mac_address",
        "endpoint_policy",
        "peers",
        *MEASURES,
        *[_robust_z_score(name).alias(f"{name}_z") for name in MEASURES],
    )
    abs_z_scores = {name: coalesce(F.abs(f"{name}_z"), lit(0.0)) for name in MEASURES}
    top_measure = greatest(
        *[
            struct(z.alias("size"), lit(name).alias("name"))
            for name, z in abs_z_scores.items()
        ]
    )
    score = F.round(sqrt(sum(z * z for z in abs_z_scores.values())), 3)
    return z_scores.withColumns(
        {"score": score, "reason": when(top_measure["size"] > 0, top_measure["name"])}
    ).orderBy(desc("score"), "mac_address")


def _aggregate_sessions(accounting: DataFrame) -> DataFrame:
    """Compute duration and traffic per session. Counters may wrap around, and either may be null in a reading."""
    session_keys = ["address", "acct_session_id"]
    messages = add_normalized_address(
        accounting.where(col("acct_session_id").isNotNull())
    )
    readings = materialize(
        messages.select(*session_keys, *READING_ORDER, *COUNTER_COLUMNS).distinct()
    )
    ordered_readings = build_ordered_groups(readings, session_keys, READING_ORDER)
    for counter in COUNTER_COLUMNS:
        ordered_readings = ordered_readings.previous(f"{counter}_before", col(counter))
    received, sent = (
        F.sum(compute_counter_delta(col(counter), col(f"{counter}_before")))
        for counter in COUNTER_COLUMNS
    )
    octets = coalesce(received + sent, received, sent).alias("octets")
    return (
        ordered_readings.result()
        .groupBy(*session_keys)
        .agg(octets, F.max("acct_session_time").alias("seconds"))
    )


def _aggregate_endpoint_metrics(
    accounting: DataFrame, authentications: DataFrame
) -> DataFrame:
    failure_id = when(col("passed") == FAIL, col("id")).alias("failure_id")
    attempts = (
        add_normalized_address(authentications).select("address", failure_id).distinct()
    )
    return (
        union_by_name([_aggregate_sessions(accounting), attempts])
        .groupBy("address")
        .agg(
            count("acct_session_id").alias("sessions"),
            avg("octets").alias("octets_per_session"),
            avg("seconds").alias("seconds_per_session"),
            count("failure_id").alias("failures"),
        )
    )


def _robust_z_score(name: str) -> Column:
    shrinkage = F.pow(0.5, (col("peers") - 1) / PRIOR_PEER_COUNT)
    peer_quartiles = col("of_peers")[name]
    global_quartiles = col("of_all")[name]
    q1, median, q3 = (
        (1 - shrinkage) * peer_quartiles[i] + shrinkage * global_quartiles[i]
        for i in range(3)
    )
    spread = greatest((q3 - q1) / _IQR_TO_STDDEV_RATIO, lit(MIN_SPREAD))
    weight = (
        col("sessions") / (col("sessions") + PRIOR_SESSIONS)
        if name in _MEANS
        else lit(1)
    )
    return F.round(weight * (log1p(name) - median) / spread, 3)
