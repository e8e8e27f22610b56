"""Endpoint activity reports derived from the logs.

Each log is reduced to one row per MAC address before joining, so a flapping endpoint does not cause
join skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from portledger.functions import mac
from portledger.operators.aggregates import build_value_counts
from portledger.operators.ranking import get_latest_per_key
from portledger.operators.shaping import union_by_name
from portledger.plans.authentication.outcomes import FAIL, PASS
from portledger.sources.registry import with_vendor

# Each HyperLogLog sketch has 2^14 registers, giving a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def add_normalized_address(
    df: DataFrame, mac_col: str = "calling_station_id"
) -> DataFrame:
    """Drop rows where `mac_col` is null and add the normalized MAC as `address`."""
    return df.where(col(mac_col).isNotNull()).withColumn(
        "address", mac.normalize(mac_col)
    )


def build_endpoint_overview(
    endpoints: DataFrame,
    vendors: DataFrame,
    authentications: DataFrame,
    accounting: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Build one row per endpoint with its vendor, outcome counts, latest attempt, session count and latest posture."""
    latest_attempt = F.max(struct("timestamp", "id", "device_name"))
    attempt_stats_df = (
        add_normalized_address(authentications)
        .select("address", "id", "timestamp", "passed", "device_name")
        .distinct()
        .groupBy("address")
        .agg(
            *build_value_counts("passed", {"passed": PASS, "failed": FAIL}),
            latest_attempt["timestamp"].alias("last_auth"),
            latest_attempt["device_name"].alias("last_device"),
        )
    )
    session_counts_df = (
        add_normalized_address(accounting)
        .groupBy("address")
        .agg(count_distinct("acct_session_id").alias("sessions"))
    )
    posture_df = add_normalized_address(assessments, "endpoint_mac_address").select(
        "address", "timestamp", "id", "posture_status"
    )
    latest_posture_df = get_latest_per_key(
        posture_df, ["address"], ["timestamp", "id"]
    ).select("address", "posture_status")
    enriched_endpoints_df = with_vendor(
        endpoints.select("mac_address", "endpoint_policy"), "mac_address", vendors
    )
    return (
        add_normalized_address(enriched_endpoints_df, "mac_address")
        .join(attempt_stats_df, "address", "left")
        .join(session_counts_df, "address", "left")
        .join(latest_posture_df, "address", "left")
        .fillna(0, ["passed", "failed", "sessions"])
        .drop("address", "oui")
    )


def find_never_authenticated(
    endpoints: DataFrame, authentications: DataFrame, accounting: DataFrame
) -> DataFrame:
    """Return endpoints that never passed authentication, flagging those with attempts or accounting, or predating the log."""
    pass_counts_df = (
        add_normalized_address(authentications)
        .groupBy("address")
        .agg(count_if(col("passed") == PASS).alias("passes"))
    )
    accounting_macs_df = (
        add_normalized_address(accounting)
        .select("address")
        .distinct()
        .withColumn("has_accounting", lit(True))
    )
    log_start = authentications.agg(F.min("timestamp")).scalar()
    return (
        add_normalized_address(endpoints, "mac_address")
        .join(pass_counts_df, "address", "left")
        .where(coalesce("passes", lit(0)) == 0)
        .join(accounting_macs_df, "address", "left")
        .select(
            "mac_address",
            "endpoint_policy",
            "create_time",
            col("passes").isNotNull().alias("attempted"),
            col("has_accounting").isNotNull().alias("has_accounting"),
            coalesce(col("create_time") < log_start, lit(True)).alias("predates_log"),
        )
    )


def find_noisy_endpoints(
    logs: Sequence[DataFrame], threshold_divisor: int = 1000
) -> DataFrame:
    """Return unnormalized MACs that account for at least 1 / `threshold_divisor` of all messages, with exact counts."""
    macs_df = union_by_name(
        log.select(col("calling_station_id").alias("mac")) for log in logs
    )
    counts_df = (
        macs_df.where(col("mac").isNotNull())
        .groupBy("mac")
        .agg(count("*").alias("messages"))
    )
    counts_with_total_df = counts_df.withColumn(
        "all_messages", counts_df.agg(F.sum("messages")).scalar()
    )
    return counts_with_total_df.where(
        col("messages") * threshold_divisor >= col("all_messages")
    )


def estimate_rolling_active_endpoints(
    accounting: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct endpoint counts over rolling windows ending on each day in the log.

    The log is scanned once to build a HyperLogLog sketch per day. Each window merges sketches instead of raw rows.
    """
    daily_sketches_df = (
        add_normalized_address(accounting)
        .groupBy(col("timestamp").cast("date").alias("seen_on"))
        .agg(hll_sketch_agg(xxhash64("address"), HLL_LG_CONFIG_K).alias("sketch"))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        ).alias(f"endpoints_{days}d")
        for days in window_days
    ]
    return (
        daily_sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("seen_on", "age").alias("day"))
        .agg(F.min("age").alias("youngest"), *estimates)
        .where(col("youngest") == 0)
        .drop("youngest")
    )
