"""Pass/fail counts and response times aggregated by various dimensions. Input rows are not deduplicated."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    percentile_approx,
    posexplode,
)

from portledger.functions.numbers import (
    format_decimal,
    format_percent,
    ratio,
    rounded_divide,
)
from portledger.functions.text import path_ancestors, path_segment
from portledger.functions.times import format_time, truncate
from portledger.operators.aggregates import (
    aggregate_counts_with_median,
    build_value_counts,
)
from portledger.operators.time_ranges import filter_by_lookback

PASS = "Pass"
FAIL = "Fail"

DIMENSIONS = (
    "access_service",
    "calling_station_id",
    "device_name",
    "location",
    "device_type",
    "failure_reason",
    "identity_group",
    "identity_store",
    "nas_port_type",
    "username",
    "node_name",
)
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000


def build_outcome_counts() -> list[Column]:
    """Build the `passed`, `failed` and `total` aggregates. Rows with no outcome count only toward `total`."""
    return [
        *build_value_counts("passed", {"passed": PASS, "failed": FAIL}),
        count("*").alias("total"),
    ]


def _sum_outcome_counts() -> list[Column]:
    return [
        F.sum(col_name).alias(col_name) for col_name in ("passed", "failed", "total")
    ]


def _format_fail_pct() -> Column:
    return format_percent("failed", col("passed") + col("failed")).alias("fail_pct")


def aggregate_outcomes(
    authentications: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute outcome counts, failure rate, and exact median and maximum response time by `group_keys`."""
    return aggregate_counts_with_median(
        authentications, group_keys, "response_time", build_outcome_counts()
    ).select(
        *group_keys,
        "passed",
        "failed",
        "total",
        _format_fail_pct(),
        col("median").alias("median_resp_ms"),
        col("maximum").alias("max_resp_ms"),
    )


def aggregate_by_time(
    authentications: DataFrame, grain: str = "day", extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate outcomes by day, hour or minute, plus any `extra_keys`. The first column is named after `grain`."""
    aggregated_df = aggregate_outcomes(
        authentications.withColumn(grain, truncate("timestamp", grain)),
        [grain, *extra_keys],
    )
    return aggregated_df.withColumn(grain, format_time(grain, grain)).orderBy(
        grain, *map(asc_nulls_last, extra_keys)
    )


def aggregate_by_each_dimension(
    authentications: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate outcomes by each `value` of each string column in `dimensions`, using a single scan."""
    unpivoted_df = authentications.unpivot(
        ["passed", "response_time"], list(dimensions), "dimension", "value"
    )
    return aggregate_outcomes(unpivoted_df, ["dimension", "value"])


def aggregate_by_hierarchy_level(
    authentications: DataFrame, depth: int = 2
) -> DataFrame:
    """Aggregate outcomes by the location and device type path segments at `depth` (the root is depth 1)."""
    segment_exprs = {
        col_name: path_segment(col_name, depth)
        for col_name in ("location", "device_type")
    }
    return aggregate_outcomes(
        authentications.withColumns(segment_exprs), list(segment_exprs)
    ).orderBy(*map(asc_nulls_last, segment_exprs))


def roll_up_by_location(authentications: DataFrame) -> DataFrame:
    """Count outcomes and distinct endpoints for every location and each of its ancestors."""
    endpoint_counts_df = (
        authentications.where(col("location").isNotNull())
        .groupBy("location", "calling_station_id")
        .agg(*build_outcome_counts())
    )
    return (
        endpoint_counts_df.select(
            "*", posexplode(path_ancestors("location")).alias("level", "path")
        )
        .groupBy("path", (col("level") + 1).alias("depth"))
        .agg(
            *_sum_outcome_counts(),
            count_distinct("calling_station_id").alias("endpoints"),
        )
    )


def aggregate_by_policy(
    authentications: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=30),
    location_like: str | None = None,
    count_devices: bool = False,
) -> DataFrame:
    """Aggregate hits per policy rule. `access_service` is part of the grouping key but is dropped from the output."""
    rule_keys = [
        "policy_set_name",
        "access_service",
        "authentication_method",
        "authentication_protocol",
        "authorization_rule",
        "authorization_profiles",
    ]
    recent_df = filter_by_lookback(authentications, lookback, as_of)
    if location_like:
        recent_df = recent_df.where(col("location").like(location_like))
    # max() on a string column forces a sort-based aggregation, so reduce the input with a hash aggregation first.
    preaggregated_df = recent_df.groupBy(
        *rule_keys, "security_group", *(["device_name"] if count_devices else [])
    ).agg(
        *build_outcome_counts(),
        count("response_time").alias("timed"),
        F.sum("response_time").alias("time_sum"),
        F.max("response_time").alias("time_max"),
    )
    device_count_aggs = (
        [count_distinct("device_name").alias("devices")] if count_devices else []
    )
    return (
        preaggregated_df.groupBy(*rule_keys)
        .agg(
            F.max("security_group").alias("security_group"),
            format_decimal(
                rounded_divide(F.sum("time_sum"), F.sum("timed")), "ms", width=8
            ).alias("rt_avg"),
            format_decimal(F.max("time_max"), "ms", width=8).alias("rt_max"),
            *device_count_aggs,
            *_sum_outcome_counts(),
        )
        .select("*", _format_fail_pct())
        .drop("access_service")
        .fillna({"authorization_rule": "-", "authorization_profiles": "ACCESS-REJECT"})
        .withColumnsRenamed(
            {
                "policy_set_name": "policy_set",
                "authentication_method": "authn_method",
                "authentication_protocol": "authn_protocol",
                "authorization_rule": "authz_rule",
                "authorization_profiles": "authz_profile",
            }
        )
        .orderBy(asc_nulls_last("policy_set"), desc("total"))
    )


def aggregate_by_user(
    authentications: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compute outcome counts and the latest attempt time per username. Usernames are not normalized."""
    return (
        filter_by_lookback(authentications, lookback, as_of)
        .groupBy("username")
        .agg(
            *build_outcome_counts(), format_time(F.max("timestamp")).alias("last_auth")
        )
        .orderBy(asc_nulls_last("username"))
    )


def build_hourly_summary(
    authentications: DataFrame,
    group_keys: Sequence[str] = ("username", "security_group"),
) -> DataFrame:
    """Aggregate counts and response times by hour and `group_keys`. Every measure can be rolled up with sum or max."""
    return authentications.groupBy(
        truncate("timestamp", "hour").alias("timestamp"), *group_keys
    ).agg(
        *build_value_counts("passed", {"passed_count": PASS, "failed_count": FAIL}),
        F.sum("response_time").alias("total_response_time"),
        F.max("response_time").alias("max_response_time"),
    )


def aggregate_by_security_group(hourly_summary: DataFrame) -> DataFrame:
    """Compute the failure rate and response times per security group from `build_hourly_summary` output.

    `total_response_time` is the mean per passed or failed attempt. The name is kept because users are familiar with it.
    """
    passed_count = F.sum("passed_count")
    failed_count = F.sum("failed_count")
    return (
        hourly_summary.groupBy("security_group")
        .agg(
            passed_count.alias("passed"),
            failed_count.alias("failed"),
            (passed_count + failed_count).alias("total"),
            ratio(100 * failed_count, passed_count + failed_count).alias("failed_pct"),
            ratio(F.sum("total_response_time"), passed_count + failed_count).alias(
                "total_response_time"
            ),
            F.max("max_response_time").alias("max_response_time"),
        )
        .orderBy(asc_nulls_last("security_group"))
    )


def estimate_response_percentiles(authentications: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 response times per node and day using fixed-size, mergeable sketches."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "response_time", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        authentications.where(col("response_time").isNotNull())
        .groupBy("node_name", col("timestamp").cast("date").alias("day"))
        .agg(
            count("*").alias("samples"),
            *[
                estimates[index].alias(col_name)
                for index, col_name in enumerate(quantiles)
            ],
            F.max("response_time").alias("max_ms"),
        )
    )
