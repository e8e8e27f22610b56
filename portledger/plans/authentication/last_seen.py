"""Last-seen reports for network devices and endpoints.

Except in `get_idle_endpoints`, descriptive columns hold the maximum over all attempts in the group, not the values
from the latest attempt. For example, `passed` is `Pass` if any attempt passed.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from portledger.functions import mac
from portledger.functions.periods import older_than
from portledger.functions.times import age_days, format_time, truncate
from portledger.operators.aggregates import build_max_aggregates
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import get_latest_per_key
from portledger.operators.shaping import parse_sort_keys
from portledger.plans.authentication.outcomes import PASS


def _filter_idle(
    last_seen_df: DataFrame, idle_threshold: timedelta | None, as_of: datetime
) -> DataFrame:
    return (
        last_seen_df
        if idle_threshold is None
        else last_seen_df.where(older_than("latest", idle_threshold, as_of))
    )


def get_devices_last_seen(
    authentications: DataFrame, as_of: datetime, idle_threshold: timedelta | None = None
) -> DataFrame:
    """Return the last-seen time per network device, oldest first, optionally only those idle beyond `idle_threshold`."""
    latest_timestamp = F.max("timestamp")
    last_seen_df = authentications.groupBy("nas_ip_address", "device_name").agg(
        latest_timestamp.alias("latest"),
        truncate(latest_timestamp, "second").alias("last_auth"),
        age_days(latest_timestamp, as_of).alias("inactive_days"),
        *build_max_aggregates(
            mac="calling_station_id",
            username="username",
            endpoint_profile="endpoint_profile",
            sgt="security_group",
            auth_method="authentication_method",
            passed="passed",
        ),
    )
    return (
        _filter_idle(last_seen_df, idle_threshold, as_of)
        .orderBy("latest", "nas_ip_address", "device_name")
        .drop("latest")
    )


def get_endpoints_last_seen(
    authentications: DataFrame, as_of: datetime, idle_threshold: timedelta | None = None
) -> DataFrame:
    """Return the last-seen time per unnormalized MAC, oldest first, optionally only those idle beyond `idle_threshold`."""
    last_seen_df = authentications.groupBy(col("calling_station_id").alias("mac")).agg(
        F.max("timestamp").alias("latest"),
        mac.randomized_marker("calling_station_id").alias("random"),
        format_time(F.max("timestamp")).alias("timestamp"),
        *build_max_aggregates(
            location="location",
            username="username",
            endpoint_profile="endpoint_profile",
            sgt="security_group",
            device_name="device_name",
            ipv4="framed_ip_address",
            passed="passed",
        ),
    )
    return (
        _filter_idle(last_seen_df, idle_threshold, as_of)
        .orderBy("latest", "mac")
        .drop("latest")
    )


def get_idle_endpoints(
    authentications: DataFrame,
    as_of: datetime,
    idle_threshold: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return the latest attempt for each endpoint that has been inactive for longer than `idle_threshold`."""
    attempts_df = authentications.where(col("calling_station_id").isNotNull()).select(
        col("calling_station_id").alias("mac"),
        "id",
        "timestamp",
        "passed",
        "failure_reason",
        "username",
        "device_name",
        "location",
        "endpoint_profile",
    )
    last_seen_df = attempts_df.groupBy("mac").agg(F.max("timestamp").alias("timestamp"))
    idle_df = last_seen_df.where(older_than("timestamp", idle_threshold, as_of))
    latest_attempts_df = lookup_join(
        attempts_df, idle_df, ["mac", "timestamp"], "left_semi"
    ).select(*attempts_df.columns)
    return get_latest_per_key(latest_attempts_df, ["mac"], ["id"])


def get_security_group_members(
    authentications: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the first `limit` authenticated endpoints, ordered by security group and then most recent first."""
    return (
        authentications.where(col("passed") == PASS)
        .groupBy("security_group", "calling_station_id")
        .agg(
            *build_max_aggregates(
                ipv4="framed_ip_address",
                username="username",
                timestamp="timestamp",
                passed="passed",
            )
        )
        .orderBy(
            *parse_sort_keys(["security_group", "timestamp desc", "calling_station_id"])
        )
        .limit(limit)
    )
