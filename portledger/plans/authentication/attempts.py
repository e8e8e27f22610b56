"""Reports on individual authentication attempts and failure counts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from portledger.functions.periods import within_lookback
from portledger.functions.text import (
    relative_path,
    reason_code,
    reason_message,
    truncate_text,
)
from portledger.functions.times import format_time
from portledger.operators.ranking import paginate
from portledger.operators.shaping import parse_sort_keys
from portledger.operators.subqueries import where_all
from portledger.operators.time_ranges import filter_by_lookback
from portledger.plans.authentication.outcomes import FAIL

# Placeholder that the appliance logs when it masks a username.
MASKED_USERNAME = "INVALID"
# Failure code for an identity that is not found in any identity store.
SUBJECT_NOT_FOUND = "22056"
# Root nodes of the two network device hierarchies.
DEVICE_TYPE_ROOT = "All Device Types"
LOCATION_ROOT = "All Locations"


def _format_timestamp() -> Column:
    return format_time("timestamp").alias("timestamp")


def _filter_and_sort_recent(
    authentications: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    return filter_by_lookback(authentications, lookback, as_of).orderBy(
        "timestamp", "id"
    )


def get_recent_attempts(
    authentications: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return attempts in the lookback window with their matched policy, oldest first."""
    return _filter_and_sort_recent(authentications, as_of, lookback).select(
        _format_timestamp(),
        "calling_station_id",
        "username",
        "device_name",
        "node_name",
        "policy_set_name",
        "access_service",
        col("authentication_method").alias("auth_method"),
        col("authentication_protocol").alias("auth_protocol"),
        col("authorization_rule").alias("authz_rule"),
        col("authorization_profiles").alias("authz_profiles"),
        "response_time",
    )


def get_masked_user_attempts(authentications: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest attempts with a masked username, including their NAS ports."""
    return (
        authentications.where(col("username") == MASKED_USERNAME)
        .orderBy(desc("timestamp"), desc("id"))
        .limit(limit)
        .select(
            _format_timestamp(),
            "calling_station_id",
            "username",
            "failure_reason",
            "device_name",
            "nas_port_id",
            "nas_port_type",
            "response_time",
            "policy_set_name",
            "node_name",
        )
    )


def get_unknown_subject_attempts(
    authentications: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return recent attempts whose identity was not found in any identity store, oldest first."""
    unknown_subject_df = authentications.where(
        col("failure_reason").startswith(SUBJECT_NOT_FOUND)
    )
    return _filter_and_sort_recent(unknown_subject_df, as_of, lookback).select(
        _format_timestamp(),
        "calling_station_id",
        "username",
        "device_name",
        "policy_set_name",
        "access_service",
        col("authentication_method").alias("auth_method"),
        truncate_text("failure_reason", 40).alias("failure_reason"),
    )


def paginate_by_location(
    authentications: DataFrame, pattern: str, offset: int, page_size: int
) -> DataFrame:
    """Return a page of rows whose location matches the SQL LIKE `pattern`, newest first, adding a `position` column."""
    matching_df = authentications.where(col("location").like(pattern))
    return paginate(
        matching_df, ["timestamp", "id"], page_size, offset, descending=True
    ).orderBy("position")


def find_slower_than_baseline(
    authentications: DataFrame,
    as_of: datetime,
    lookback: timedelta,
    baseline: timedelta,
) -> DataFrame:
    """Return attempts in the lookback window that were slower than every attempt in the preceding `baseline` period."""
    timed_df = filter_by_lookback(authentications, lookback + baseline, as_of).where(
        col("response_time").isNotNull()
    )
    is_recent = within_lookback("timestamp", lookback, as_of)
    return where_all(
        timed_df.where(is_recent),
        "response_time",
        ">",
        timed_df.where(~is_recent).select("response_time"),
    )


def get_recent_errors(
    authentications: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return failures in the lookback window, oldest first, with hierarchy paths and reasons shortened for display."""
    return _filter_and_sort_recent(
        authentications.where(col("passed") == FAIL), as_of, lookback
    ).select(
        _format_timestamp(),
        col("calling_station_id").alias("mac"),
        "username",
        col("device_name").alias("device"),
        "nas_ip_address",
        relative_path("device_type", DEVICE_TYPE_ROOT).alias("device_ndg"),
        relative_path("location", LOCATION_ROOT).alias("location"),
        "nas_port_type",
        col("authentication_method").alias("authn_method"),
        col("authentication_protocol").alias("authn_protocol"),
        reason_code("failure_reason").alias("code"),
        col("access_service").alias("allowed_protocols"),
        "service_type",
        truncate_text("failure_reason", 50).alias("failure_reason"),
    )


def count_errors_by_code(authentications: DataFrame) -> DataFrame:
    """Count failures per error code, most frequent first. Pre-aggregates by reason so each is parsed only once."""
    reason_counts_df = (
        authentications.where(col("passed") == FAIL).groupBy("failure_reason").count()
    )
    return (
        reason_counts_df.groupBy(reason_code("failure_reason").alias("error"))
        .agg(
            F.sum("count").alias("total"),
            F.max(reason_message("failure_reason")).alias("message_text"),
        )
        .orderBy(*parse_sort_keys(["total desc", "error"]))
    )


def count_failures_by_reason(authentications: DataFrame) -> DataFrame:
    """Count failures per endpoint, user and reason, most frequent first."""
    return (
        authentications.where(col("failure_reason").isNotNull())
        .groupBy(col("calling_station_id").alias("mac"), "username", "failure_reason")
        .agg(count("*").alias("total"))
        .orderBy(*parse_sort_keys(["total desc", "mac", "username", "failure_reason"]))
    )


def count_password_failures(authentications: DataFrame) -> DataFrame:
    """Count failures whose reason contains "password" (case-sensitive) per user, port type and reason."""
    group_keys = ["username", "nas_port_type", "failure_reason"]
    return (
        authentications.where(col("failure_reason").contains("password"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("total"),
            format_time(F.max("timestamp")).alias("last_failed"),
        )
        .orderBy(*parse_sort_keys(["total desc", *group_keys]))
    )
