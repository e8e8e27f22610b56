"""Reports on the audit log, which contains three record types identified by `source_view`."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from portledger.functions.text import truncate_text
from portledger.functions.times import format_time
from portledger.operators.aggregates import build_max_aggregates
from portledger.operators.shaping import parse_sort_keys
from portledger.operators.subqueries import where_any
from portledger.operators.time_ranges import DAY_COLUMN, filter_by_lookback

LOGINS = "administrator_logins"
CHANGES = "change_configuration_audit"
API_CALLS = "openapi_operations"

# Columns that are populated for only one record type.
COLUMNS_BY_KIND = {
    LOGINS: ("admin_session", "event_details"),
    CHANGES: (
        "object_type",
        "object_name",
        "requested_operation",
        "modified_properties",
        "failure_flag",
    ),
    API_CALLS: (
        "http_method",
        "http_code",
        "http_status",
        "request_name",
        "response_duration",
        "error_message",
    ),
}


def filter_by_kind(audit: DataFrame, kind: str, admin: str | None = None) -> DataFrame:
    """Filter to one record type and, optionally, one administrator, dropping columns specific to other types."""
    unrelated_cols = [
        col_name
        for other_kind, col_names in COLUMNS_BY_KIND.items()
        if other_kind != kind
        for col_name in col_names
    ]
    filtered_df = audit.where(col("source_view") == kind).drop(
        "source_view", *unrelated_cols
    )
    return (
        filtered_df if admin is None else filtered_df.where(col("admin_name") == admin)
    )


def count_logins_by_admin(audit: DataFrame) -> DataFrame:
    """Rank administrators by login event count, with the maximum timestamp, node, session and event details."""
    return (
        filter_by_kind(audit, LOGINS)
        .groupBy("admin_name")
        .agg(
            count("admin_name").alias("logins"),
            *build_max_aggregates(
                last_time="timestamp",
                node_name="node_name",
                admin_session="admin_session",
                event="event_details",
            ),
        )
        .orderBy(*parse_sort_keys(["logins desc", "admin_name"]))
    )


def get_logins(audit: DataFrame, admin: str, limit: int = 100) -> DataFrame:
    """Return the earliest `limit` login events for an administrator."""
    return (
        filter_by_kind(audit, LOGINS, admin)
        .orderBy("timestamp", "id")
        .limit(limit)
        .select(
            format_time("timestamp").alias("timestamp"),
            "ip_address",
            "admin_name",
            "admin_session",
            truncate_text("event_details", 40, "...").alias("event_details"),
            "event",
        )
    )


def get_config_changes(
    audit: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=1),
    admin: str | None = None,
) -> DataFrame:
    """Return configuration changes in the lookback window, oldest first."""
    return (
        filter_by_lookback(filter_by_kind(audit, CHANGES, admin), lookback, as_of)
        .drop(DAY_COLUMN)
        .orderBy("timestamp", "id")
    )


def get_changed_object_types(audit: DataFrame) -> DataFrame:
    """Return the distinct object types that appear in configuration changes."""
    return (
        filter_by_kind(audit, CHANGES)
        .select("object_type")
        .dropna()
        .distinct()
        .orderBy("object_type")
    )


def get_api_calls(audit: DataFrame, admin: str | None = None) -> DataFrame:
    """Return management API calls and their results, oldest first."""
    return (
        filter_by_kind(audit, API_CALLS, admin)
        .orderBy("timestamp", "id")
        .select(
            "timestamp",
            col("admin_name").alias("administrator"),
            col("ip_address").alias("client_ip"),
            col("node_name").alias("server"),
            col("http_method").alias("method"),
            col("http_code").alias("status"),
            "http_status",
            "request_name",
            col("response_duration").alias("time"),
            col("error_message").alias("error"),
        )
    )


def get_admin_actions(
    audit: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return recent configuration changes and API calls in a common schema, for accounts that have ever logged in."""
    recent_df = filter_by_lookback(audit, lookback, as_of).where(
        col("source_view").isin(CHANGES, API_CALLS)
    )

    def select_by_kind(change_col: str, api_call_col: str) -> Column:
        return when(col("source_view") == CHANGES, col(change_col)).otherwise(
            col(api_call_col)
        )

    return where_any(
        recent_df, "admin_name", "=", filter_by_kind(audit, LOGINS).select("admin_name")
    ).select(
        "admin_name",
        "source_view",
        "id",
        "timestamp",
        "ip_address",
        select_by_kind("event", "http_method").alias("action"),
        select_by_kind("object_name", "request_name").alias("target"),
        "object_type",
        "failure_flag",
        "modified_properties",
        "http_code",
    )


def write_by_administrator(admin_actions: DataFrame, path: str) -> DataFrame:
    """Write `get_admin_actions` output as Parquet partitioned by administrator, oldest first, and read it back.

    The sort uses range partitioning, so a high-volume account is spread across multiple write tasks.
    """
    output_df = (
        admin_actions.withColumn("administrator", col("admin_name"))
        .orderBy("administrator", "timestamp", "id")
        .withColumn("timestamp", format_time("timestamp"))
    )
    output_df.write.partitionBy("administrator").parquet(path)
    return (
        output_df.sparkSession.read.schema(output_df.schema)
        .parquet(path)
        .drop("administrator")
    )
