"""Posture compliance reports for users and endpoints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
)

from portledger.functions import mac
from portledger.operators.aggregates import build_value_counts
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import get_latest_per_key, get_latest_with_ties
from portledger.operators.shaping import parse_sort_keys
from portledger.plans.accounting.sessions import get_open_sessions
from portledger.workspace import materialize

COMPLIANT = "Compliant"
NONCOMPLIANT = "NonCompliant"
ANY_STATUS = "any"


def _filter_noncompliant(assessments: DataFrame) -> DataFrame:
    return assessments.where(col("posture_status") == NONCOMPLIANT)


def get_latest_by_endpoint(assessments: DataFrame) -> DataFrame:
    """Return the latest assessment per MAC address. Timestamp ties are all kept, even if their results conflict."""
    columns = [
        "posture_agent_version",
        "endpoint_mac_address",
        "endpoint_operating_system",
        "posture_status",
    ]
    latest = get_latest_with_ties(
        assessments.select("timestamp", *columns), ["endpoint_mac_address"], "timestamp"
    )
    return latest.select(*columns).orderBy(*parse_sort_keys(columns))


def summarize_by_user(assessments: DataFrame) -> DataFrame:
    """Count total, compliant and non-compliant assessments per user."""
    status_counts = build_value_counts(
        "posture_status", {"compliant": COMPLIANT, "noncompliant": NONCOMPLIANT}
    )
    counts = assessments.groupBy("username").agg(
        count("*").alias("assessments"), *status_counts
    )
    return counts.orderBy(asc_nulls_last("username"))


def count_users_per_day(
    assessments: DataFrame,
    scopes: Sequence[str] = (ANY_STATUS, COMPLIANT, NONCOMPLIANT),
) -> DataFrame:
    """Count distinct users per day and scope, newest first. A scope is a posture status or `any`."""
    return (
        assessments.withColumn("scope", explode(lit(list(scopes))))
        .where((col("scope") == ANY_STATUS) | (col("scope") == col("posture_status")))
        .groupBy("scope", col("timestamp").cast("date").alias("day"))
        .agg(count_distinct("username").alias("users"))
        .withColumn("day", col("day").cast("string"))
        .orderBy(desc("day"), "scope")
    )


def get_agent_versions(assessments: DataFrame) -> DataFrame:
    """Return the distinct pairs of agent version and MAC address across all assessments."""
    columns = ["posture_agent_version", "endpoint_mac_address"]
    return assessments.select(*columns).dropna().distinct().orderBy(*columns)


def get_failed_conditions(assessments: DataFrame) -> DataFrame:
    """Return the mandatory conditions of failed policies in each non-compliant assessment."""
    assessment_cols = [
        "id",
        "timestamp",
        "username",
        "endpoint_mac_address",
        "nad_location",
    ]
    return (
        _filter_noncompliant(assessments)
        .select(*assessment_cols, inline("conditions"))
        .where(
            (col("enforcement_type") == "Mandatory")
            & (col("policy_status") == "Failed")
        )
        .select(
            *assessment_cols,
            "policy",
            "enforcement_name",
            "condition_name",
            "condition_status"
        )
    )


def get_noncompliant_users(assessments: DataFrame) -> DataFrame:
    """Return the day and user of each non-compliant assessment, without deduplicating."""
    return _filter_noncompliant(assessments).select(
        col("timestamp").cast("date").alias("day"), "username"
    )


def find_noncompliant_sessions(
    accounting: DataFrame, assessments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return open sessions of endpoints whose latest assessment was non-compliant, joined on normalized MAC address."""
    sessions = get_open_sessions(
        accounting.withColumn(
            "calling_station_id", mac.normalize("calling_station_id")
        ),
        as_of,
    )
    normalized_assessments = assessments.select(
        mac.normalize("endpoint_mac_address").alias("mac"),
        col("timestamp").alias("assessed_at"),
        "id",
        "posture_status",
        "username",
        "posture_agent_version",
    )
    noncompliant = _filter_noncompliant(
        get_latest_per_key(normalized_assessments, ["mac"], ["assessed_at", "id"])
    )
    session_cols = ["acct_session_id", "mac", "device_name", "updated"]
    matched = lookup_join(
        materialize(sessions.select(*session_cols)), noncompliant, "mac", "inner"
    )
    return matched.select(
        *session_cols, "assessed_at", "username", "posture_agent_version"
    )
