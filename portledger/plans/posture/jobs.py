"""Posture jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from portledger.clock import DEFAULT_AS_OF
from portledger.plans.posture import compliance
from portledger.plans.posture.compliance import ANY_STATUS, COMPLIANT, NONCOMPLIANT
from portledger.sources.tables import read_table


def _read_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posture_assessments")


def posture_latest_by_mac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest agent version, operating system and posture status of each endpoint."""
    return compliance.get_latest_by_endpoint(_read_assessments(spark, data_dir))


def compliance_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compliant and non-compliant posture assessments per user."""
    return compliance.summarize_by_user(_read_assessments(spark, data_dir))


def posture_users_per_day(
    spark: SparkSession,
    data_dir: str,
    *,
    scopes: Sequence[str] = (ANY_STATUS, COMPLIANT, NONCOMPLIANT)
) -> DataFrame:
    """Count assessed, compliant and non-compliant users per day."""
    return compliance.count_users_per_day(_read_assessments(spark, data_dir), scopes)


def posture_agent_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the endpoints that have run each version of the agent, to plan upgrades."""
    return compliance.get_agent_versions(_read_assessments(spark, data_dir))


def posture_noncompliant_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mandatory conditions of failed policies in each non-compliant assessment."""
    return compliance.get_failed_conditions(_read_assessments(spark, data_dir))


def posture_noncompliant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the day and user of each non-compliant assessment."""
    return compliance.get_noncompliant_users(_read_assessments(spark, data_dir))


def noncompliant_open_sessions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find open sessions of endpoints whose latest posture assessment was non-compliant."""
    accounting = read_table(spark, data_dir, "radius_accounting")
    return compliance.find_noncompliant_sessions(
        accounting, _read_assessments(spark, data_dir), as_of
    )
