"""Audit jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from portledger.clock import DEFAULT_AS_OF
from portledger.operators.time_ranges import filter_by_lookback
from portledger.plans.audit import activity
from portledger.sources.tables import read_table
from portledger.workspace import new_scratch_path


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admin_audit_log")


def admin_login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank administrators by login count."""
    return activity.count_logins_by_admin(_read_audit_log(spark, data_dir))


def admin_logins(
    spark: SparkSession, data_dir: str, *, admin: str = "readonly", limit: int = 100
) -> DataFrame:
    """List an administrator's earliest login events."""
    return activity.get_logins(_read_audit_log(spark, data_dir), admin, limit)


def admin_activity_last_week(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=7),
    output: str | None = None,
) -> DataFrame:
    """Write recent configuration changes and API calls to `output`, partitioned by administrator."""
    actions_df = activity.get_admin_actions(
        _read_audit_log(spark, data_dir), as_of, lookback
    )
    return activity.write_by_administrator(
        actions_df, output or new_scratch_path(spark, "admin-activity")
    )


def config_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=1),
    admin: str | None = None,
) -> DataFrame:
    """List recent configuration changes with full details, optionally filtered to one administrator."""
    return activity.get_config_changes(
        _read_audit_log(spark, data_dir), as_of, lookback, admin
    )


def audit_object_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the configuration object types that have been changed."""
    return activity.get_changed_object_types(_read_audit_log(spark, data_dir))


def api_operations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta | None = None,
    admin: str | None = None,
) -> DataFrame:
    """List management API calls with their status and duration."""
    audit = _read_audit_log(spark, data_dir)
    return activity.get_api_calls(
        audit if lookback is None else filter_by_lookback(audit, lookback, as_of), admin
    )
