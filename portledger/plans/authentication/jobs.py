"""Authentication jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from portledger.clock import DEFAULT_AS_OF
from portledger.operators.time_ranges import filter_by_lookback
from portledger.plans.authentication import attempts, identities, last_seen, outcomes
from portledger.sources.tables import read_table
from portledger.workspace import materialize

_PAGE_COLUMNS = (
    "id",
    "timestamp",
    "location",
    "device_name",
    "calling_station_id",
    "username",
    "passed",
    "failure_reason",
)


def _read_authentications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "radius_authentications")


def auths_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: str = "day",
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Report pass/fail counts and response times per time period."""
    return outcomes.aggregate_by_time(
        _read_authentications(spark, data_dir), grain, also_by
    )


def auths_by_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = outcomes.DIMENSIONS,
) -> DataFrame:
    """Break down pass/fail counts and response times by each dimension to show where problems are concentrated."""
    return outcomes.aggregate_by_each_dimension(
        _read_authentications(spark, data_dir), dimensions
    )


def auths_by_region_and_medium(
    spark: SparkSession, data_dir: str, *, depth: int = 2
) -> DataFrame:
    """Compare outcomes across one level of the location and device type hierarchies."""
    return outcomes.aggregate_by_hierarchy_level(
        _read_authentications(spark, data_dir), depth
    )


def auths_by_location_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attempt and endpoint counts to every level of the location hierarchy."""
    return outcomes.roll_up_by_location(_read_authentications(spark, data_dir))


def auths_by_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=30),
    location_like: str | None = None,
    count_devices: bool = False,
) -> DataFrame:
    """Report the hit count, failure rate and response times for each policy rule."""
    return outcomes.aggregate_by_policy(
        _read_authentications(spark, data_dir),
        as_of,
        lookback,
        location_like,
        count_devices,
    )


def auths_by_security_group(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=30),
    output: str | None = None,
) -> DataFrame:
    """Write an hourly summary to `output` and use it to report failures and latency per security group."""
    recent_df = filter_by_lookback(
        _read_authentications(spark, data_dir), lookback, as_of
    )
    return outcomes.aggregate_by_security_group(
        materialize(outcomes.build_hourly_summary(recent_df), output)
    )


def auth_users_last_day(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Report each user's recent pass/fail counts and latest attempt time."""
    return outcomes.aggregate_by_user(
        _read_authentications(spark, data_dir), as_of, lookback
    )


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's daily median and tail latency."""
    return outcomes.estimate_response_percentiles(
        _read_authentications(spark, data_dir)
    )


def auths_by_sgt(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """List authenticated endpoints by their assigned security group."""
    return last_seen.get_security_group_members(
        _read_authentications(spark, data_dir), limit
    )


def devices_last_auth(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    idle: timedelta | None = None,
) -> DataFrame:
    """Report how long each network device has been inactive, to identify candidates for decommissioning."""
    return last_seen.get_devices_last_seen(
        _read_authentications(spark, data_dir), as_of, idle
    )


def endpoints_last_auth(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    idle: timedelta | None = None,
) -> DataFrame:
    """Report the time of each endpoint's latest attempt."""
    return last_seen.get_endpoints_last_seen(
        _read_authentications(spark, data_dir), as_of, idle
    )


def idle_endpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    idle: timedelta = timedelta(days=30),
) -> DataFrame:
    """List idle endpoints with their latest attempt, for review before purging."""
    return last_seen.get_idle_endpoints(
        _read_authentications(spark, data_dir), as_of, idle
    )


def auths_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """List recent attempts with their matched policy rules."""
    return attempts.get_recent_attempts(
        _read_authentications(spark, data_dir), as_of, lookback
    )


def auths_invalid_user(
    spark: SparkSession, data_dir: str, *, limit: int = 50
) -> DataFrame:
    """List the latest attempts with a masked username, including their source device and port."""
    return attempts.get_masked_user_attempts(
        _read_authentications(spark, data_dir), limit
    )


def auths_subject_not_found(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """List recent attempts whose identity was not found in any identity store."""
    return attempts.get_unknown_subject_attempts(
        _read_authentications(spark, data_dir), as_of, lookback
    )


def auths_location_page(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "%All%",
    offset: int = 100,
    size: int = 100,
    all_columns: bool = False,
) -> DataFrame:
    """Return one page of attempts whose location matches `pattern`, newest first."""
    df = _read_authentications(spark, data_dir)
    df = df if all_columns else df.select(*_PAGE_COLUMNS)
    return attempts.paginate_by_location(df, pattern, offset, size).select(
        "position", *df.columns
    )


def auths_slower_than_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=30),
    baseline: timedelta = timedelta(days=1),
) -> DataFrame:
    """List attempts in the lookback window that were slower than every attempt in the preceding baseline period."""
    slow_attempts_df = attempts.find_slower_than_baseline(
        _read_authentications(spark, data_dir), as_of, lookback, baseline
    )
    return slow_attempts_df.select(
        "id",
        "timestamp",
        "node_name",
        "identity_store",
        "authentication_protocol",
        "response_time",
    )


def auth_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank endpoints and users by failure count per reason."""
    return attempts.count_failures_by_reason(_read_authentications(spark, data_dir))


def auth_password_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by password failures, which can indicate stale credentials or brute-force attempts."""
    return attempts.count_password_failures(_read_authentications(spark, data_dir))


def errors_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """List recent failures with their error codes, devices and locations."""
    return attempts.get_recent_errors(
        _read_authentications(spark, data_dir), as_of, lookback
    )


def errors_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank error codes by frequency."""
    return attempts.count_errors_by_code(_read_authentications(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster MAC addresses by shared accounts, linking endpoints despite MAC randomization."""
    return identities.build_identity_clusters(_read_authentications(spark, data_dir))
