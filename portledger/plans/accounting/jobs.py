"""Accounting jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from portledger.clock import DEFAULT_AS_OF
from portledger.operators.time_ranges import filter_by_time_range
from portledger.plans.accounting import incidents, messages, sessions, usage
from portledger.plans.accounting.session_store import ACCOUNTING_TABLE, SessionStore
from portledger.plans.accounting.session_table import SessionTable, build_session_rows
from portledger.sources.arrivals import iter_new_extracts
from portledger.sources.daily_log import DailyLog
from portledger.sources.tables import read_as_stored, read_table
from portledger.workspace import new_scratch_path


def _read_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "radius_accounting")


def acct_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    longest_first: bool = False,
) -> DataFrame:
    """Reconstruct every session from its messages and report its state."""
    return sessions.list_sessions(
        _read_accounting(spark, data_dir), as_of, longest_first
    )


def acct_sessions_active(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    limit: int = 50,
) -> DataFrame:
    """List the most recent sessions that the console considers active."""
    return sessions.get_active_sessions(_read_accounting(spark, data_dir), as_of, limit)


def acct_session_states(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback_days: Sequence[int] = (4, 30),
) -> DataFrame:
    """Classify sessions as running, ghosted, expired or stopped for each lookback window."""
    return sessions.get_session_states(
        _read_accounting(spark, data_dir), as_of, lookback_days
    )


def acct_sessions_live(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback_days: int = 4,
) -> DataFrame:
    """List recent sessions that are neither stopped nor expired, longest inactive first."""
    return sessions.get_live_sessions(
        _read_accounting(spark, data_dir), as_of, lookback_days
    )


def acct_sessions_open(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the sessions that are using a license."""
    return sessions.get_open_sessions(_read_accounting(spark, data_dir), as_of)


def acct_session_timelines(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    session_id: str | None = None,
    limit: int = 50,
    store: str | None = None,
) -> DataFrame:
    """List the first messages of every session, or of one session, which is fastest with an indexed `store`."""
    if store and session_id is None:
        raise ValueError("A store serves to look up one session; say which.")
    accounting_df = (
        SessionStore(spark, store).messages(_create_session_ids_df(spark, [session_id]))
        if store
        else _read_accounting(spark, data_dir)
    )
    return sessions.build_session_timelines(accounting_df, as_of, session_id, limit)


def session_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    session_ids: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Trace sessions across the logs using an indexed `store`. Defaults to the last session stopped on each day."""
    session_store = SessionStore(
        spark, store or new_scratch_path(spark, "session-store")
    )
    if store is None:
        session_store.catch_up(data_dir)
    accounting_log = session_store.logs[ACCOUNTING_TABLE].records
    session_ids_df = (
        _create_session_ids_df(spark, session_ids)
        if session_ids
        else sessions.get_last_stopped_per_day(accounting_log.read())
    )
    return session_store.trace(session_ids_df).orderBy("acct_session_id", "position")


def _create_session_ids_df(
    spark: SparkSession, session_ids: Sequence[str]
) -> DataFrame:
    if isinstance(session_ids, str):
        raise TypeError("Give session ids as a list, not as one string.")
    return spark.tvf.explode(lit(list(session_ids)))


def acct_session_status_last_day(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=1),
    limit: int = 20,
) -> DataFrame:
    """List the most recent sessions and device restarts of the last day, each with a status symbol."""
    return sessions.get_session_status(
        _read_accounting(spark, data_dir), as_of, lookback, limit
    )


def acct_longest_sessions(
    spark: SparkSession, data_dir: str, *, percent: float = 5
) -> DataFrame:
    """Rank the longest sessions, including ties, with human-readable durations."""
    return sessions.get_longest_sessions(_read_accounting(spark, data_dir), percent)


def acct_counts_by_day(
    spark: SparkSession, data_dir: str, *, grain: str = "day"
) -> DataFrame:
    """Count Starts, Stops and updates over time, to find periods with missing Stops."""
    return messages.count_messages_by_time(_read_accounting(spark, data_dir), grain)


def acct_counts_by_device(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count Starts, Stops and updates per network device, to find misconfigured devices."""
    return messages.count_messages_by_device(
        _read_accounting(spark, data_dir), as_of, lookback
    )


def acct_starts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts per hour."""
    return messages.count_starts_per_hour(_read_accounting(spark, data_dir))


def acct_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounting messages by event type."""
    return messages.count_event_types(_read_accounting(spark, data_dir))


def acct_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """List recent messages with their octet and packet counters."""
    return messages.get_recent_messages(
        _read_accounting(spark, data_dir), as_of, lookback
    )


def acct_stops_today(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    period: str = "day",
    limit: int = 10,
) -> DataFrame:
    """List today's most recently stopped sessions with their termination causes."""
    return messages.get_latest_stops(
        _read_accounting(spark, data_dir), as_of, period, limit
    )


def acct_status_log(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    until: datetime | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """List messages by session with a status symbol, optionally filtered to a time range."""
    return messages.build_status_log(
        filter_by_time_range(_read_accounting(spark, data_dir), since, until, inclusive)
    )


def license_peak_by_day(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute peak concurrent license usage per day."""
    return usage.compute_daily_license_peaks(_read_accounting(spark, data_dir), as_of)


def traffic_by_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily traffic from cumulative counters, handling wraparound."""
    return usage.compute_traffic_per_user_day(_read_accounting(spark, data_dir))


def ip_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the IP address assignment history of each session, so an address can be traced to an endpoint."""
    return usage.build_ip_address_history(_read_accounting(spark, data_dir))


def sessions_with_authentication(
    spark: SparkSession, data_dir: str, *, tolerance: timedelta = timedelta(days=1)
) -> DataFrame:
    """Join each session to the authentication that granted it access, including the policy applied."""
    authentications_df = read_table(spark, data_dir, "radius_authentications")
    return usage.match_sessions_to_authentications(
        _read_accounting(spark, data_dir), authentications_df, tolerance
    )


def cloned_mac_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose MAC address was active on another network device at the same time, suggesting cloning."""
    return incidents.find_cloned_mac_sessions(_read_accounting(spark, data_dir))


def sessions_cut_by_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose missing Stop can be attributed to a restart of their network device."""
    return incidents.find_sessions_ended_by_restart(_read_accounting(spark, data_dir))


def accounting_log_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    view: str = "accounting_log",
) -> DataFrame:
    """Load an extract into the day-partitioned log at `output`, register it as `view`, and summarize each day."""
    daily_log = DailyLog(spark, output or new_scratch_path(spark, "accounting-log"))
    daily_log.load(read_as_stored(spark, data_dir, "radius_accounting"))
    log_df = daily_log.read()
    log_df.createOrReplaceTempView(view)
    return messages.summarize_day_partitions(log_df)


def session_table_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None, extracts: int = 3
) -> DataFrame:
    """Merge new log files into the session table at `output`, in batches by id range, and return the table."""
    output = output or new_scratch_path(spark, "sessions")
    session_table = SessionTable(spark, output)
    for extract in iter_new_extracts(
        spark, data_dir, ACCOUNTING_TABLE, f"{output}/arrivals", extracts
    ):
        session_table.merge(extract.rows)
    sessions_df = (
        session_table.read()
        if session_table.table.exists()
        else build_session_rows(_read_accounting(spark, data_dir))
    )
    return sessions_df.fillna({"session_time": 0})
