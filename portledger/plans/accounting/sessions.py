"""Session reconstruction from accounting messages, grouped by `acct_session_id`.

Session state is derived in two ways. The console reports (`list_sessions`, `get_active_sessions`,
`get_session_states`, `get_session_status`) use the maximum message code, so an interim update takes precedence
over a Stop. The licensing rule (`get_open_sessions`) treats a session with any Stop as closed.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from portledger.functions.periods import older_than, within_lookback
from portledger.functions.times import age_seconds, format_duration, format_time
from portledger.operators.aggregates import build_max_aggregates
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import paginate, get_top_n_with_ties
from portledger.operators.time_ranges import filter_by_lookback
from portledger.plans.accounting.codes import (
    DEVICE_OFF,
    DEVICE_ON,
    EXPIRE_AFTER,
    GHOST_AFTER,
    INTERIM,
    STATUS_SYMBOLS,
    START,
    STOP,
    filter_session_messages,
    get_status_symbol,
)

# Symbols for inactive sessions. The session lists use one; `get_session_states` distinguishes ghosted from expired.
INACTIVE_SYMBOL = "!"
GHOSTED_SYMBOL = "∅"
EXPIRED_SYMBOL = "⛝"
UNKNOWN_SYMBOL = "?"

_DETAIL_COLUMNS = ("mac", "username", "termination", "device_name", "resp_ms")


def aggregate_sessions(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute all per-session report columns in one aggregation. Spark prunes the columns a report doesn't use."""
    code = col("syslog_message_code")
    return messages.groupBy(*extra_keys, "acct_session_id").agg(
        count("*").alias("logs"),
        F.min("timestamp").alias("first_time"),
        F.min(code).alias("code_min"),
        F.min(when(code == START, col("timestamp"))).alias("start_time"),
        F.min(when(code == STOP, col("timestamp"))).alias("stop_time"),
        *build_max_aggregates(
            last_time="timestamp",
            code_max="syslog_message_code",
            session_time="acct_session_time",
            mac="calling_station_id",
            username="username",
            termination="acct_terminate_cause",
            device_name="device_name",
            resp_ms="response_time",
        ),
    )


def _add_display_columns(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            "started": format_time("first_time"),
            "updated": format_time("last_time"),
            "time": coalesce("session_time", lit(0)),
        }
    )


def _exclude_restarts(accounting: DataFrame) -> DataFrame:
    return accounting.where(~col("syslog_message_code").isin(DEVICE_ON, DEVICE_OFF))


def _build_sessions_with_state(accounting: DataFrame, as_of: datetime) -> DataFrame:
    state = (
        when(col("code") == STOP, STATUS_SYMBOLS[STOP])
        .when(older_than("last_time", GHOST_AFTER, as_of), INACTIVE_SYMBOL)
        .when(col("code") == INTERIM, STATUS_SYMBOLS[INTERIM])
        .otherwise(STATUS_SYMBOLS[START])
    )
    sessions = _add_display_columns(aggregate_sessions(_exclude_restarts(accounting)))
    return sessions.withColumnsRenamed({"code_max": "code", "logs": "num"}).withColumn(
        "state", state
    )


def _newest(sessions: DataFrame, limit: int) -> DataFrame:
    return sessions.orderBy(
        desc("first_time"), asc_nulls_last("acct_session_id")
    ).limit(limit)


def list_sessions(
    accounting: DataFrame, as_of: datetime, longest_first: bool = False
) -> DataFrame:
    """Return every session with its state, oldest or longest first.

    The state is started `▷`, interim `⧖`, stopped `□` or inactive for over a day `!`.
    """
    duration_order = [desc("time")] if longest_first else []
    return (
        _build_sessions_with_state(accounting, as_of)
        .orderBy(*duration_order, "first_time", asc_nulls_last("acct_session_id"))
        .select(
            "acct_session_id",
            "state",
            "started",
            "updated",
            "code",
            "num",
            "time",
            *_DETAIL_COLUMNS,
        )
    )


def get_active_sessions(
    accounting: DataFrame, as_of: datetime, limit: int = 50
) -> DataFrame:
    """Return the most recently started sessions whose maximum message code is not Stop.

    Sessions are selected by timestamp and code alone, so the full aggregation runs on only `limit` sessions.
    """
    active_sessions = aggregate_sessions(_exclude_restarts(accounting)).where(
        col("code_max") != STOP
    )
    selected_ids = _newest(active_sessions, limit).select(
        col("acct_session_id").alias("picked")
    )
    selected_messages = accounting.join(
        selected_ids, col("acct_session_id").eqNullSafe(col("picked")), "left_semi"
    )
    latest_sessions = _newest(
        _build_sessions_with_state(selected_messages, as_of), limit
    )
    stopped = col("updated").alias("stopped")
    return latest_sessions.select(
        "acct_session_id",
        "started",
        stopped,
        "code",
        "num",
        "state",
        "time",
        *_DETAIL_COLUMNS,
    )


def get_longest_sessions(accounting: DataFrame, percent: float = 5) -> DataFrame:
    """Return the top `percent` of sessions by duration, including ties, longest first."""
    sessions = _add_display_columns(aggregate_sessions(_exclude_restarts(accounting)))
    durations = sessions.select("acct_session_id", "time", "first_time", "mac")
    return (
        get_top_n_with_ties(durations, "time", percent=percent)
        .select(
            "acct_session_id",
            "place",
            "time",
            format_duration("time").alias("duration"),
            format_time("first_time").alias("started"),
            "mac",
        )
        .orderBy("place", asc_nulls_last("acct_session_id"))
    )


def get_session_states(
    accounting: DataFrame,
    as_of: datetime,
    lookback_days: Sequence[int] = (4,),
    expire_after: timedelta = EXPIRE_AFTER,
) -> DataFrame:
    """Compute session states for each lookback window in a single scan.

    The expired state `⛝` only appears in windows longer than `expire_after`.
    """
    return _compute_session_states(accounting, as_of, lookback_days, expire_after).drop(
        "stop_time"
    )


def _compute_session_states(
    accounting: DataFrame,
    as_of: datetime,
    lookback_days: Sequence[int],
    expire_after: timedelta,
) -> DataFrame:
    matching_lookbacks = [
        when(within_lookback("timestamp", timedelta(days), as_of), days)
        for days in sorted(set(lookback_days))
    ]
    recent_messages = (
        filter_by_lookback(accounting, timedelta(max(lookback_days)), as_of)
        .where(col("syslog_message_code") < DEVICE_ON)
        .withColumn("lookback_days", explode(array(*matching_lookbacks)))
    )
    state = (
        when(col("code_max") == STOP, STATUS_SYMBOLS[STOP])
        .when(older_than("last_time", expire_after, as_of), EXPIRED_SYMBOL)
        .when(older_than("last_time", GHOST_AFTER, as_of), GHOSTED_SYMBOL)
        .otherwise(coalesce(get_status_symbol("code_max"), lit(UNKNOWN_SYMBOL)))
    )
    return _add_display_columns(
        aggregate_sessions(
            recent_messages.dropna(subset="lookback_days"), "lookback_days"
        )
    ).select(
        "lookback_days",
        "acct_session_id",
        "logs",
        state.alias("state"),
        state.isin(
            GHOSTED_SYMBOL, STATUS_SYMBOLS[INTERIM], STATUS_SYMBOLS[START]
        ).alias("active"),
        "started",
        "updated",
        "code_max",
        "session_time",
        "mac",
        "stop_time",
    )


def get_live_sessions(
    accounting: DataFrame, as_of: datetime, lookback_days: int = 4
) -> DataFrame:
    """Return the active rows of `get_session_states` that have no Stop, least recently updated first.

    This order puts the sessions most at risk of being ghosted first. An interim update can arrive days after its
    Stop, so candidates are anti-joined against the Stops of the full log.
    """
    states = _compute_session_states(
        accounting, as_of, [lookback_days], timedelta(lookback_days)
    )
    candidates = states.where(col("active") & col("stop_time").isNull())
    stops = accounting.where(col("syslog_message_code") == STOP).select(
        "acct_session_id"
    )
    stopped_ids = lookup_join(
        stops, candidates.select("acct_session_id"), "acct_session_id", "left_semi"
    ).distinct()
    return (
        candidates.join(stopped_ids, "acct_session_id", "left_anti")
        .drop("lookback_days", "active", "stop_time")
        .fillna({"session_time": 0})
        .orderBy("updated", asc_nulls_last("mac"), asc_nulls_last("acct_session_id"))
    )


def get_session_status(
    accounting: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=1),
    limit: int = 20,
) -> DataFrame:
    """Return the latest sessions in the lookback window with the symbol of their maximum code, including device restarts."""
    sessions = _add_display_columns(
        aggregate_sessions(filter_by_lookback(accounting, lookback, as_of))
    )
    status = coalesce(get_status_symbol("code_max"), lit(UNKNOWN_SYMBOL)).alias(
        "status"
    )
    return _newest(sessions, limit).select(
        "acct_session_id",
        "logs",
        status,
        "started",
        "code_min",
        "code_max",
        "updated",
        "mac",
        "session_time",
    )


def get_open_sessions(accounting: DataFrame, as_of: datetime) -> DataFrame:
    """Return the sessions that hold a license: started, never stopped and not yet expired.

    Candidates come from the last `EXPIRE_AFTER` of messages. Only those are aggregated over the full log to find
    older Starts and Stops.
    """
    messages = filter_session_messages(accounting)
    has_no_stop = col("stop_time").isNull()
    candidates = (
        aggregate_sessions(filter_by_lookback(messages, EXPIRE_AFTER, as_of))
        .where(has_no_stop)
        .select("acct_session_id")
    )
    return (
        aggregate_sessions(
            lookup_join(messages, candidates, "acct_session_id", "left_semi")
        )
        .where(col("start_time").isNotNull() & has_no_stop)
        .select(
            "acct_session_id",
            col("first_time").alias("started"),
            col("last_time").alias("updated"),
            older_than("last_time", GHOST_AFTER, as_of).alias("ghosted"),
            coalesce("session_time", age_seconds("first_time", as_of)).alias(
                "duration"
            ),
            "mac",
            "username",
            "device_name",
        )
    )


def get_last_stopped_per_day(accounting: DataFrame) -> DataFrame:
    """Return the `acct_session_id` of each day's last Stop."""
    stops = filter_session_messages(accounting).where(
        col("syslog_message_code") == STOP
    )
    last_session_id = max_by("acct_session_id", struct("timestamp", "id")).alias(
        "acct_session_id"
    )
    return (
        stops.groupBy(col("timestamp").cast("date"))
        .agg(last_session_id)
        .select("acct_session_id")
    )


def build_session_timelines(
    accounting: DataFrame,
    as_of: datetime,
    session_id: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Return the first `limit` messages of each session, or only of `session_id`, numbered in time order."""
    session_col = col("acct_session_id")
    messages = accounting.where(
        session_col.isNotNull() if session_id is None else session_col == session_id
    )
    state = coalesce(
        get_status_symbol(
            "syslog_message_code",
            {code: STATUS_SYMBOLS[code] for code in (START, STOP, INTERIM)},
        ),
        when(older_than("timestamp", GHOST_AFTER, as_of), INACTIVE_SYMBOL).otherwise(
            STATUS_SYMBOLS[START]
        ),
    )
    return paginate(
        messages, ["timestamp", "id"], limit, keys=["acct_session_id"]
    ).select(
        "acct_session_id",
        col("position").cast("int"),
        state.alias("state"),
        "timestamp",
        col("syslog_message_code").alias("msg_code"),
        col("acct_status_type").alias("status_type"),
        col("acct_session_time").alias("session_time"),
        col("acct_terminate_cause").alias("termination"),
        coalesce("acct_session_time", lit(0)).alias("duration"),
        col("calling_station_id").alias("mac"),
        "username",
        col("device_name").alias("device"),
        col("response_time").alias("resp_ms"),
    )
