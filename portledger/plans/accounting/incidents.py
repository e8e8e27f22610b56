"""Detection of anomalous sessions: those ended by a device restart, and those with a possibly cloned MAC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    stack,
    when,
)

from portledger.functions import mac
from portledger.operators.joins import as_of_join, lookup_join
from portledger.operators.ordered import build_ordered_groups
from portledger.operators.shaping import union_by_name
from portledger.plans.accounting.codes import (
    DEVICE_OFF,
    DEVICE_ON,
    EXPIRE_AFTER,
    filter_session_messages,
)
from portledger.plans.accounting.sessions import aggregate_sessions
from portledger.workspace import materialize

_DEVICE_KEY = "nas_ip_address"
_SESSION_KEYS = ["mac", _DEVICE_KEY, "acct_session_id"]


def find_sessions_ended_by_restart(accounting_df: DataFrame) -> DataFrame:
    """Match each session without a Stop to the first restart of its device between its last message and expiry."""
    messages_df = accounting_df.where(col(_DEVICE_KEY).isNotNull())
    unstopped_df = aggregate_sessions(
        filter_session_messages(messages_df), _DEVICE_KEY
    ).where(col("stop_time").isNull())
    seen_cols = [
        col(f"{prefix}_time").alias(f"{prefix}_seen") for prefix in ("first", "last")
    ]
    sessions_df = unstopped_df.select(_DEVICE_KEY, "acct_session_id", "mac", *seen_cols)
    restarts_df = messages_df.where(
        col("syslog_message_code").isin(DEVICE_ON, DEVICE_OFF)
    ).select(
        _DEVICE_KEY,
        col("id").alias("restart_id"),
        col("timestamp").alias("restart_at"),
        col("syslog_message_code").alias("restart_code"),
    )
    matched_df = as_of_join(
        sessions_df,
        restarts_df,
        _DEVICE_KEY,
        "last_seen",
        "restart_at",
        "restart_id",
        EXPIRE_AFTER,
        forward=True,
    )
    return matched_df.where(col("restart_id").isNotNull())


def find_cloned_mac_sessions(accounting_df: DataFrame) -> DataFrame:
    """Return sessions that overlap in time with sessions of the same MAC on other devices.

    `clashes` counts the overlapping sessions, `other_devices` counts their devices, and `first_clash` is when the
    first overlap begins. To avoid a self-join, these are derived from running counts over each MAC's timeline. The
    `stretch` column indexes active intervals: periods in which one device continuously has a session for the MAC.
    """
    timeline_df = materialize(
        _build_event_timeline(_get_multi_device_sessions(accounting_df))
    )

    def value_at_step(step: int, value: Column | str) -> Column:
        return F.max(
            when(col("step") == step, col(value) if isinstance(value, str) else value)
        )

    overlapping_df = materialize(
        timeline_df.groupBy(*_SESSION_KEYS)
        .agg(
            value_at_step(1, "time").alias("started"),
            value_at_step(-1, "time").alias("ended"),
            (
                value_at_step(-1, "others_started") - value_at_step(1, "others_ended")
            ).alias("clashes"),
            value_at_step(1, col("opened") - col("closed") - 1).alias(
                "devices_at_start"
            ),
            value_at_step(1, "opened").alias("stretch"),
            value_at_step(-1, "opened").alias("stretch_after"),
        )
        .where(col("clashes") > 0)
    )
    intervals_df = timeline_df.where("opens").select(
        "mac", (col("opened") - 1).alias("stretch"), "time", "idle_since"
    )
    return (
        lookup_join(overlapping_df, intervals_df, ["mac", "stretch"])
        .join(
            _count_newly_active_devices(overlapping_df, intervals_df),
            _SESSION_KEYS,
            "left",
        )
        .select(
            *_SESSION_KEYS,
            "started",
            "ended",
            "clashes",
            (col("devices_at_start") + coalesce("arrivals", lit(0))).alias(
                "other_devices"
            ),
            when(col("devices_at_start") > 0, col("started"))
            .otherwise(col("time"))
            .alias("first_clash"),
        )
    )


def _get_multi_device_sessions(accounting_df: DataFrame) -> DataFrame:
    """Return the sessions of nonzero duration, for MACs that have such sessions on more than one device."""
    messages_df = filter_session_messages(accounting_df).where(
        col(_DEVICE_KEY).isNotNull()
    )
    sessions_df = materialize(
        messages_df.withColumn("mac", mac.normalize_if_valid("calling_station_id"))
        .groupBy(*_SESSION_KEYS)
        .agg(F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"))
        .where(col("mac").isNotNull() & (col("started") < col("ended")))
    )
    multi_device_macs_df = (
        sessions_df.select("mac", _DEVICE_KEY)
        .distinct()
        .groupBy("mac")
        .count()
        .where(col("count") > 1)
    )
    return lookup_join(sessions_df, multi_device_macs_df, "mac", "left_semi")


def _build_event_timeline(sessions_df: DataFrame) -> DataFrame:
    """Return session start (`step` 1) and end (-1) events with running counts. Ends sort first on timestamp ties."""
    events_df = sessions_df.select(
        *_SESSION_KEYS,
        stack(lit(2), "started", lit(1), "ended", lit(-1)).alias("time", "step"),
    )
    start_flag = (col("step") == 1).cast("int")
    end_flag = (col("step") == -1).cast("int")
    active_count = col("own_started") - col("own_ended")
    per_device_df = materialize(
        build_ordered_groups(
            materialize(events_df),
            ["mac", _DEVICE_KEY],
            ["time", "step", "acct_session_id"],
        )
        .running_sums(own_started=start_flag, own_ended=end_flag)
        .previous("idle_since", col("time"))
        .result()
        .withColumns(
            {
                "opens": (col("step") == 1) & (active_count == 1),
                "closes": active_count == 0,
            }
        )
    )
    return (
        build_ordered_groups(
            per_device_df, ["mac"], ["time", "step", _DEVICE_KEY, "acct_session_id"]
        )
        .running_sums(
            started=start_flag,
            ended=end_flag,
            opened=col("opens").cast("int"),
            closed=col("closes").cast("int"),
        )
        .result()
        .withColumns(
            {
                f"others_{count_col}": col(count_col) - col(f"own_{count_col}")
                for count_col in ("started", "ended")
            }
        )
        .drop("started", "ended", "own_started", "own_ended", "closes")
    )


def _count_newly_active_devices(
    sessions_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Count, per session, the active intervals that start during it on a device idle since the session began.

    Each session's range of interval indexes is decomposed into a few segment tree nodes. Within a node, one running
    count ordered by `idle_since` answers the range queries of all sessions.
    """
    max_range_length = (
        sessions_df.agg(F.max(col("stretch_after") - col("stretch"))).first()[0] or 1
    )
    node_widths = explode(
        lit([2**level for level in range(max_range_length.bit_length())])
    )

    def node_index(interval_index: Column) -> Column:
        return call_function("div", interval_index, col("width"))

    low = node_index(col("stretch") + col("width") - 1)
    high = node_index(col("stretch_after"))
    boundary_nodes = array_compact(
        array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    )
    queries_df = (
        sessions_df.withColumn("width", node_widths)
        .where(low < high)
        .select(
            *_SESSION_KEYS,
            "width",
            explode(boundary_nodes).alias("node"),
            col("started").alias("time"),
        )
    )
    # Interval rows get a null device in the union, so they sort before query rows with the same timestamp.
    interval_nodes_df = intervals_df.withColumn("width", node_widths).select(
        "mac",
        "width",
        node_index(col("stretch")).alias("node"),
        col("idle_since").alias("time"),
    )
    node_groups = build_ordered_groups(
        materialize(union_by_name([queries_df, interval_nodes_df])),
        ["mac", "width", "node"],
        ["time", *_SESSION_KEYS[1:]],
    )
    idle_counts_df = node_groups.running_sum(
        "idle", col(_DEVICE_KEY).isNull().cast("int")
    ).result()
    return (
        idle_counts_df.where(col(_DEVICE_KEY).isNotNull())
        .groupBy(*_SESSION_KEYS)
        .agg(F.sum("idle").alias("arrivals"))
    )
