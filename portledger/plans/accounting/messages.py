"""Counts and listings of accounting messages. Input rows are not deduplicated."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from portledger.functions.numbers import ratio
from portledger.functions.times import format_time, truncate
from portledger.operators.time_ranges import filter_by_lookback, filter_by_period
from portledger.plans.accounting.codes import INTERIM, get_status_symbol
from portledger.plans.accounting.sessions import UNKNOWN_SYMBOL


def build_message_count_aggregates() -> list[Column]:
    """Build aggregate expressions for message counts and ratios by status type.

    A `stop_to_start` below 1 indicates lost Stops, and a high `interim_to_total` indicates frequent device updates.
    """
    status_counts = [
        count_if(col("acct_status_type") == status)
        for status in ("Start", "Stop", "Interim-Update")
    ]
    return _mix(
        *status_counts, count_if(col("syslog_message_code") > INTERIM), count("*")
    )


def build_message_count_rollups() -> list[Column]:
    """Build aggregate expressions that roll up rows computed with `build_message_count_aggregates`."""
    return _mix(*map(F.sum, ("starts", "stops", "interims", "others", "total")))


def _mix(
    starts: Column, stops: Column, interims: Column, others: Column, total: Column
) -> list[Column]:
    return [
        starts.alias("starts"),
        stops.alias("stops"),
        coalesce(ratio(stops, starts), lit(0.0)).alias("stop_to_start"),
        interims.alias("interims"),
        ratio(interims, total).alias("interim_to_total"),
        others.alias("others"),
        total.alias("total"),
    ]


def count_messages_by_time(accounting: DataFrame, grain: str = "day") -> DataFrame:
    """Count messages by status per day, hour, minute or second, oldest first. The first column is named after the grain."""
    counts = accounting.groupBy(truncate("timestamp", grain).alias(grain)).agg(
        *build_message_count_aggregates()
    )
    return counts.withColumn(grain, format_time(grain, grain)).orderBy(grain)


def count_messages_by_device(
    accounting: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count messages by status per network device within the lookback window, ordered by Start count descending."""
    device_keys = ["nas_ip_address", "device_name"]
    recent_messages = filter_by_lookback(accounting, lookback, as_of)
    return (
        recent_messages.groupBy(*device_keys)
        .agg(*build_message_count_aggregates())
        .orderBy(desc("starts"), *device_keys)
    )


def count_starts_per_hour(accounting: DataFrame) -> DataFrame:
    """Count Start messages per clock hour, omitting hours with none."""
    return (
        accounting.where(col("acct_status_type") == "Start")
        .groupBy(truncate("timestamp", "hour").alias("hour"))
        .agg(count("*").alias("starts"))
        .withColumn("hour", format_time("hour"))
        .orderBy("hour")
    )


def summarize_day_partitions(daily_log: DataFrame) -> DataFrame:
    """Return the record count, session count and time range of each `day` partition of a stored log."""
    return (
        daily_log.groupBy("day")
        .agg(
            count("*").alias("records"),
            count_distinct("acct_session_id").alias("sessions"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .orderBy("day")
    )


def count_event_types(accounting: DataFrame) -> DataFrame:
    """Count messages per message code and include the code's status type."""
    # A max over a string column forces a sort-based aggregation, so pre-aggregate the log to a few rows first.
    status_counts = accounting.groupBy(
        col("syslog_message_code").alias("code"), "acct_status_type"
    ).count()
    return (
        status_counts.groupBy("code")
        .agg(
            F.sum("count").alias("total"),
            F.max("acct_status_type").alias("status_type"),
        )
        .orderBy(asc_nulls_last("code"))
    )


def _build_common_columns() -> list[Column]:
    return [
        format_time("timestamp").alias("timestamp"),
        col("acct_session_id").alias("session_id"),
        col("acct_status_type").alias("status"),
        col("syslog_message_code").alias("code"),
        col("acct_session_time").alias("duration"),
    ]


def get_recent_messages(
    accounting: DataFrame, as_of: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return the messages in the lookback window with their traffic counters, oldest first."""
    return (
        filter_by_lookback(accounting, lookback, as_of)
        .orderBy("timestamp", "id")
        .select(
            *_build_common_columns(),
            col("acct_input_octets").alias("oct_in"),
            col("acct_output_octets").alias("oct_out"),
            col("acct_input_packets").alias("pack_in"),
            col("acct_output_packets").alias("pack_out"),
            col("acct_terminate_cause").alias("termination"),
            col("calling_station_id").alias("mac"),
            "username",
            "device_name",
        )
    )


def get_latest_stops(
    accounting: DataFrame, as_of: datetime, period: str = "day", limit: int = 10
) -> DataFrame:
    """Return the latest Stops and their termination causes in the day, hour, minute or second containing `as_of`."""
    return (
        filter_by_period(accounting, period, as_of)
        .where(col("acct_status_type") == "Stop")
        .orderBy(desc("timestamp"), desc("id"))
        .limit(limit)
        .select(
            *_build_common_columns(),
            "calling_station_id",
            "username",
            col("acct_terminate_cause").alias("termination"),
            "device_name",
        )
    )


def build_status_log(accounting: DataFrame) -> DataFrame:
    """Return every message with its status symbol, ordered by session and timestamp."""
    return accounting.orderBy(
        asc_nulls_last("acct_session_id"), "timestamp", "id"
    ).select(
        format_time("timestamp").alias("timestamp"),
        col("acct_session_id").alias("session_id"),
        coalesce(get_status_symbol("syslog_message_code"), lit(UNKNOWN_SYMBOL)).alias(
            "status"
        ),
        col("syslog_message_code").alias("code"),
        col("acct_status_type").alias("type"),
        col("acct_session_time").alias("time"),
        col("calling_station_id").alias("mac"),
    )
