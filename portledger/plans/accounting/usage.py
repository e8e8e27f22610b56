"""Session usage reports: licenses, traffic, IP address history and matching authentications."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from portledger.functions import mac
from portledger.functions.times import timestamp_literal, truncate
from portledger.operators.joins import as_of_join
from portledger.operators.ordered import build_ordered_groups
from portledger.operators.ranking import get_earliest_per_key
from portledger.plans.accounting.codes import (
    EXPIRE_AFTER,
    START,
    filter_session_messages,
)
from portledger.plans.accounting.sessions import aggregate_sessions
from portledger.workspace import materialize

# Octet counters are 32-bit and wrap around to zero on overflow.
COUNTER_MODULUS = 2**32
COUNTER_COLUMNS = ("acct_input_octets", "acct_output_octets")
READING_ORDER = ("acct_session_time", "timestamp", "id")


def compute_daily_license_peaks(accounting: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each day's peak concurrent license count and when it was first reached, through the day of `as_of`.

    A session holds a license from its first Start until its first Stop or, without one, until it expires. Changes
    in the count are rolled up by minute and then by day, so each window sorts only pre-aggregated rows or a single
    minute of changes.
    """
    cutoff = timestamp_literal(
        datetime.combine(as_of.date() + timedelta(days=1), time.min)
    )
    license_intervals = aggregate_sessions(filter_session_messages(accounting)).select(
        "start_time",
        coalesce("stop_time", col("last_time") + EXPIRE_AFTER).alias("end_time"),
    )
    changes = (
        license_intervals.where(col("end_time") > col("start_time"))
        .select(
            stack(lit(2), "start_time", lit(1), "end_time", lit(-1)).alias(
                "first_at", "net"
            )
        )
        .where(col("first_at") < cutoff)
        .groupBy("first_at")
        .agg(F.sum("net").alias("net"))
        .withColumns({"rise": col("net"), "rise_at": col("first_at")})
    )
    daily_changes = _roll_up_changes(_roll_up_changes(changes, "minute"), "day")

    day_window = Window.orderBy("period")
    fill_until = date_sub(
        coalesce(lead("period").over(day_window), cutoff).cast("date"), 1
    )
    all_days = daily_changes.withColumns(
        {"closing": F.sum("net").over(day_window), "until": fill_until}
    ).withColumn("day", explode(sequence(col("period").cast("date"), "until")))
    midnight = col("day").cast("timestamp_ntz")
    has_changes = midnight == col("period")
    opening_count = col("closing") - when(has_changes, col("net")).otherwise(0)
    # If the count changes exactly at midnight, the opening count never applies to this day and cannot be its peak.
    peaks_at_change = has_changes & ((col("rise") > 0) | (col("first_at") == midnight))
    return all_days.select(
        "day",
        (opening_count + when(peaks_at_change, col("rise")).otherwise(0)).alias("peak"),
        when(peaks_at_change, col("rise_at")).otherwise(midnight).alias("peak_at"),
    ).orderBy("day")


def _roll_up_changes(changes: DataFrame, grain: str) -> DataFrame:
    """Roll up changes to `grain`. Each row has a `net` change and a peak increase `rise`, first reached at `rise_at`."""
    running_window = (
        Window.partitionBy("period")
        .orderBy("first_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        changes.withColumn("period", truncate("first_at", grain))
        .withColumn(
            "rise", F.sum("net").over(running_window) - col("net") + col("rise")
        )
        .groupBy("period")
        .agg(
            F.min("first_at").alias("first_at"),
            F.sum("net").alias("net"),
            F.max("rise").alias("rise"),
            min_by("rise_at", struct(-col("rise"), "rise_at")).alias("rise_at"),
        )
    )


def compute_counter_delta(current: Column, previous: Column) -> Column:
    """Return an octet counter's increase since `previous` (zero if null), treating a decrease as a wraparound."""
    delta = current - coalesce(previous, lit(0))
    return when(delta < 0, delta + COUNTER_MODULUS).otherwise(delta)


def compute_traffic_per_user_day(accounting: DataFrame) -> DataFrame:
    """Compute octets per user and day from the deltas between each session's consecutive counter readings."""
    readings = accounting.select(
        "acct_session_id", *READING_ORDER, *COUNTER_COLUMNS, "username"
    )
    for required_col in ("acct_session_id", "acct_session_time", *COUNTER_COLUMNS):
        readings = readings.where(col(required_col).isNotNull())
    session_groups = build_ordered_groups(
        materialize(readings.distinct()), ["acct_session_id"], READING_ORDER
    )
    lagged_readings = session_groups.previous("before", struct(*COUNTER_COLUMNS))

    def sum_deltas(counter_col: str) -> Column:
        return F.sum(
            compute_counter_delta(col(counter_col), col("before")[counter_col])
        )

    return (
        lagged_readings.result()
        .groupBy("username", col("timestamp").cast("date").alias("day"))
        .agg(
            sum_deltas("acct_input_octets").alias("octets_in"),
            sum_deltas("acct_output_octets").alias("octets_out"),
            count_distinct("acct_session_id").alias("sessions"),
        )
    )


def build_ip_address_history(accounting: DataFrame) -> DataFrame:
    """Return the intervals during which each session's IP address was unchanged, numbered in time order."""
    ip_events = accounting.where(
        col("acct_session_id").isNotNull() & col("framed_ip_address").isNotNull()
    ).select(
        "acct_session_id",
        "timestamp",
        "id",
        col("framed_ip_address").alias("ip"),
        "calling_station_id",
    )
    ip_changed = ~col("ip").eqNullSafe(col("ip_before"))
    numbered = (
        build_ordered_groups(
            materialize(ip_events.distinct()), ["acct_session_id"], ["timestamp", "id"]
        )
        .previous("ip_before", col("ip"))
        .running_sum("own_stretch", ip_changed.cast("int"))
        .result()
    )
    # Explode the first row of each interval into the previous interval too, to supply that interval's `replaced_at`.
    interval_id = col("own_stretch").cast("int")
    target_intervals = when(
        ip_changed & (interval_id > 1), array(interval_id - 1, interval_id)
    ).otherwise(array(interval_id))
    is_in_interval = col("stretch") == interval_id
    return (
        numbered.withColumn("stretch", explode(target_intervals))
        .groupBy("acct_session_id", "stretch")
        .agg(
            F.max(when(is_in_interval, col("ip"))).alias("ip"),
            F.min("timestamp").alias("first_seen"),
            F.max(when(is_in_interval, col("timestamp"))).alias("last_seen"),
            F.max(when(~is_in_interval, col("timestamp"))).alias("replaced_at"),
            count_if(is_in_interval).alias("events"),
            F.max(when(is_in_interval, col("calling_station_id"))).alias("mac"),
        )
    )


def match_sessions_to_authentications(
    accounting: DataFrame,
    authentications: DataFrame,
    tolerance: timedelta = timedelta(days=1),
) -> DataFrame:
    """As-of join each session's first Start to its endpoint's latest passed authentication, at most `tolerance` earlier."""
    starts = accounting.where(
        (col("syslog_message_code") == START) & col("acct_session_id").isNotNull()
    ).select(
        "acct_session_id",
        col("timestamp").alias("started"),
        "id",
        mac.normalize("calling_station_id").alias("mac"),
    )
    first_starts = get_earliest_per_key(
        starts, ["acct_session_id"], ["started", "id"]
    ).drop("id")
    passed_auths = authentications.where(col("passed") == "Pass").select(
        mac.normalize("calling_station_id").alias("mac"),
        col("id").alias("auth_id"),
        col("timestamp").alias("auth_time"),
        "username",
        "policy_set_name",
        "authorization_profiles",
        "security_group",
    )
    return as_of_join(
        first_starts, passed_auths, "mac", "started", "auth_time", "auth_id", tolerance
    )
