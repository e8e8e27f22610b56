"""Track when sessions become ghost sessions, expire and resume activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from portledger.functions.periods import between, older_than
from portledger.functions.times import timestamp_literal
from portledger.operators.shaping import union_by_name
from portledger.plans.accounting.codes import (
    EXPIRE_AFTER,
    GHOST_AFTER,
    STOP,
    filter_session_messages,
)
from portledger.sources.stored_table import StoredTable
from portledger.streaming.runtime import (
    TriggerConfig,
    get_previous_clock,
    for_each_batch,
    skip_if_stored,
)
from portledger.workspace import materialize

_SESSION_KEY = "acct_session_id"
_TIMEOUT_THRESHOLDS = (GHOST_AFTER, EXPIRE_AFTER)
_OPEN_SCHEMA = f"{_SESSION_KEY} string, last_seen timestamp_ntz"
_TIMEOUTS_SCHEMA = f"""
    {_SESSION_KEY} string, silent_since timestamp_ntz, ghosted_at timestamp_ntz, expired_at timestamp_ntz,
    heard_again timestamp_ntz
"""


def aggregate_active_days(accounting_df: DataFrame) -> DataFrame:
    """Aggregate messages by session and `day` into `first_seen`, `last_seen` and the earliest Stop time.

    An inactivity gap longer than a day cannot fall within a single day, so only these aggregates need to be stored.
    """
    timestamp = col("timestamp")
    return (
        filter_session_messages(accounting_df)
        .groupBy(_SESSION_KEY, timestamp.cast("date").alias("day"))
        .agg(
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
            F.min(when(col("syslog_message_code") == STOP, timestamp)).alias(
                "stopped_at"
            ),
        )
    )


def find_inactivity_gaps(days: DataFrame) -> DataFrame:
    """Return the gap, from `last_seen` to `heard_again`, that follows each active day before a session's Stop.

    `days` comes from `aggregate_active_days` and may contain several partial aggregates for the same day. Each window
    partition holds one row per day, regardless of how many messages the session has.
    """
    daily_df = days.groupBy(_SESSION_KEY, "day").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("stopped_at").alias("stop"),
    )
    session_window = Window.partitionBy(_SESSION_KEY).orderBy("day")
    window_columns = {
        "heard_again": lead("first_seen").over(session_window),
        "stop": F.min("stop").over(session_window),
    }
    return (
        daily_df.withColumns(window_columns)
        .where(col("stop").isNull())
        .select(_SESSION_KEY, "last_seen", "heard_again")
    )


def detect_timeouts(gaps_df: DataFrame, clock: datetime) -> DataFrame:
    """Return a timeout for each inactivity gap longer than `GHOST_AFTER`. An ongoing gap is measured up to `clock`."""
    gap_start = col("last_seen")
    gap_end = coalesce("heard_again", timestamp_literal(clock))
    return gaps_df.where(gap_end > gap_start + GHOST_AFTER).select(
        _SESSION_KEY,
        gap_start.alias("silent_since"),
        (gap_start + GHOST_AFTER).alias("ghosted_at"),
        when(gap_end > gap_start + EXPIRE_AFTER, gap_start + EXPIRE_AFTER).alias(
            "expired_at"
        ),
        "heard_again",
    )


class SessionTimeouts:
    """Incrementally maintains a table of session timeouts from a stream. The clock is the latest message time seen.

    The `open` table is the running state: sessions that have neither stopped nor expired. It is partitioned by the date
    of `last_seen`, so sessions due to time out are found without a full scan. Each batch recomputes the timeouts of
    those sessions and of the sessions it has messages for. It uses their stored `days` aggregates, so a late row can
    shorten, split or retract an inactivity gap long after its session was evicted from state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.days = StoredTable(spark, f"{folder}/days", partition_by=_SESSION_KEY)
        self.open = StoredTable(
            spark, f"{folder}/open", [_SESSION_KEY], _OPEN_SCHEMA, "last_seen"
        )
        self.table = StoredTable(
            spark, f"{folder}/timeouts", [_SESSION_KEY], _TIMEOUTS_SCHEMA, _SESSION_KEY
        )

    def start(
        self, accounting_df: DataFrame, trigger_config: TriggerConfig
    ) -> StreamingQuery:
        """Start or resume processing a stream of accounting messages."""
        return for_each_batch(accounting_df, self._apply, self.folder, trigger_config)

    def read(self) -> DataFrame:
        """Return the timeouts detected so far."""
        return self.table.read()

    def _apply(self, label: str, batch_df: DataFrame) -> None:
        """Process one micro-batch. State is committed last, so a replay after a failure finds the same sessions due."""
        if skip_if_stored(self.open, label, batch_df):
            return
        active_days_df = materialize(aggregate_active_days(batch_df))
        max_timestamp = active_days_df.agg(F.max("last_seen")).first()[0]
        if max_timestamp is None:
            return
        previous_clock = get_previous_clock(self.days, label) or max_timestamp
        clock = max(max_timestamp, previous_clock)
        self.days.commit(
            label, active_days_df.withColumn("clock", timestamp_literal(clock))
        )

        affected_open_df = materialize(
            self._heard_or_due(
                active_days_df.select(_SESSION_KEY), previous_clock, clock
            )
        )
        session_keys_df = materialize(
            union_by_name([active_days_df, affected_open_df])
            .select(_SESSION_KEY)
            .distinct()
        )
        gaps_df = materialize(
            find_inactivity_gaps(self.days.read(matching=session_keys_df))
        )
        self.table.commit(
            label,
            detect_timeouts(gaps_df, clock),
            removed=self.table.read(matching=session_keys_df).select(_SESSION_KEY),
        )
        is_open = col("heard_again").isNull() & ~older_than(
            "last_seen", EXPIRE_AFTER, clock
        )
        self.open.commit(
            label,
            gaps_df.where(is_open).select(*affected_open_df.columns),
            removed=affected_open_df,
        )

    def _heard_or_due(
        self, active_keys_df: DataFrame, previous_clock: datetime, clock: datetime
    ) -> DataFrame:
        """Return open sessions that are in `active_keys_df` or crossed a timeout threshold between the two clocks."""
        if not self.open.exists():
            return self.open.read()
        time_ranges = [
            (previous_clock - threshold, clock - threshold)
            for threshold in _TIMEOUT_THRESHOLDS
        ]
        candidates_df = union_by_name(
            [
                active_keys_df.withColumn("heard", lit(True)),
                *(self.open.read_versions(*bounds) for bounds in time_ranges),
            ]
        )
        candidates_df = materialize(
            candidates_df.groupBy(_SESSION_KEY).agg(F.max("heard").alias("heard"))
        )
        current_df = self.open.read(
            matching=candidates_df.select(_SESSION_KEY),
            since=previous_clock - EXPIRE_AFTER,
        )
        becomes_ghost, expires = (
            between("last_seen", *bounds) for bounds in time_ranges
        )
        return (
            current_df.join(candidates_df, _SESSION_KEY)
            .where(col("heard") | becomes_ghost | expires)
            .drop("heard")
        )
