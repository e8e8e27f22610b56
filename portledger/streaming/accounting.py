"""Streaming jobs that incrementally update accounting message counts and session states."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from portledger.functions.periods import older_than
from portledger.functions.times import timestamp_literal, truncate
from portledger.operators.shaping import union_by_name
from portledger.plans.accounting.codes import EXPIRE_AFTER, GHOST_AFTER
from portledger.plans.accounting.messages import (
    build_message_count_aggregates,
    build_message_count_rollups,
)
from portledger.session import get_parallelism
from portledger.sources.stored_table import StoredTable
from portledger.streaming.open_sessions import (
    PROGRESS_NAMES,
    STOPPED,
    compute_running_totals,
)
from portledger.streaming.runtime import (
    TriggerConfig,
    get_previous_clock,
    for_each_batch,
    skip_if_stored,
)
from portledger.workspace import create_marker, list_folder, materialize

BUCKETS_PER_TASK = 32

_MESSAGE_COUNTS_SCHEMA = """
    starts bigint, stops bigint, stop_to_start double, interims bigint, interim_to_total double, others bigint,
    total bigint
"""
_EPISODE_KEYS = ["acct_session_id", "episode"]
_STATES_SCHEMA = """
    acct_session_id string, episode bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, events bigint,
    progress bigint, state string, clock timestamp_ntz
"""


class MessageCounts:
    """Message counts by type and period. Each batch is merged into the stored counts, so no other state is needed.

    If `lateness` is set, a period closes once a previous batch has seen a period starting more than `lateness` after
    it. Its counts are then final, and any further rows for it go to the `late` table. Counted and late rows add up
    to the input, and the `batches` table records both totals for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grain: str = "hour",
        lateness: timedelta | None = None,
    ):
        self.folder = folder
        self.grain = grain
        self.lateness = lateness
        self.table = StoredTable(
            spark,
            f"{folder}/counts",
            [grain],
            f"{grain} timestamp_ntz, {_MESSAGE_COUNTS_SCHEMA}",
        )
        self.late = StoredTable(spark, f"{folder}/late", partition_by="timestamp")
        self.batches = StoredTable(
            spark,
            f"{folder}/batches",
            schema="batch bigint, counted bigint, late bigint",
        )

    def start(self, accounting_df: DataFrame, trigger: TriggerConfig) -> StreamingQuery:
        """Start or resume the streaming query that counts accounting messages."""
        return for_each_batch(accounting_df, self._apply, self.folder, trigger)

    def read(self) -> DataFrame:
        """Return the current counts per period."""
        return self.table.read()

    def _apply(self, label: str, batch_df: DataFrame) -> None:
        if skip_if_stored(self.table, label, batch_df):
            return
        period = truncate("timestamp", self.grain)
        if self.lateness is not None:
            batch_df = self._without_late(label, materialize(batch_df), period)
        counts_df = materialize(
            batch_df.groupBy(period.alias(self.grain)).agg(
                *build_message_count_aggregates()
            )
        )
        stored_df = self.table.read(matching=counts_df.select(self.grain))
        self.table.commit(
            label,
            union_by_name([counts_df, stored_df])
            .groupBy(self.grain)
            .agg(*build_message_count_rollups()),
        )

    def _without_late(
        self, label: str, batch_df: DataFrame, period: Column
    ) -> DataFrame:
        latest_period = self.table.read().agg(F.max(self.grain)).first()[0]
        is_late = (
            older_than(period, self.lateness, latest_period)
            if latest_period
            else lit(False)
        )
        batch_id = lit(int(label)).cast("bigint").alias("batch")
        self.late.commit(label, batch_df.where(is_late).select("*", batch_id))
        metrics_df = batch_df.agg(
            batch_id,
            count_if(~is_late).alias("counted"),
            count_if(is_late).alias("late"),
        )
        self.batches.commit(label, metrics_df)
        return batch_df.where(~is_late)


class SessionStates:
    """Track the state of each session: started, interim, stopped, ghosted or expired.

    The clock is the maximum event time seen so far. Spark's state store holds only open sessions. Each batch upserts
    the sessions that received messages and the idle sessions whose state changed as the clock advanced. A session
    that receives a message after eviction from the state store gets a new episode row, which is merged with its
    earlier rows on read, so no batch has to scan the full history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = StoredTable(
            spark, f"{folder}/states", _EPISODE_KEYS, _STATES_SCHEMA, "last_seen"
        )

    def start(self, accounting_df: DataFrame, trigger: TriggerConfig) -> StreamingQuery:
        """Start or resume the streaming query that tracks session states."""
        totals_df = compute_running_totals(
            accounting_df, self._buckets(accounting_df.sparkSession)
        )
        return for_each_batch(totals_df, self._apply, self.folder, trigger)

    def read(self) -> DataFrame:
        """Return the current state of each session."""
        progress = F.max("progress")
        latest_state = max_by("state", "last_seen")
        is_timed_out = (progress != STOPPED) & ~latest_state.isin(*PROGRESS_NAMES)
        return (
            self.table.read()
            .groupBy("acct_session_id")
            .agg(
                when(is_timed_out, latest_state)
                .otherwise(_progress_name(progress))
                .alias("state"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("events").alias("events"),
            )
        )

    def _buckets(self, spark: SparkSession) -> int:
        """Return the state bucket count, persisted on first start so sessions keep their bucket on any cluster."""
        stored_counts = [
            int(name)
            for name in list_folder(spark, f"{self.folder}/buckets")
            if name.isdigit()
        ]
        num_buckets = (
            stored_counts[0]
            if stored_counts
            else BUCKETS_PER_TASK * get_parallelism(spark)
        )
        if not stored_counts:
            create_marker(spark, f"{self.folder}/buckets/{num_buckets}")
        return num_buckets

    def _apply(self, label: str, batch_df: DataFrame) -> None:
        if skip_if_stored(self.table, label, batch_df):
            return
        changed_df = materialize(batch_df)
        max_event_time = changed_df.agg(F.max("last_seen")).first()[0]
        if max_event_time is None:
            return
        previous_clock = get_previous_clock(self.table, label)
        clock = max(max_event_time, previous_clock or datetime.min)
        if previous_clock and clock > previous_clock:
            changed_df = changed_df.unionByName(
                self._aged(previous_clock, clock).join(
                    changed_df, _EPISODE_KEYS, "left_anti"
                )
            )
        self.table.commit(
            label,
            changed_df.withColumns(
                {"state": _session_state_at(clock), "clock": timestamp_literal(clock)}
            ),
        )

    def _aged(self, previous_clock: datetime, clock: datetime) -> DataFrame:
        """Return the stored sessions that crossed an inactivity timeout between `previous_clock` and `clock`.

        State timers are unsuitable here: they have millisecond precision and fire one batch after the clock advances.
        """
        timeouts = (GHOST_AFTER, EXPIRE_AFTER)
        candidates_df = union_by_name(
            self.table.read_versions(previous_clock - timeout, clock - timeout)
            for timeout in timeouts
        )
        episode_keys_df = (
            candidates_df.where(col("progress") != STOPPED)
            .select(*_EPISODE_KEYS)
            .distinct()
        )
        current_df = self.table.read(
            matching=episode_keys_df, since=previous_clock - EXPIRE_AFTER
        )
        return current_df.where(_session_state_at(clock) != col("state")).drop(
            "state", "clock"
        )


def _session_state_at(clock: datetime) -> Column:
    is_open = col("progress") != STOPPED
    return (
        when(is_open & older_than("last_seen", EXPIRE_AFTER, clock), "expired")
        .when(is_open & older_than("last_seen", GHOST_AFTER, clock), "ghosted")
        .otherwise(_progress_name(col("progress")))
    )


def _progress_name(progress: Column) -> Column:
    return lit(list(PROGRESS_NAMES))[progress]
