"""Detect bursts of failed authentications: runs of an endpoint's failures that are at most `MAX_GAP` apart."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from portledger.functions import ColumnOrName, column
from portledger.functions.numbers import int_divide
from portledger.functions.times import to_whole_seconds
from portledger.operators.joins import lookup_join
from portledger.plans.authentication.outcomes import FAIL
from portledger.sources.stored_table import StoredTable
from portledger.streaming.runtime import TriggerConfig, for_each_batch, commit_once
from portledger.workspace import materialize

MAX_GAP = timedelta(minutes=5)
MIN_FAILURES = 5

_SCHEMA = "mac string, first_failed timestamp_ntz, last_failed timestamp_ntz, failures bigint, usernames bigint"
_ENDPOINT_DAY_KEYS = ["mac", "day"]
_SPAN_COLUMNS = ("first_failed", "last_failed")


def filter_failures(authentications_df: DataFrame) -> DataFrame:
    """Return the failed authentication attempts that have an endpoint MAC address."""
    failed_df = authentications_df.where(
        (col("passed") == FAIL) & col("calling_station_id").isNotNull()
    )
    return failed_df.select(
        col("calling_station_id").alias("mac"), "id", "timestamp", "username"
    )


def detect_bursts(failures_df: DataFrame, having: DataFrame | None = None) -> DataFrame:
    """Sessionize deduplicated failures into bursts. If `having` is given, keep only bursts containing one of its rows.

    Failures are grouped into time buckets of length `MAX_GAP`, so all failures in a bucket belong to the same run.
    Runs are then computed over buckets, of which an endpoint has at most 288 per day regardless of its failure rate.
    """
    time_bucket = int_divide(to_whole_seconds("timestamp"), MAX_GAP.seconds).alias(
        "cell"
    )
    span_aggs = [
        F.min("first_failed").alias("first_failed"),
        F.max("last_failed").alias("last_failed"),
    ]
    flagged_df = failures_df.withColumn("wanted", lit(having is None))
    flagged_df = (
        flagged_df
        if having is None
        else flagged_df.unionByName(having.withColumn("wanted", lit(True)))
    )
    any_flagged = bool_or("wanted").alias("wanted")
    per_user_df = materialize(
        flagged_df.groupBy(*failures_df.columns)
        .agg(any_flagged)
        .groupBy("mac", time_bucket, "username")
        .agg(
            F.min("timestamp").alias("first_failed"),
            F.max("timestamp").alias("last_failed"),
            count("*").alias("failures"),
            any_flagged,
        )
    )
    endpoint_window = Window.partitionBy("mac").orderBy("cell")
    exceeds_max_gap = (
        col("first_failed") > lag("last_failed").over(endpoint_window) + MAX_GAP
    )
    runs_df = (
        per_user_df.groupBy("mac", "cell")
        .agg(*span_aggs)
        .withColumn("after_pause", exceeds_max_gap)
        .select(
            "mac", "cell", count_if("after_pause").over(endpoint_window).alias("run")
        )
    )
    return (
        lookup_join(per_user_df, runs_df, ["mac", "cell"], "inner")
        .groupBy("mac", "run")
        .agg(
            *span_aggs,
            F.sum("failures").alias("failures"),
            count_distinct("username").alias("usernames"),
            any_flagged,
        )
        .where(col("wanted") & (col("failures") >= MIN_FAILURES))
        .drop("run", "wanted")
    )


class FailureBursts:
    """A table of failure bursts, updated incrementally from a stream.

    A late-arriving failure can extend a burst or merge two, so the failures are also stored and each batch recomputes
    the bursts it affects. This reads only the day partitions around the new failures and their adjacent bursts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.failures = StoredTable(
            spark, f"{folder}/failures", partition_by="timestamp"
        )
        self.table = StoredTable(
            spark, f"{folder}/bursts", ["mac", "first_failed"], _SCHEMA, "last_failed"
        )

    def start(
        self, authentications_df: DataFrame, trigger: TriggerConfig
    ) -> StreamingQuery:
        """Start or resume the streaming query that detects bursts in authentication attempts."""
        return for_each_batch(
            filter_failures(authentications_df), self._apply, self.folder, trigger
        )

    def read(self) -> DataFrame:
        """Return the current bursts, including ongoing ones."""
        return self.table.read()

    def _apply(self, label: str, batch_df: DataFrame) -> None:
        commit_once(self.failures, label, batch_df)
        new_failures_df = self.failures.read_batch(label)
        if not self.table.exists():
            self.table.commit(label, detect_bursts(new_failures_df))
            return

        # A new failure can extend a run too short to be stored as a burst. Any such run lies within this margin.
        margin = (MIN_FAILURES - 1) * MAX_GAP
        event_time = col("timestamp")
        nearby_days_df = materialize(
            _explode_days(new_failures_df, event_time - margin, event_time + margin)
            .select(*_ENDPOINT_DAY_KEYS)
            .distinct()
        )
        earliest_day = nearby_days_df.agg(F.min("day")).first()[0]
        if earliest_day is None:
            return
        stored_bursts_df = _explode_days(
            self.table.read(since=earliest_day), *_SPAN_COLUMNS
        )
        candidate_bursts_df = materialize(
            lookup_join(
                stored_bursts_df, nearby_days_df, _ENDPOINT_DAY_KEYS, "left_semi"
            )
            .drop("day")
            .distinct()
        )
        affected_days_df = materialize(
            nearby_days_df.union(
                _explode_days(candidate_bursts_df, *_SPAN_COLUMNS).select(
                    *_ENDPOINT_DAY_KEYS
                )
            ).distinct()
        )
        stored_failures_df = self.failures.read_near(
            affected_days_df.withColumnRenamed("day", "timestamp")
        )
        failures_df = lookup_join(
            _explode_days(stored_failures_df, event_time, event_time),
            affected_days_df,
            _ENDPOINT_DAY_KEYS,
            "left_semi",
        ).drop("day")
        # Other bursts may be truncated on a candidate's boundary days. Only those with a new failure are complete.
        changed_df = materialize(detect_bursts(failures_df, having=new_failures_df))
        spans_df = _explode_days(changed_df, *_SPAN_COLUMNS).select(
            *_ENDPOINT_DAY_KEYS, struct(*_SPAN_COLUMNS).alias("span")
        )
        starts_df = _explode_days(
            candidate_bursts_df, "first_failed", "first_failed"
        ).join(spans_df, _ENDPOINT_DAY_KEYS)
        superseded_df = starts_df.where(
            col("first_failed").between(
                col("span.first_failed"), col("span.last_failed")
            )
        )
        self.table.commit(
            label, changed_df, removed=superseded_df.select(*changed_df.columns)
        )


def _explode_days(df: DataFrame, start: ColumnOrName, end: ColumnOrName) -> DataFrame:
    """Explode each row into one row per `day` (a midnight timestamp) from `start` to `end`, inclusive."""
    days = sequence(column(start).cast("date"), column(end).cast("date")).cast(
        "array<timestamp_ntz>"
    )
    return df.withColumn("day", explode(days))
