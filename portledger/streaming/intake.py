"""Deduplicate a stream of accounting messages, with an audit trail for every row that is filtered out."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from portledger.functions.times import from_epoch_micros, timestamp_literal
from portledger.operators.joins import (
    lookup_join,
    split_by_candidate_keys,
    split_by_candidate_duplicates,
)
from portledger.operators.ordered import build_ordered_groups
from portledger.operators.shaping import union_by_name
from portledger.plans.accounting.codes import INTERIM, START, STOP
from portledger.session import run_concurrently
from portledger.sources.record_log import merge_duplicates
from portledger.sources.schemas import SCHEMAS
from portledger.sources.stored_table import StoredTable
from portledger.streaming.runtime import (
    TriggerConfig,
    get_previous_clock,
    for_each_batch,
)
from portledger.workspace import materialize

DEFAULT_LATENESS = timedelta(hours=1)
FED, LATE, RESENT = "fed", "late", "resent"

# Columns that a retransmission shares with its original. The id, arrival time and delay differ between the two.
_MESSAGE_KEY_COLUMNS = (
    "acct_session_id",
    "syslog_message_code",
    "nas_ip_address",
    "event_timestamp",
    "acct_session_time",
)
_ARRIVAL_COLUMNS = ("id", "timestamp", "copies")
_RECORD_SCHEMA = SCHEMAS["radius_accounting"]
_OUTCOMES_SCHEMA = (
    "id bigint, timestamp timestamp_ntz, copies bigint, outcome string, first_id bigint"
)
_BATCHES_SCHEMA = """
    batch bigint, rows_read bigint, fed bigint, late bigint, resent bigint, repeated bigint, clock timestamp_ntz
"""


class AccountingIntake:
    """Routes streaming accounting rows to the `feed` table, or to the `aside` table if they are resent or late.

    Rows with the same id form one record. A record is resent if an earlier record has the same message key. Otherwise
    it is late if its timestamp is more than `lateness` behind the clock, the maximum timestamp of all earlier records.
    Earlier means in a previous batch, or in the same batch with a lower id, so results do not depend on batch
    boundaries as long as ids increase.

    The clock is the only state carried between batches. Ids are looked up in the date partition of their timestamp,
    and message keys in that of the sender's event time, which a retransmission preserves. An original is therefore
    found regardless of its age, and a batch reads only the partitions for its own dates. The `batches` table holds
    the row counts per outcome for each batch.

    Most records are unique and on time. They are identified by a hash prefilter and written to `feed` without a
    shuffle, and no row is stored for them in `verdicts`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = DEFAULT_LATENESS
    ):
        def make_daily_table(name: str, schema: str) -> StoredTable:
            return StoredTable(
                spark, f"{folder}/{name}", schema=schema, partition_by="timestamp"
            )

        self.folder = folder
        self.lateness = lateness
        self.feed = make_daily_table("feed", _RECORD_SCHEMA)
        self.aside = make_daily_table(
            "aside", f"{_RECORD_SCHEMA}, outcome string, first_id bigint"
        )
        # At most one row per batch and id; no row means the record arrived once and went to `feed`. The outcome is
        # null if the id was already seen in an earlier batch.
        self.verdicts = make_daily_table("verdicts", _OUTCOMES_SCHEMA)
        self.messages = StoredTable(spark, f"{folder}/messages", partition_by="sent")
        self.batches = StoredTable(spark, f"{folder}/batches", schema=_BATCHES_SCHEMA)

    def start(
        self, accounting_df: DataFrame, trigger_config: TriggerConfig
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of accounting messages."""
        return for_each_batch(accounting_df, self._apply, self.folder, trigger_config)

    def read(self) -> DataFrame:
        """Return every ingested record with its `outcome`, its `copies` count and, if resent, the original's `first_id`."""
        records_df = union_by_name(
            [self.feed.read().withColumn("outcome", lit(FED)), self.aside.read()]
        )
        records_df = records_df.select(
            "id", "timestamp", "acct_session_id", "outcome", "first_id"
        ).dropna(subset="id")
        duplicate_counts_df = (
            self.verdicts.read()
            .groupBy("id")
            .agg(_duplicate_row_count().alias("copies"))
        )
        return records_df.join(duplicate_counts_df, "id", "left").withColumn(
            "copies", zeroifnull("copies") + 1
        )

    def _apply(self, label: str, batch_df: DataFrame) -> None:
        """Process one micro-batch.

        Outcomes are committed first and all other writes derive from them, so a replayed batch is never deduplicated
        against its own records.
        """
        df = materialize(batch_df)
        clock = get_previous_clock(self.batches, label) or datetime.min
        days = _count_rows_per_day(df)
        row_count = days.agg(zeroifnull(F.sum("count"))).first()[0]
        if label not in self.verdicts.labels():
            self.verdicts.commit(label, self._judged(df, days, row_count, clock))
        outcomes_df = self.verdicts.read_batch(label)
        outcome = col("outcome")
        candidates_df, passthrough_df = split_by_candidate_keys(
            df,
            outcomes_df.where((col("copies") > 1) | ~outcome.eqNullSafe(FED)).select(
                "id"
            ),
        )
        classified_df = materialize(
            _with_outcomes(merge_duplicates(candidates_df), outcomes_df)
        )
        originals_df = _with_message_key(
            union_by_name([classified_df.where(outcome != RESENT), passthrough_df])
        ).where(col("message").isNotNull())
        untracked_count = row_count - zeroifnull(F.sum("copies"))
        batch_stats_df = outcomes_df.agg(
            lit(int(label)).cast("bigint").alias("batch"),
            lit(row_count).cast("bigint").alias("rows_read"),
            (count_if(outcome == FED) + untracked_count).alias(FED),
            *[count_if(outcome == name).alias(name) for name in (LATE, RESENT)],
            _duplicate_row_count().alias("repeated"),
            greatest(F.max("timestamp"), timestamp_literal(clock)).alias("clock"),
        )
        accepted_df = classified_df.where(outcome == FED).drop("outcome", "first_id")
        commits = [
            partial(self.feed.commit, label, accepted_df, clustered=[passthrough_df]),
            partial(self.aside.commit, label, classified_df.where(outcome != FED)),
            partial(
                self.messages.commit,
                label,
                originals_df.select("sent", "message", col("id").alias("first_id")),
            ),
            partial(self.batches.commit, label, batch_stats_df),
        ]
        run_concurrently(batch_df.sparkSession, commits)

    def _judged(
        self, df: DataFrame, days: DataFrame, row_count: int, clock: datetime
    ) -> DataFrame:
        """Return the outcomes of late, resent and duplicated records, and of the latest remaining record."""
        new_df, existing_df = self._records(
            df.select("id", "timestamp", *_MESSAGE_KEY_COLUMNS), days
        )
        with_first_id_df = self._with_firsts(
            _with_message_key(new_df).select(*_ARRIVAL_COLUMNS, "message"), days
        )
        resent_df = with_first_id_df.where(col("first_id") != col("id"))
        ordered_by_id = build_ordered_groups(
            new_df.select(*_ARRIVAL_COLUMNS), [], ["id"], row_count=row_count
        )
        with_clock_df = ordered_by_id.greatest_before(
            "clock", col("timestamp")
        ).result()
        is_late = col("timestamp") + self.lateness < greatest(
            "clock", timestamp_literal(clock)
        )
        tracked_df = _select_records_to_track(
            with_clock_df.select(
                *_ARRIVAL_COLUMNS, is_late.eqNullSafe(True).alias("is_late")
            )
        )
        outcome = (
            when(col("first_id").isNotNull(), RESENT)
            .when(col("is_late"), LATE)
            .otherwise(FED)
        )
        outcomes_df = merge_duplicates(union_by_name([tracked_df, resent_df])).select(
            *_ARRIVAL_COLUMNS, outcome.alias("outcome"), "first_id"
        )
        return union_by_name([outcomes_df, existing_df.select(*_ARRIVAL_COLUMNS)])

    def _records(self, df: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate by id, counting `copies`, and split into new records and those seen in an earlier batch."""
        stored_dfs = (
            table.read_near(days) if table.exists() else table.read()
            for table in (self.feed, self.verdicts)
        )
        existing_ids_df = union_by_name(
            stored_df.select("id") for stored_df in stored_dfs
        )
        candidates_df, unique_df = split_by_candidate_duplicates(
            df, "id", existing_ids_df
        )
        merged_df = merge_duplicates(candidates_df, count("*").alias("copies"))
        merged_df = materialize(
            merged_df.join(
                existing_ids_df.distinct().withColumn("known", lit(True)), "id", "left"
            )
        )
        new_df = union_by_name(
            [
                merged_df.where(col("known").isNull()),
                unique_df.withColumn("copies", lit(1)),
            ]
        )
        return new_df, merged_df.where("known")

    def _with_firsts(self, new_df: DataFrame, days: DataFrame) -> DataFrame:
        """Return the records whose message key may be duplicated, each with the `first_id` for that key."""
        history_dfs = [self.messages.read_near(days)] if self.messages.exists() else []
        candidates_df, _ = split_by_candidate_duplicates(
            new_df, "message", *history_dfs
        )
        candidates_df = materialize(candidates_df.where(col("message").isNotNull()))
        first_ids_df = candidates_df.groupBy("message").agg(
            F.min("id").alias("first_id")
        )
        for history_df in history_dfs:
            stored_df, _ = split_by_candidate_keys(
                history_df.withColumnRenamed("first_id", "stored_id"),
                candidates_df.select("message"),
            )
            first_ids_df = first_ids_df.join(stored_df, "message", "left").withColumn(
                "first_id", coalesce("stored_id", "first_id")
            )
        return lookup_join(
            candidates_df, first_ids_df.select("message", "first_id"), "message"
        ).select(*_ARRIVAL_COLUMNS, "first_id")


def _count_rows_per_day(df: DataFrame) -> DataFrame:
    """Count rows by `timestamp` date and `sent` date. All of a batch's lookups use the result to prune partitions."""
    day_columns = [
        col(name).cast("date").cast("timestamp_ntz").alias(name)
        for name in ("timestamp", "sent")
    ]
    return materialize(_with_message_key(df).groupBy(*day_columns).count()).coalesce(1)


def _select_records_to_track(records_df: DataFrame) -> DataFrame:
    """Select late and duplicated records, plus the latest remaining record, which may advance the clock."""
    tracked_id = when(col("is_late") | (col("copies") > 1), col("id")).alias("own_id")
    latest_aggs = max_by("id", "timestamp").alias("latest_id"), F.max(
        "timestamp"
    ).alias("timestamp")
    grouped_df = records_df.groupBy(tracked_id, "copies", "is_late").agg(*latest_aggs)
    return grouped_df.select(
        coalesce("own_id", "latest_id").alias("id"), "timestamp", "copies", "is_late"
    )


def _with_outcomes(records_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return the records not seen in an earlier batch, with their `outcome` and `first_id`."""
    lookup_df = outcomes_df.select(
        "id", "outcome", "first_id", col("outcome").isNull().alias("_known")
    )
    new_df = (
        records_df.dropna(subset="id")
        .join(lookup_df, "id", "left")
        .where(~col("_known").eqNullSafe(True))
    )
    return new_df.drop("_known").withColumn("outcome", coalesce("outcome", lit(FED)))


def _duplicate_row_count() -> Column:
    """Return an aggregate over outcome rows that counts the input rows beyond each record's first occurrence."""
    return zeroifnull(F.sum("copies")) - count("outcome")


def _with_message_key(records_df: DataFrame) -> DataFrame:
    """Add the `message` deduplication key (null for records that cannot be resent) and the `sent` timestamp."""
    is_message = (
        col("syslog_message_code").isin(START, STOP, INTERIM)
        & col("acct_session_id").isNotNull()
    )
    # The protocol's timestamp is 32 bits. Out-of-range values wrap, as they only need to map to a consistent partition.
    sent_at = from_epoch_micros(pmod("event_timestamp", lit(2**32)) * 10**6)
    return records_df.withColumns(
        {"message": when(is_message, struct(*_MESSAGE_KEY_COLUMNS)), "sent": sent_at}
    )
