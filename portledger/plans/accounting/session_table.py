"""A stored session table that is updated incrementally from accounting extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from portledger.operators.shaping import union_by_name
from portledger.plans.accounting.codes import START, STOP, filter_session_messages
from portledger.sources.stored_table import StoredTable
from portledger.sources.tables import compute_fingerprint
from portledger.workspace import materialize


class SessionTable:
    """A table with one row per session, upserted from each extract without reprocessing earlier ones.

    Every measure is a min, max or sum, so stored rows and new messages can be merged with the same aggregation.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark,
            f"{path}/sessions",
            ["acct_session_id"],
            partition_by="acct_session_id",
        )
        self.merged = StoredTable(spark, f"{path}/merged", partition_by="started")

    def merge(self, extract: DataFrame) -> None:
        """Merge previously unseen records, so extracts may overlap, be replayed or arrive out of order.

        Merged record ids are partitioned by day. They are committed before the session rows, and are only used for
        deduplication once the session commit has also succeeded.
        """
        label = compute_fingerprint(extract)
        if label in self.table.labels():
            return
        partial_sessions = _to_partial_sessions(extract)
        new_rows = partial_sessions.distinct()
        if self.merged.exists():
            incomplete_labels = set(self.merged.labels()) - set(self.table.labels())
            merged_ids = self.merged.read_near(partial_sessions).where(
                ~col("extract").isin(*incomplete_labels)
            )
            new_rows = new_rows.join(merged_ids.select("id"), "id", "left_anti")
        new_rows = materialize(new_rows)
        self.merged.commit(
            label, new_rows.select("id", "started", lit(label).alias("extract"))
        )
        existing_dfs = (
            [self.table.read(matching=new_rows.select("acct_session_id").distinct())]
            if self.table.exists()
            else []
        )
        self.table.commit(
            label, _merge_partial_sessions(union_by_name([new_rows, *existing_dfs]))
        )

    def read(self) -> DataFrame:
        """Return the current session rows."""
        return self.table.read()


def build_session_rows(accounting: DataFrame) -> DataFrame:
    """Aggregate the given messages into `SessionTable` rows without using stored state."""
    return _merge_partial_sessions(_to_partial_sessions(accounting).distinct())


def _to_partial_sessions(accounting: DataFrame) -> DataFrame:
    code = col("syslog_message_code")
    return filter_session_messages(accounting).select(
        "id",
        "acct_session_id",
        col("timestamp").alias("started"),
        col("timestamp").alias("updated"),
        when(code == STOP, col("timestamp")).alias("stopped_at"),
        (code == START).alias("has_start"),
        lit(1).alias("events"),
        col("acct_session_time").alias("session_time"),
        col("calling_station_id").alias("mac"),
        "username",
        "device_name",
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    agg_overrides = {"started": F.min, "stopped_at": F.min, "events": F.sum}
    measures = [
        name
        for name in partial_sessions.columns
        if name not in ("id", "acct_session_id")
    ]
    return partial_sessions.groupBy("acct_session_id").agg(
        *[agg_overrides.get(name, F.max)(name).alias(name) for name in measures]
    )
