"""Indexed storage for session-related logs, so that a session can be looked up without a full scan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from portledger.operators.joins import lookup_join
from portledger.operators.ordered import build_ordered_groups
from portledger.operators.shaping import union_by_name
from portledger.session import run_concurrently
from portledger.sources.arrivals import iter_new_extracts
from portledger.sources.record_log import IndexedLog
from portledger.sources.schemas import SCHEMAS, SESSION_COLUMNS
from portledger.sources.tables import list_tables
from portledger.workspace import materialize

ACCOUNTING_TABLE = "radius_accounting"

# The status column and endpoint MAC address column of each log.
_STATUS_AND_MAC_COLUMNS = {
    ACCOUNTING_TABLE: ("acct_status_type", "calling_station_id"),
    "radius_authentications": ("passed", "calling_station_id"),
    "posture_assessments": ("posture_status", "endpoint_mac_address"),
}


class SessionStore:
    """The complete accounting, authentication and posture logs, deduplicated and indexed by session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.logs = {
            name: IndexedLog(spark, f"{path}/{name}", key)
            for name, key in SESSION_COLUMNS.items()
        }

    def catch_up(self, data_dir: str) -> None:
        """Incrementally load new files from `data_dir`. A log with no data yet is initialized as an empty table."""
        available_tables = list_tables(self.spark, data_dir)

        def load_log(name: str, log: IndexedLog) -> None:
            if name in available_tables:
                for extract in iter_new_extracts(
                    self.spark, data_dir, name, f"{self.path}/{name}/arrivals", count=1
                ):
                    log.load(extract.rows)
            if not log.records.exists():
                log.load(self.spark.createDataFrame([], SCHEMAS[name]))

        run_concurrently(
            self.spark,
            [partial(load_log, name, log) for name, log in self.logs.items()],
        )

    def sizes(self) -> DataFrame:
        """Return the number of `records` per `view_name`."""
        return union_by_name(
            log.records.read().agg(
                lit(name).alias("view_name"), count("*").alias("records")
            )
            for name, log in self.logs.items()
        )

    def messages(self, session_ids: DataFrame) -> DataFrame:
        """Return the accounting records for `session_ids`, a single-column DataFrame."""
        return self.logs[ACCOUNTING_TABLE].find(session_ids)

    def trace(self, session_ids: DataFrame) -> DataFrame:
        """Return each session's messages, authentications and posture assessments, numbered in time order.

        Authentications and assessments are joined on any of the session's audit ids, so sessions that share an audit
        id also share those records. Duplicate and unknown ids in `session_ids` are ignored.
        """
        messages = materialize(self.messages(session_ids))
        audit_id_map = materialize(
            messages.select("acct_session_id", "audit_session_id").dropna().distinct()
        )

        def find_linked_events(name: str) -> DataFrame:
            log = self.logs[name]
            records = log.find(audit_id_map.select("audit_session_id")).withColumn(
                "audit_session_id", col(log.key)
            )
            return _to_trace_events(
                name, lookup_join(records, audit_id_map, "audit_session_id", "inner")
            )

        linked_events = run_concurrently(
            self.spark,
            [
                partial(find_linked_events, name)
                for name in self.logs
                if name != ACCOUNTING_TABLE
            ],
        )
        events = materialize(
            union_by_name(
                [_to_trace_events(ACCOUNTING_TABLE, messages), *linked_events]
            )
        )
        numbered = build_ordered_groups(
            events, ["acct_session_id"], ["timestamp", "view_name", "id"]
        ).number("position")
        return numbered.result().select(
            *events.columns[:3], col("position").cast("int"), *events.columns[3:]
        )


def _to_trace_events(name: str, records: DataFrame) -> DataFrame:
    status_col, mac_col = _STATUS_AND_MAC_COLUMNS[name]
    return records.select(
        "acct_session_id",
        lit(name).alias("view_name"),
        "id",
        "timestamp",
        col(status_col).alias("status"),
        col(mac_col).alias("mac"),
        "username",
        "node_name",
    )
