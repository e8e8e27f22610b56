"""Ingestion and log maintenance jobs for the data directory. None of them deletes existing data."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from portledger.clock import DEFAULT_AS_OF
from portledger.operators.shaping import union_by_name
from portledger.plans.accounting.session_store import SessionStore
from portledger.plans.assets.provisioning import get_normalized_addresses
from portledger.plans.audit.activity import API_CALLS, CHANGES, LOGINS
from portledger.plans.ingest.appliance_views import to_audit_records, load_posture
from portledger.sources import csv_records
from portledger.sources.daily_log import DailyLog
from portledger.sources.database import Database, extract_view, plain_name
from portledger.sources.known_keys import BucketedKeyStore
from portledger.sources.parquet_files import append_to, read_with_schema_evolution
from portledger.sources.schemas import SCHEMAS, conform_to_schema
from portledger.sources.tables import (
    plain_table_path,
    read_table,
    open_retained_log,
    list_tables,
    table_path,
)
from portledger.sources.text_files import file_name, read_lines
from portledger.workspace import materialize


def pull_view(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str,
    view: str,
    time_column: str | None = None,
    max_connections: int = 4,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy a database view over JDBC into a table of the same name, reading `time_column` ranges in parallel."""
    database = Database(url, properties or {}, max_connections)
    return extract_view(
        spark, database, view, table_path(data_dir, plain_name(view)), time_column
    )


def load_log(
    spark: SparkSession, data_dir: str, *, extract: str, table: str
) -> DataFrame:
    """Load a Parquet extract into a log partitioned by day, skipping duplicates, and return daily record counts."""
    log = DailyLog(spark, plain_table_path(spark, data_dir, table), table)
    log.load(read_with_schema_evolution(spark, extract))
    return _count_by_day(log)


def load_audit_views(
    spark: SparkSession,
    data_dir: str,
    *,
    logins: Sequence[str] = (),
    changes: Sequence[str] = (),
    api_calls: Sequence[str] = (),
) -> DataFrame:
    """Merge Parquet extracts of the three audit views (by default, the `pull_view` output) into `admin_audit_log`."""
    paths_by_view = {LOGINS: logins, CHANGES: changes, API_CALLS: api_calls}
    if not any(paths_by_view.values()):
        paths_by_view = {
            view: [table_path(data_dir, view)]
            for view in paths_by_view
            if view in list_tables(spark, data_dir)
        }
    if not paths_by_view:
        raise FileNotFoundError(
            f"No extract is given, and no audit view has been pulled into {data_dir}."
        )
    records = union_by_name(
        to_audit_records(view, read_with_schema_evolution(spark, path))
        for view in paths_by_view
        for path in paths_by_view[view]
    )
    log = DailyLog(
        spark, plain_table_path(spark, data_dir, "admin_audit_log"), "admin_audit_log"
    )
    log.add(records, key=records.columns)
    return _count_by_day(log)


def load_posture_views(
    spark: SparkSession,
    data_dir: str,
    *,
    by_endpoint: str | None = None,
    by_condition: str | None = None,
) -> DataFrame:
    """Join Parquet extracts of both posture views (by default, the `pull_view` output) into `posture_assessments`."""
    assessments = read_with_schema_evolution(
        spark, by_endpoint or table_path(data_dir, "posture_assessment_by_endpoint")
    )
    conditions = read_with_schema_evolution(
        spark, by_condition or table_path(data_dir, "posture_assessment_by_condition")
    )
    log = open_retained_log(spark, data_dir, "posture_assessments")
    load_posture(log, assessments, conditions)
    return log.days().orderBy("day", "tier")


def _count_by_day(log: DailyLog) -> DataFrame:
    return log.read().groupBy("day").count().orderBy("day")


def load_extract(
    spark: SparkSession, data_dir: str, *, extract: str, table: str
) -> DataFrame:
    """Load a Parquet extract into a retained log with schema evolution, and return daily record counts."""
    log = open_retained_log(spark, data_dir, table)
    log.load(read_with_schema_evolution(spark, extract))
    return log.days().orderBy("day", "tier")


def compare_extract(
    spark: SparkSession, data_dir: str, *, extract: str, table: str
) -> DataFrame:
    """Report the added, widened, missing and incompatible columns for `load_extract`, without writing anything."""
    return open_retained_log(spark, data_dir, table).compare(
        read_with_schema_evolution(spark, extract)
    )


def load_csv_extract(
    spark: SparkSession, data_dir: str, *, files: str, table: str, padded: bool = False
) -> DataFrame:
    """Load CSV exports into a retained log, and append new malformed records to `<table>_rejected`."""
    log = open_retained_log(spark, data_dir, table)
    rejected_table = f"{table}_rejected"
    rejected_df = log.load_csv(files, SCHEMAS.get(table), csv_records.Dialect(padded))
    if rejected_table in list_tables(spark, data_dir):
        rejected_df = rejected_df.subtract(
            spark.read.schema(rejected_df.schema).parquet(
                table_path(data_dir, rejected_table)
            )
        )
    append_to(rejected_df, table_path(data_dir, rejected_table))
    return log.days().orderBy("day", "tier")


def maintain_log(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    retention: timedelta | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compact a retained log, archive records older than `retention`, and return daily record counts."""
    log = open_retained_log(spark, data_dir, table)
    if not log.tiers():
        raise FileNotFoundError(f"No log has been stored at {log.path}.")
    log.compact()
    if retention is not None:
        log.expire(as_of, retention)
    return log.days().orderBy("day", "tier")


def store_sessions(spark: SparkSession, data_dir: str, *, store: str) -> DataFrame:
    """Incrementally load new log files into the session lookup `store`, and return its record counts."""
    session_store = SessionStore(spark, store)
    session_store.catch_up(data_dir)
    return session_store.sizes()


def index_endpoints(
    spark: SparkSession, data_dir: str, *, index: str, buckets: int | None = None
) -> DataFrame:
    """Add the endpoints' MAC addresses to the bucketed `index` used to check imports, and return the address count."""
    key_store = BucketedKeyStore(spark, index, buckets)
    key_store.add(
        get_normalized_addresses(read_table(spark, data_dir, "endpoints_data")),
        "address",
    )
    return key_store.read().agg(count("*").alias("addresses"))


def load_csv(
    spark: SparkSession, data_dir: str, *, files: str, table: str, padded: bool = False
) -> DataFrame:
    """Load CSV exports of any size into a typed table, and write malformed records to `<table>_rejected`."""
    valid_df, rejected_df = csv_records.read_typed(
        spark, files, SCHEMAS.get(table), csv_records.Dialect(padded)
    )
    written_df = materialize(valid_df, table_path(data_dir, table))
    rejected_df.write.parquet(table_path(data_dir, f"{table}_rejected"))
    return written_df


def import_csv(
    spark: SparkSession, data_dir: str, *, files: str, table: str
) -> DataFrame:
    """Import hand-edited CSV files into a table, allowing `#` comments and padding. Fails on any malformed record."""
    valid_df, rejected_df = csv_records.read_typed(
        spark, files, SCHEMAS.get(table), csv_records.Dialect(padded=True)
    )
    _raise_if_malformed(rejected_df)
    return materialize(
        valid_df.drop(csv_records.ORIGIN_COLUMN), table_path(data_dir, table)
    )


def import_text(
    spark: SparkSession, data_dir: str, *, files: str, table: str
) -> DataFrame:
    """Import text files as numbered lines: the OUI registry as `oui_registry_lines`, exports as `asset_csv_lines`."""
    return materialize(
        conform_to_schema(read_lines(spark, files), SCHEMAS.get(table)),
        table_path(data_dir, table),
    )


def import_asset_exports(
    spark: SparkSession, data_dir: str, *, files: str
) -> DataFrame:
    """Import asset exports with multiline quoted fields into `asset_csv_lines`, one row per CSV record."""
    records = csv_records.read_records(spark, files, csv_records.Dialect(padded=True))
    _raise_if_malformed(records.dropna(subset="reason"))
    file_name_col = file_name(col("file")).alias("file_name")
    line_col = col("text").alias("line")
    lines = conform_to_schema(
        records.select("line_id", file_name_col, "line_no", line_col),
        SCHEMAS["asset_csv_lines"],
    )
    return materialize(lines, table_path(data_dir, "asset_csv_lines"))


def _raise_if_malformed(malformed_df: DataFrame) -> None:
    if first_error := malformed_df.orderBy("file", "line_no").first():
        raise ValueError(
            f"Line {first_error['line_no']} of {first_error['file']}: {first_error['reason']}."
        )
