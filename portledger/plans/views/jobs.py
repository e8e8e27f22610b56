"""Jobs that describe, browse, query and export views."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from portledger.clock import DEFAULT_AS_OF
from portledger.operators.shaping import (
    project_columns,
    union_by_name,
    get_max_string_lengths,
)
from portledger.plans.endpoints.listings import COLUMN_ALIASES
from portledger.plans.views import listings, pack
from portledger.plans.views.catalog import ViewCatalog, describe_views
from portledger.plans.views.saved_sql import run_sql
from portledger.session import run_concurrently
from portledger.sources import exports
from portledger.sources.retained_log import RetainedLog
from portledger.sources.schemas import DEPLOYMENT_TABLES
from portledger.sources.tables import read_as_stored, read_table
from portledger.workspace import new_scratch_path

_LARGE_VIEWS = (
    "radius_accounting",
    "radius_authentications",
    "admin_audit_log",
    "endpoints_data",
)
_LOG_PRESETS = (
    "radius_accounting",
    "radius_authentications",
    "profiled_endpoints_summary",
    "system_summary",
    "radius_accounting_week",
    "radius_authentications_week",
    "radius_errors_view",
    "openapi_operations",
)
_PACK_TABLES = (
    "admin_audit_log",
    "radius_authentications",
    "radius_accounting",
    "endpoints_data",
    "api_responses",
)
_CHANGES_PERIOD = {"since": datetime(2024, 1, 1), "until": datetime(2024, 1, 30)}
# Exported, but dropped from the returned DataFrame by default because they are not useful when reviewing it.
_ENDPOINT_INTERNAL_COLUMNS = ("identity_group_id", "portal_user", "profile_server")


def view_catalog(
    spark: SparkSession, data_dir: str, *, views: Sequence[str] = DEPLOYMENT_TABLES
) -> DataFrame:
    """Register views for SQL and list their columns. An empty `views` selects all views, including derived ones."""
    return describe_views(
        spark, ViewCatalog(spark, data_dir, DEFAULT_AS_OF).register(views or None)
    )


def column_widths(
    spark: SparkSession,
    data_dir: str,
    *,
    views: Sequence[str] = _LARGE_VIEWS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the maximum length of each string column, for sizing downstream fields."""
    catalog = ViewCatalog(spark, data_dir, as_of)
    return union_by_name(
        get_max_string_lengths(catalog[name]).select(lit(name).alias("view_name"), "*")
        for name in views
    )


def view_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    presets: Sequence[str] = _LOG_PRESETS,
    where: str | None = None,
    limit: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the first or last rows of several logs under `output` and return an index of those rows."""
    output = output or new_scratch_path(spark, "listings")
    return listings.write_listings(
        ViewCatalog(spark, data_dir, as_of), presets, output, where, limit
    )


def browse_view(
    spark: SparkSession,
    data_dir: str,
    *,
    preset: str = "network_devices",
    where: str | None = None,
    limit: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a single view with its preset's sort order, columns and row limit."""
    return listings.build_listing(
        ViewCatalog(spark, data_dir, as_of), preset, where, limit
    )


def saved_sql_to_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str | None = None,
    parameters: Mapping[str, object] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run SQL text or a `.sql` file (default: the configuration changes query) and write CSV to `output`."""
    catalog = ViewCatalog(spark, data_dir, as_of)
    if sql is None:
        with resources.as_file(
            resources.files(__package__) / "saved" / "configuration_changes.sql"
        ) as sql_path:
            result_df = run_sql(
                catalog, str(sql_path), {**_CHANGES_PERIOD, **(parameters or {})}
            )
    else:
        result_df = run_sql(catalog, sql, parameters)
    return exports.export_and_read(
        result_df, output or new_scratch_path(spark, "sql-export"), "csv"
    )


def view_export(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "radius_accounting",
    file_format: str = "csv",
    show: Sequence[str] = (),
    hide: Sequence[str] = (),
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Export a full view to `output` as CSV, JSON Lines, wrapped JSON or Parquet, and return the exported data."""
    df = project_columns(ViewCatalog(spark, data_dir, as_of)[view], show, hide)
    return exports.export_and_read(
        df, output or new_scratch_path(spark, "view-export"), file_format
    )


def endpoints_to_json(
    spark: SparkSession,
    data_dir: str,
    *,
    show: Sequence[str] = (),
    hide: Sequence[str] = (),
    rename: Mapping[str, str] = COLUMN_ALIASES,
    wrapped: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Export endpoints to `output` as JSON and read them back. Omits raw probe data unless `show` or `hide` is set."""
    endpoints_df = read_as_stored(spark, data_dir, "endpoints_data")
    projected_df = exports.format_time_columns(
        project_columns(
            endpoints_df, show, hide if show or hide else ["probe_data"], rename
        )
    )
    output = output or new_scratch_path(spark, "endpoints-json")
    exported_df = exports.export_and_read(
        projected_df, output, "wrapped-json" if wrapped else "json"
    )
    return exported_df if show else exported_df.drop(*_ENDPOINT_INTERNAL_COLUMNS)


def report_pack(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Publish the standard extracts under `output`, superseding any previous pack, and return their row counts."""
    output = output or new_scratch_path(spark, "report-pack")
    tables = [read_table(spark, data_dir, name) for name in _PACK_TABLES]
    pack.write_pack(
        pack.build_standard_extracts(*tables, as_of), as_of, output, file_format
    )
    return pack.read_manifest(spark, output).select("report", "row_count")


def log_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    logs: Sequence[str] = ("radius_accounting", "radius_authentications"),
    as_of: datetime = DEFAULT_AS_OF,
    retention_days: Sequence[int] = (30, 7),
    output: str | None = None,
) -> DataFrame:
    """Load new records into the logs at `output`, archive expired records, and return daily counts for both tiers.

    The periods in `retention_days` are applied in order.
    """
    output = output or new_scratch_path(spark, "retained-logs")

    def apply_retention(name: str) -> DataFrame:
        log = RetainedLog(spark, f"{output}/{name}")
        log.load(read_as_stored(spark, data_dir, name))
        for days in retention_days:
            log.expire(as_of, timedelta(days))
        return log.days().select(lit(name).alias("view_name"), "*")

    return union_by_name(
        run_concurrently(spark, [partial(apply_retention, name) for name in logs])
    )
