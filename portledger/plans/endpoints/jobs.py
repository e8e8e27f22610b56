"""Endpoint jobs."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from portledger.clock import DEFAULT_AS_OF
from portledger.functions import quoted_col, mac
from portledger.operators.shaping import union_by_name
from portledger.plans.endpoints import (
    attributes,
    behaviour,
    listings,
    profiling,
    vendors,
)
from portledger.plans.endpoints.newcomers import FirstSeenTable
from portledger.session import run_concurrently
from portledger.sources.arrivals import iter_new_extracts
from portledger.sources.registry import read_vendor_csv, read_vendors, write_vendor_csv
from portledger.sources.tables import read_as_stored, read_table, table_path
from portledger.workspace import materialize, new_scratch_path

# Each entry is (table, column, style, separator).
_DEFAULT_MAC_REWRITES = (
    ("radius_accounting", "calling_station_id", "ieee", "-"),
    ("radius_authentications", "orig_calling_station_id", "1b", ":"),
    ("posture_assessments", "endpoint_mac_address", "2b", "."),
    ("profiled_endpoints_summary", "endpoint_id", "0", ""),
)
_DEFAULT_PROFILES = (
    "Netrova-Device",
    "Pelmora-Workstation",
    "Norvane-Workstation",
    "Tuskal-Workstation",
    "Virtola-Device",
    "Norvane10-Workstation",
    "Norvane11-Workstation",
    "Inkaro-Device",
)


def _read_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "endpoints_data")


def _read_radius_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "radius_authentications"), read_table(
        spark, data_dir, "radius_accounting"
    )


def endpoint_activity(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each endpoint's age and the number of days since its last update."""
    return listings.get_endpoint_activity(_read_endpoints(spark, data_dir), as_of)


def endpoints_random(
    spark: SparkSession, data_dir: str, *, only_random: bool = False
) -> DataFrame:
    """Flag endpoints whose MAC address is randomized rather than vendor-assigned."""
    return listings.flag_randomized_macs(_read_endpoints(spark, data_dir), only_random)


def endpoints_unprofiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the endpoints that have no profile yet."""
    return listings.get_unprofiled_endpoints(_read_endpoints(spark, data_dir))


def endpoint_growth_by_period(
    spark: SparkSession,
    data_dir: str,
    *,
    grains: Sequence[str] = listings.GROWTH_GRAINS,
) -> DataFrame:
    """Count new endpoints per period, including how many have randomized MAC addresses."""
    return listings.compute_endpoint_growth(_read_endpoints(spark, data_dir), grains)


def logical_profile_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the endpoints that belong to each logical profile."""
    return listings.get_logical_profile_members(
        _read_endpoints(spark, data_dir),
        read_table(spark, data_dir, "logical_profiles"),
    )


def oui_registry_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the OUI registry, write it as CSV to `output`, and return the written records."""
    output = output or new_scratch_path(spark, "vendors")
    write_vendor_csv(read_vendors(spark, data_dir), output)
    return read_vendor_csv(spark, output)


def mac_cleansing(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "radius_authentications",
    column: str = "orig_calling_station_id",
) -> DataFrame:
    """Validate and normalize the raw MAC addresses in a column, by default those sent by network devices."""
    return vendors.cleanse(
        read_as_stored(spark, data_dir, table), column, read_vendors(spark, data_dir)
    )


def mac_column_rewrite(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    column: str = "calling_station_id",
    style: str = "ieee",
    separator: str = "-",
    output: str | None = None,
) -> DataFrame:
    """Copy `table` (by default, four log tables) to the data directory `output` with its MAC column reformatted."""
    output = output or new_scratch_path(spark, "respelled")
    mac.validate_style(style)

    def rewrite_table(
        table_name: str, column: str, style: str, separator: str
    ) -> DataFrame:
        df = read_as_stored(spark, data_dir, table_name)
        df = df.withColumn(column, mac.format_mac(quoted_col(column), style, separator))
        written_df = materialize(df, table_path(output, table_name))
        id_columns = ["id"] if "id" in written_df.columns else []
        return written_df.select(
            lit(table_name).alias("view_name"),
            *id_columns,
            quoted_col(column).alias("mac"),
        )

    rewrites = [(table, column, style, separator)] if table else _DEFAULT_MAC_REWRITES
    return union_by_name(
        run_concurrently(spark, [partial(rewrite_table, *args) for args in rewrites])
    )


def unknown_endpoints_with_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vendors of unprofiled endpoints to show where new profiles are needed."""
    return vendors.unknown_with_vendor(
        _read_endpoints(spark, data_dir), read_vendors(spark, data_dir)
    )


def ouis_by_vendor(
    spark: SparkSession,
    data_dir: str,
    *,
    organization: str = "radio|optics",
    exact: bool = False,
) -> DataFrame:
    """Search for vendors and return their OUIs and endpoint counts."""
    return vendors.prefixes_by_vendor(
        read_vendors(spark, data_dir),
        _read_endpoints(spark, data_dir),
        organization,
        exact,
    )


def endpoint_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the OUI registry and the RADIUS and posture logs into one summary row per endpoint."""
    return behaviour.build_endpoint_overview(
        _read_endpoints(spark, data_dir),
        read_vendors(spark, data_dir),
        *_read_radius_logs(spark, data_dir),
        read_table(spark, data_dir, "posture_assessments"),
    )


def endpoints_never_authenticated(spark: SparkSession, data_dir: str) -> DataFrame:
    """List known endpoints with no successful authentication in the log, along with diagnostic details."""
    return behaviour.find_never_authenticated(
        _read_endpoints(spark, data_dir), *_read_radius_logs(spark, data_dir)
    )


def noisy_endpoints(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find the endpoints that generate a disproportionate share of the log records."""
    return behaviour.find_noisy_endpoints(_read_radius_logs(spark, data_dir), one_in)


def rolling_distinct_endpoints(
    spark: SparkSession, data_dir: str, *, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct active endpoints for each day over rolling windows, by default 1, 7 and 30 days."""
    return behaviour.estimate_rolling_active_endpoints(
        read_table(spark, data_dir, "radius_accounting"), window_days
    )


def profiles_by_probe(
    spark: SparkSession, data_dir: str, *, profiles: Sequence[str] = _DEFAULT_PROFILES
) -> DataFrame:
    """Count how often each probe detected each of the given profiles."""
    return profiling.count_profiles_by_probe(
        read_table(spark, data_dir, "profiled_endpoints_summary"), profiles
    )


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiling results per profile."""
    return profiling.count_results_by_profile(
        read_table(spark, data_dir, "profiled_endpoints_summary")
    )


def endpoint_profile_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Snapshot the endpoints at `output`, upsert new profiling results in batches, and report the changes."""
    output = output or new_scratch_path(spark, "endpoints")
    table = profiling.EndpointTable(spark, output)
    table.start(_read_endpoints(spark, data_dir))
    for extract in iter_new_extracts(
        spark, data_dir, "profiled_endpoints_summary", f"{output}/arrivals", batches
    ):
        table.merge(extract.rows)
    return table.read().select(
        "mac_address", "endpoint_policy", "update_time", "change"
    )


def endpoint_attributes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract the endpoints' probe data and custom attributes into a queryable table at `output`."""
    attributes_df = attributes.extract_attributes(_read_endpoints(spark, data_dir))
    output = output or new_scratch_path(spark, "attributes")
    attributes.write_attributes(attributes_df, output)
    return spark.read.schema(attributes_df.schema).parquet(output)


def endpoints_first_seen(
    spark: SparkSession, data_dir: str, *, output: str | None = None, extracts: int = 3
) -> DataFrame:
    """Store each MAC address's first authentication attempt at `output`, processing only new log files."""
    output = output or new_scratch_path(spark, "newcomers")
    first_seen_table = FirstSeenTable(spark, output)
    for extract in iter_new_extracts(
        spark, data_dir, "radius_authentications", f"{output}/arrivals", extracts
    ):
        first_seen_table.merge(extract.label, extract.rows)
    return first_seen_table.read()
