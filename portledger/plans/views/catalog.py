"""Catalog of a data directory's stored tables and the appliance views that can be derived from them."""

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, max_by, substring_index
from pyspark.sql.types import StructType

from portledger.functions.text import reason_code, reason_message
from portledger.operators.time_ranges import filter_by_lookback
from portledger.plans.audit.activity import COLUMNS_BY_KIND, filter_by_kind
from portledger.plans.authentication.outcomes import (
    DIMENSIONS,
    FAIL,
    build_hourly_summary,
)
from portledger.plans.health.load import aggregate_hourly_metrics
from portledger.plans.inventory.resources import (
    current_entries,
    device_view,
    policy_set_view,
    versions,
)
from portledger.session import run_concurrently
from portledger.sources.tables import read_as_stored, list_tables

# Configuration view -> (REST resource that lists the same objects, the view's alias for the name column).
_CONFIGURATION_VIEWS = {
    "authorization_profiles": ("authorizationprofile", "name"),
    "endpoint_identity_groups": ("endpointgroup", "name"),
    "network_access_users": ("internaluser", "username"),
    "network_device_groups": ("networkdevicegroup", "name"),
    "security_group_acls": ("sgacl", "name"),
    "security_groups": ("sgt", "name"),
    "user_identity_groups": ("identitygroup", "name"),
}
# View of recent log records -> (source log table, lookback in days).
_RETENTION_VIEWS = {
    "radius_accounting_week": ("radius_accounting", 7),
    "radius_authentications_week": ("radius_authentications", 7),
    "tacacs_accounting_last_two_days": ("tacacs_accounting", 2),
}
_SUMMARY_DAYS = 30
_SUMMARY_KEYS = (*DIMENSIONS, "nas_port_id", "authorization_profiles", "security_group")


class _DerivedView(NamedTuple):
    tables: list[str]
    build: Callable[..., DataFrame]


class ViewCatalog:
    """Look up views by name. Stored tables are loaded lazily and take precedence over derived views."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: datetime):
        self.spark = spark
        self.data_dir = data_dir
        self.stored = list_tables(spark, data_dir)
        self._derivations = {
            name: derivation
            for name, derivation in _derivations(as_of).items()
            if name not in self.stored and set(derivation.tables) <= set(self.stored)
        }
        self._opened: dict[str, DataFrame] = {}

    def names(self) -> list[str]:
        """Return all view names, sorted."""
        return sorted([*self.stored, *self._derivations])

    def sources(self, name: str) -> list[str]:
        """Return the names of the stored tables that a view reads."""
        return self._derivations[name].tables if name in self._derivations else [name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._derivations:
            return self._derivations[name].build(
                *[self[table] for table in self.sources(name)]
            )
        if name not in self.stored:
            raise KeyError(f"No view {name!r} in {self.data_dir}.")
        if name not in self._opened:
            self._opened[name] = read_as_stored(self.spark, self.data_dir, name)
        return self._opened[name]

    def register(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Register the named views (all by default) as temporary views for `spark.sql`."""
        names = self.names() if names is None else list(names)
        views = dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(self.__getitem__, name) for name in names]
                ),
            )
        )
        for name, view in views.items():
            view.createOrReplaceTempView(f"`{name}`")
        return views


def describe_views(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Return one row per view and top-level column, with its ordinal position, Spark SQL type and nullability."""
    schema = StructType.fromDDL(
        "view_name string, column_name string, position int, data_type string, nullable boolean"
    )
    columns = sorted(
        (
            name,
            field.name,
            position,
            field.dataType.simpleString().lower(),
            field.nullable,
        )
        for name, view in views.items()
        for position, field in enumerate(view.schema, 1)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in columns]), schema
    )


def _derivations(as_of: datetime) -> dict[str, _DerivedView]:
    def filter_recent(log_df: DataFrame, days: int) -> DataFrame:
        return filter_by_lookback(
            log_df,
            timedelta(days),
            as_of,
            "timestamp" if "timestamp" in log_df.columns else "logged_time",
        )

    def build_summary(authentications: DataFrame) -> DataFrame:
        return build_hourly_summary(
            filter_recent(authentications, _SUMMARY_DAYS), _SUMMARY_KEYS
        )

    derivations = {
        "radius_errors_view": _DerivedView(
            ["radius_authentications"], _build_errors_view
        ),
        "radius_authentication_summary": _DerivedView(
            ["radius_authentications"], build_summary
        ),
        "posture_assessment_by_endpoint": _DerivedView(
            ["posture_assessments"], lambda df: df.drop("conditions")
        ),
        "posture_assessment_by_condition": _DerivedView(
            ["posture_assessments"], _build_conditions_view
        ),
        "network_devices": _DerivedView(["api_responses"], _build_devices_view),
        "node_list": _DerivedView(["api_responses"], _build_nodes_view),
        "policy_sets": _DerivedView(["api_responses"], policy_set_view),
        "key_performance_metrics": _DerivedView(
            ["radius_authentications", "radius_accounting", "system_summary"],
            aggregate_hourly_metrics,
        ),
    }
    for name in COLUMNS_BY_KIND:
        derivations[name] = _DerivedView(
            ["admin_audit_log"], partial(filter_by_kind, kind=name)
        )
    for name, (log_table, days) in _RETENTION_VIEWS.items():
        derivations[name] = _DerivedView([log_table], partial(filter_recent, days=days))
    for name, (resource, name_column) in _CONFIGURATION_VIEWS.items():
        derivations[name] = _DerivedView(
            ["api_responses"],
            partial(_build_config_view, resource=resource, name=name_column),
        )
    return derivations


def _build_errors_view(authentications: DataFrame) -> DataFrame:
    reason_columns = {
        "message_code": reason_code("failure_reason"),
        "message_text": reason_message("failure_reason"),
    }
    return authentications.where(col("passed") == FAIL).withColumns(reason_columns)


def _build_conditions_view(assessments: DataFrame) -> DataFrame:
    return assessments.select("*", inline("conditions")).drop("conditions")


def _build_devices_view(responses: DataFrame) -> DataFrame:
    return _build_config_view(responses, "networkdevice", "name").join(
        device_view(responses).drop("name"), "id", "left"
    )


def _build_nodes_view(responses: DataFrame) -> DataFrame:
    versions_by_host = (
        versions(responses)
        .dropna(subset="version")
        .groupBy(substring_index("host", ".", 1).alias("hostname"))
    )
    latest_patches_df = versions_by_host.agg(
        max_by("patch", "response_id").alias("patch_version")
    )
    return _build_config_view(responses, "node", "hostname").join(
        latest_patches_df, "hostname", "left"
    )


def _build_config_view(responses: DataFrame, resource: str, name: str) -> DataFrame:
    return (
        current_entries(responses, resource)
        .drop("resource")
        .withColumnRenamed("name", name)
    )
