"""Browse views using presets that define the sort order, row limit and columns."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from portledger.functions import quoted_col
from portledger.functions.times import format_time
from portledger.operators.ranking import get_top_n_with_position
from portledger.operators.shaping import parse_sort_keys, union_by_name
from portledger.plans.views.catalog import ViewCatalog
from portledger.session import run_concurrently
from portledger.workspace import materialize


@dataclass(frozen=True)
class Preset:
    """Display settings for a view.

    `order` and `columns` are comma-separated, as in SQL. `view` defaults to the preset's name.
    """

    order: str = ""
    limit: int | None = 10
    columns: str = ""
    view: str | None = None
    time_as_text: bool = False


# Default sort order, limit and columns for the appliance views. Other views show ten rows with all columns.
PRESETS = {
    "aaa_diagnostics": Preset(
        "timestamp desc",
        columns="""timestamp, session_id, username, message_severity as severity, message_code as msg_code,
            message_text as msg_text, info""",
        view="aaa_diagnostics_view",
        time_as_text=True,
    ),
    "aaa_diagnostics_view": Preset("timestamp desc", 100),
    "adapter_status": Preset("logged_at", None),
    "authorization_profiles": Preset(limit=None),
    "endpoint_identity_groups": Preset("name", None),
    "endpoint_purge_view": Preset("endpoint_purge_id", None),
    "endpoints_data": Preset(
        columns="""mac_address, create_time, update_time, endpoint_ip, endpoint_policy, matched_value as cf,
            static_assignment as is_static, static_group_assignment as static_group, custom_attributes, hostname,
            auth_store_id, byod_reg, device_registrations_status, endpoint_id, endpoint_policy_id,
            endpoint_policy_version, endpoint_unique_id, id, identity_group_id, matched_policy_id, native_udid,
            nmap_subnet_scanid, phone_id_type, phone_id, portal_user, posture_applicable, posture_expiry,
            profile_server, reg_timestamp, unique_subject_id, version"""
    ),
    "failure_code_cause": Preset("failure_code", None, "failure_code, failure_cause"),
    "guest_accounting": Preset("logged_at"),
    "guest_sponsor_login_and_audit": Preset(
        "timestamp", view="sponsor_login_and_audit"
    ),
    "logical_profiles": Preset(
        "logical_profile, assigned_policies",
        None,
        "logical_profile, assigned_policies, description, system_type",
    ),
    "misconfigured_supplicants_view": Preset("timestamp desc"),
    "network_access_users": Preset(limit=None),
    "network_device_groups": Preset("name", None),
    "network_devices": Preset("name", None),
    "node_list": Preset(
        "hostname",
        None,
        "hostname, node_type, node_role, active_status, pdp_services, udi_pid, udi_vid, udi_sn, patch_version, vm_info",
    ),
    "openapi_operations": Preset("timestamp, logged_at"),
    "policy_sets": Preset(
        "policyset_name", None, "id, policyset_status, policyset_name, description"
    ),
    "posture_grace_period": Preset(limit=None),
    "primary_guest": Preset(limit=None),
    "profiled_endpoints_summary": Preset("timestamp desc"),
    "profiling_policies": Preset("profiling_policy_name", None),
    "radius_accounting": Preset("timestamp"),
    "radius_accounting_week": Preset("timestamp desc"),
    "radius_authentication_summary": Preset("timestamp", 50),
    "radius_authentications": Preset("timestamp"),
    "radius_authentications_week": Preset("timestamp"),
    "radius_authorization_profiles": Preset(
        "name", None, view="authorization_profiles"
    ),
    "radius_auths_summary": Preset(
        "timestamp",
        50,
        """timestamp, username, calling_station_id, identity_group, device_name, nas_port_id,
            authorization_profiles, security_group""",
        view="radius_authentication_summary",
    ),
    "radius_errors_view": Preset("timestamp", 1),
    "security_groups": Preset("name", None),
    "sponsor_login_and_audit": Preset("timestamp"),
    "system_diagnostics_view": Preset("timestamp"),
    "system_summary": Preset("timestamp", 50),
    "tacacs_accounting": Preset("logged_time"),
    "tacacs_accounting_last_two_days": Preset("logged_time"),
    "tacacs_authentication_summary": Preset("logged_time"),
    "tacacs_authorizations": Preset("logged_time"),
    "tacacs_command_accounting": Preset("logged_time"),
    "tcnac_adapter_status": Preset("logged_at", view="adapter_status"),
    "tcnac_vulnerability_assessment_failures": Preset(
        "logged_at", view="vulnerability_assessment_failures"
    ),
    "user_identity_groups": Preset("update_time desc"),
    "user_password_changes": Preset("timestamp"),
    "vulnerability_assessment_failures": Preset("logged_at"),
}

# Appended to every sort order to make listings deterministic.
_TIE_BREAKERS = ("id", "node_name")
_INDEX_COLUMNS = {"timestamp": "timestamp_ntz", "id": "bigint", "node": "string"}


def build_listing(
    catalog: ViewCatalog,
    name: str,
    where: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return a preset's listing, filtered by `where`. `limit` overrides the preset's row limit.

    Extracts often contain only a subset of a view's columns, so missing columns are skipped with a warning.
    """
    preset, df, sort_columns = _resolve_preset(catalog, name, where)
    limit = preset.limit if limit is None else limit
    df = df.orderBy(*sort_columns) if sort_columns else df
    return _select_preset_columns(df if limit is None else df.limit(limit), preset)


def write_listings(
    catalog: ViewCatalog,
    names: Sequence[str],
    path: str,
    where: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write each preset's rows, with all view columns, to `path/<preset>` and return an index of those rows."""

    def write_listing(name: str) -> DataFrame:
        preset, df, sort_columns = _resolve_preset(catalog, name, where)
        row_limit = preset.limit if limit is None else limit
        if row_limit is None or not sort_columns:
            raise ValueError(
                f"Only a listing with an order and a limit can be indexed; browse {name!r} instead."
            )
        listing_df = materialize(
            df.orderBy(*sort_columns).limit(row_limit), f"{path}/{name}"
        )
        node_column = "node_name" if "node_name" in listing_df.columns else "host"
        ranked_df = get_top_n_with_position(
            listing_df, sort_columns, row_limit
        ).withColumnRenamed(node_column, "node")
        index_columns = [
            _column_or_null(ranked_df, column, data_type).alias(column)
            for column, data_type in _INDEX_COLUMNS.items()
        ]
        return ranked_df.select(lit(name).alias("preset"), "position", *index_columns)

    return union_by_name(
        run_concurrently(
            catalog.spark, [partial(write_listing, name) for name in names]
        )
    )


def _resolve_preset(
    catalog: ViewCatalog, name: str, where: Column | str | None
) -> tuple[Preset, DataFrame, list[Column]]:
    preset = PRESETS.get(name, Preset())
    df = catalog[preset.view or name]
    sort_keys = [
        key
        for key in (*_split_comma_list(preset.order), *_TIE_BREAKERS)
        if key.removesuffix(" desc") in df.columns
    ]
    if preset.order and not set(sort_keys) & set(_split_comma_list(preset.order)):
        warnings.warn(
            f"{name} cannot be ordered by {preset.order}: the data has no such column.",
            stacklevel=3,
        )
    return preset, df if where is None else df.where(where), parse_sort_keys(sort_keys)


def _select_preset_columns(df: DataFrame, preset: Preset) -> DataFrame:
    if preset.time_as_text:
        df = df.withColumn("timestamp", format_time("timestamp"))
    column_specs = [
        item.partition(" as ") for item in _split_comma_list(preset.columns)
    ]
    missing_columns = [
        source for source, _, _ in column_specs if source not in df.columns
    ]
    if missing_columns:
        warnings.warn(
            f"The data lacks these columns of the listing: {', '.join(missing_columns)}.",
            stacklevel=3,
        )
    selected_columns = [
        col(source).alias(alias or source)
        for source, _, alias in column_specs
        if source not in missing_columns
    ]
    return df.select(*selected_columns) if selected_columns else df


def _column_or_null(df: DataFrame, name: str, kind: str) -> Column:
    return (quoted_col(name) if name in df.columns else lit(None)).try_cast(kind)


def _split_comma_list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]
