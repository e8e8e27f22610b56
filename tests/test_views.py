import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from portledger.clock import DEFAULT_AS_OF
from portledger.operators.shaping import union_by_name
from portledger.plans.audit.jobs import admin_activity_last_week
from portledger.plans.views import jobs, pack
from portledger.plans.views.catalog import ViewCatalog
from portledger.plans.views.listings import PRESETS, Preset, build_listing
from portledger.plans.views.saved_sql import run_sql
from portledger.sources.schemas import DEPLOYMENT_TABLES
from tests import brute_force
from tests.support import (
    make_arrow_table,
    parse_time,
    read_csv_records,
    read_json_lines,
    list_part_files,
    read_table_rows,
    collect_rows,
    sort_rows,
)

pytestmark = pytest.mark.filterwarnings(
    "ignore:The data lacks", "ignore:.* cannot be ordered"
)

# Listing names grouped by their expected (first sort column, row limit).
LISTINGS = {
    (
        None,
        None,
    ): "authorization_profiles network_access_users posture_grace_period primary_guest",
    (
        None,
        10,
    ): """admin_users endpoints_data guest_devicelogin_audit misconfigured_nas_view pxgrid_direct_data
        posture_assessment_by_condition posture_assessment_by_endpoint registered_endpoints security_group_acls""",
    ("timestamp", 1): "radius_errors_view",
    (
        "timestamp",
        10,
    ): """guest_sponsor_login_and_audit radius_accounting radius_authentications
        radius_authentications_week system_diagnostics_view user_password_changes""",
    (
        "timestamp",
        50,
    ): "radius_authentication_summary radius_auths_summary system_summary",
    (
        "timestamp desc",
        10,
    ): """aaa_diagnostics misconfigured_supplicants_view profiled_endpoints_summary
        radius_accounting_week""",
    ("timestamp desc", 100): "aaa_diagnostics_view",
    ("logged_at", None): "adapter_status",
    (
        "logged_at",
        10,
    ): "guest_accounting tcnac_adapter_status tcnac_vulnerability_assessment_failures",
    (
        "logged_time",
        10,
    ): """tacacs_accounting tacacs_accounting_last_two_days tacacs_authentication_summary
        tacacs_authorizations tacacs_command_accounting""",
    (
        "name",
        None,
    ): """endpoint_identity_groups network_device_groups network_devices radius_authorization_profiles
        security_groups""",
    ("endpoint_purge_id", None): "endpoint_purge_view",
    ("failure_code", None): "failure_code_cause",
    ("hostname", None): "node_list",
    ("logical_profile", None): "logical_profiles",
    ("policyset_name", None): "policy_sets",
    ("profiling_policy_name", None): "profiling_policies",
    ("update_time desc", 10): "user_identity_groups",
}


@pytest.fixture
def views(spark, small_dir):
    return ViewCatalog(spark, small_dir, DEFAULT_AS_OF)


def test_catalog_lists_stored_table_schemas(spark, empty_dir):
    expected = [
        (name, field.name, position, field.dataType.simpleString(), True)
        for name in DEPLOYMENT_TABLES
        for position, field in enumerate(
            from_arrow_schema(pq.read_schema(f"{empty_dir}/{name}.parquet"), True), 1
        )
    ]
    assert collect_rows(jobs.view_catalog(spark, empty_dir)) == sorted(expected)
    assert spark.sql("SELECT * FROM logical_profiles").isEmpty()


def test_every_derived_view_returns_rows(views):
    derived_views = set(views.names()) - set(views.stored)
    samples_df = union_by_name(
        build_listing(views, name, limit=1).selectExpr(f"'{name}' AS view")
        for name in derived_views
    )
    assert {name for (name,) in collect_rows(samples_df)} == derived_views and len(
        derived_views
    ) == 20


def test_configuration_view_has_one_row_per_listed_object(spark, data_dir):
    name_by_id = {
        entry["id"]: entry["name"]
        for entry in brute_force.get_listed_entries(
            read_table_rows(data_dir, "api_responses"), "networkdevice"
        )
    }
    assert collect_rows(jobs.browse_view(spark, data_dir), "name", "id") == sorted(
        (name, device_id) for device_id, name in name_by_id.items()
    )


def test_devices_can_be_filtered_by_type_and_policy_sets_have_status(spark, data_dir):
    switches = jobs.browse_view(spark, data_dir, where="type LIKE '%Switch%'").collect()
    assert 0 < len(switches) < jobs.browse_view(spark, data_dir).count()
    assert all(
        "/" in device["ip_mask"] and device["location"].startswith("Location#")
        for device in switches
    )
    assert ("enabled",) in collect_rows(
        jobs.browse_view(spark, data_dir, preset="policy_sets"), "policyset_status"
    )


def test_every_preset_applies_sort_order_and_limit(spark, tmp_path):
    listing_specs = {
        name: spec for spec, names in LISTINGS.items() for name in names.split()
    }
    sort_columns = sorted({order_by.split()[0] for order_by, _ in LISTINGS if order_by})
    timestamps = [parse_time("01 00:00") + timedelta(minutes=n) for n in range(120)]
    extract = pa.table(
        {
            column: random.Random(column).sample(timestamps, len(timestamps))
            for column in sort_columns
        }
    )
    for name in listing_specs:
        pq.write_table(
            extract, tmp_path / f"{PRESETS.get(name, Preset()).view or name}.parquet"
        )
    views = ViewCatalog(spark, str(tmp_path), DEFAULT_AS_OF)

    assert len(listing_specs) == 49
    for name, (order_by, limit) in listing_specs.items():
        rows = build_listing(views, name).collect()
        assert len(rows) == (limit or len(timestamps)), name
        if order_by:
            expected = sorted(map(str, timestamps), reverse=order_by.endswith(" desc"))[
                :limit
            ]
            assert [str(row[order_by.split()[0]]) for row in rows] == expected, name


def test_missing_columns_are_skipped_with_warning(spark, tmp_path):
    rows = [
        (parse_time(f"{day} 08:00:00.5"), "WARN" if day % 2 else "INFO")
        for day in range(10, 30)
    ]
    for view in ("aaa_diagnostics_view", "user_identity_groups"):
        extract = make_arrow_table(
            "TIMESTAMP timestamp_ntz, MESSAGE_SEVERITY string", rows
        )
        pq.write_table(extract, tmp_path / f"{view}.parquet")
    views = ViewCatalog(spark, str(tmp_path), DEFAULT_AS_OF)

    with pytest.warns(UserWarning, match="lacks.*session_id"):
        listing_df = build_listing(
            views, "aaa_diagnostics", where="message_severity = 'WARN'", limit=2
        )
    assert collect_rows(listing_df) == [
        (f"2024-01-{day} 08:00:00", "WARN") for day in (29, 27)
    ]
    with pytest.warns(UserWarning, match="cannot be ordered by update_time"):
        build_listing(views, "user_identity_groups")
    with pytest.raises(KeyError):
        build_listing(views, "no_such_view")


def test_listings_are_written_with_all_columns(spark, small_dir, views, tmp_path):
    index_df = jobs.view_listings(
        spark,
        small_dir,
        presets=["radius_accounting"],
        where="id % 2 = 0",
        limit=3,
        output=str(tmp_path),
    )
    listing = pq.read_table(tmp_path / "radius_accounting")
    assert listing.column_names == views["radius_accounting"].columns
    assert (
        collect_rows(index_df, "position", "id")
        == list(enumerate(listing["id"].to_pylist(), 1))
        and len(listing) == 3
    )


class TestSavedSql:
    def test_detects_sql_file_by_extension(self, views, tmp_path):
        (tmp_path / "Query.SQL").write_text(
            "SELECT max(timestamp) > :after AS Recent FROM Radius_Errors_View;"
        )
        result_df = run_sql(
            views, f"  {tmp_path}/Query.SQL\n", {"after": parse_time("01 00:00")}
        )
        assert (result_df.columns, collect_rows(result_df)) == (["recent"], [(True,)])

    def test_parameter_binding_prevents_sql_injection(self, views):
        # Synthetic SQL injection payload for this test.
        injection_payload = "x' OR '1' = '1"
        assert collect_rows(
            run_sql(
                views,
                "SELECT count(*), :name FROM admin_audit_log WHERE admin_name = :name",
                {"name": injection_payload},
            )
        ) == [(0, injection_payload)]


class TestEndpointExport:
    def test_every_record_has_all_fields_except_hidden(
        self, spark, small_dir, tmp_path
    ):
        json_lines_df = jobs.endpoints_to_json(
            spark, small_dir, output=f"{tmp_path}/out"
        )
        (keys,) = {tuple(document) for document in read_json_lines(tmp_path / "out")}
        assert len(keys) == 15 and "cf" in keys and "probe_data" not in keys
        assert sort_rows(
            jobs.endpoints_to_json(spark, small_dir, wrapped=True).collect()
        ) == sort_rows(json_lines_df.collect())

    def test_show_and_hide_are_mutually_exclusive(self, spark, small_dir):
        with pytest.raises(ValueError, match="not both"):
            jobs.endpoints_to_json(spark, small_dir, show=["id"], hide=["version"])


def test_rerun_replaces_report_pack_atomically(
    spark, small_dir, tmp_path, stop_at_marker
):
    jobs.report_pack(spark, small_dir, output=str(tmp_path))
    with stop_at_marker("manifest"), pytest.raises(InterruptedError):
        pack.write_pack(
            {"partial": spark.range(1)}, parse_time("02 00:00"), str(tmp_path)
        )
    assert (
        collect_rows(pack.read_manifest(spark, str(tmp_path)), "as_of")
        == [(DEFAULT_AS_OF,)] * 13
    )

    jobs.report_pack(
        spark,
        small_dir,
        as_of=parse_time("20 00:00"),
        file_format="csv",
        output=str(tmp_path),
    )
    manifest = collect_rows(
        pack.read_manifest(spark, str(tmp_path)), "location", "row_count", "as_of"
    )
    assert [
        (location, len(read_csv_records(Path(location))), parse_time("20 00:00"))
        for location, _, _ in manifest
    ] == manifest
    assert len(manifest) == 13


def test_admin_activity_is_partitioned_by_admin_and_sorted_by_timestamp(
    spark, rough_dir, tmp_path
):
    activity = collect_rows(
        admin_activity_last_week(spark, rough_dir, output=f"{tmp_path}/out"),
        "admin_name",
        "timestamp",
    )
    for admin in {name for name, _ in activity}:
        files = list_part_files(tmp_path / f"out/administrator={admin}")
        written_timestamps = [
            timestamp
            for file in files
            for timestamp in pq.read_table(file)["timestamp"].to_pylist()
        ]
        assert written_timestamps == sorted(
            timestamp for name, timestamp in activity if name == admin
        )
