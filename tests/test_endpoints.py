import string
from collections import defaultdict
from datetime import timedelta

import pytest

from portledger.plans.endpoints import behaviour, jobs, listings, profiling
from portledger.plans.posture import compliance
from tests.support import (
    parse_time,
    make_log_df,
    read_table_rows,
    collect_rows,
    table,
    write_table,
)


def make_endpoints_df(spark, rows: list[dict]):
    return table(
        spark,
        "endpoints_data",
        [{"create_time": parse_time("10 00:00")} | row for row in rows],
    )


@pytest.fixture
def makers(spark):
    entries = [
        ("0A0000", "Radio (UK)"),
        ("000001", "Radio (UK)"),
        ("000002", "RADIO"),
        ("000003", ""),
    ]
    return table(spark, "oui string, organization string", entries)


def test_flags_and_optionally_filters_randomized_macs(spark):
    endpoints_df = make_endpoints_df(
        spark, [{"mac_address": mac} for mac in ("0a:00", "03:00", "02:00")]
    )
    assert collect_rows(listings.flag_randomized_macs(endpoints_df), "random") == [
        ("2",),
        ("✕",),
        ("a",),
    ]
    assert collect_rows(
        listings.flag_randomized_macs(endpoints_df, only_random=True), "mac_address"
    ) == [("02:00",), ("0a:00",)]


def test_every_endpoint_predates_empty_authentication_log(spark):
    accounting_df = make_log_df(
        spark,
        "radius_accounting",
        [{"calling_station_id": "aa-bb"}, {"calling_station_id": None}],
    )
    never_authenticated_df = behaviour.find_never_authenticated(
        make_endpoints_df(spark, [{"mac_address": "AA:BB"}]),
        make_log_df(spark, "radius_authentications", []),
        accounting_df,
    )
    assert collect_rows(
        never_authenticated_df, "attempted", "has_accounting", "predates_log"
    ) == [(False, True, True)]


def test_rolling_estimates_are_close_to_exact_counts(spark, rough_dir):
    macs_by_day = defaultdict(set)
    for row in read_table_rows(rough_dir, "radius_accounting"):
        if row["calling_station_id"] is not None:
            mac = (
                row["calling_station_id"]
                .strip()
                .translate(dict.fromkeys(map(ord, string.punctuation)))
                .upper()
            )
            macs_by_day[row["timestamp"].date()].add(mac)
    result = collect_rows(jobs.rolling_distinct_endpoints(spark, rough_dir))
    assert sorted(day for day, *_ in result) == sorted(macs_by_day)
    for day, *estimates in result:
        for window_days, estimate in zip((1, 7, 30), estimates):
            exact_count = len(
                set().union(
                    *[
                        macs_by_day.get(day - timedelta(days_ago), set())
                        for days_ago in range(window_days)
                    ]
                )
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize(
    "batches",
    [
        ["id > 0"],
        ["id % 2 = 0", "id % 2 = 1", "id % 2 = 0"],
        ["id % 2 = 1", "id % 2 = 0"],
    ],
    ids=len,
)
def test_profile_merge_is_independent_of_batching(spark, tmp_path, batches):
    snapshot = [
        {"mac_address": "tied"},
        {"mac_address": "static", "static_assignment": "true"},
        {"mac_address": "current", "update_time": parse_time("20 00:00")},
    ]
    profile_updates = [
        ("tied", "A"),
        ("tied", "B"),
        ("new", "A"),
        ("new", "B"),
        ("static", "A"),
        ("current", "A"),
        ("tied", None),
    ]
    rows = [
        {
            "endpoint_id": mac,
            "endpoint_profile": profile,
            "timestamp": parse_time("20 00:00"),
        }
        for mac, profile in profile_updates
    ]
    for batch_filter in batches:
        endpoint_table = profiling.EndpointTable(spark, str(tmp_path))
        endpoint_table.start(make_endpoints_df(spark, snapshot))
        endpoint_table.merge(
            make_log_df(spark, "profiled_endpoints_summary", rows).where(batch_filter)
        )
    assert sorted(
        collect_rows(endpoint_table.read(), "mac_address", "endpoint_policy", "change")
    ) == [
        ("current", None, "kept"),
        ("new", "B", "inserted"),
        ("static", None, "kept"),
        ("tied", "B", "updated"),
    ]


def test_noncompliant_sessions_use_only_latest_assessment(spark):
    sessions = [("relapsed", "aa:01"), ("mended", "AA:02"), ("nameless", None)]
    start_rows = [
        {
            "acct_session_id": session_id,
            "syslog_message_code": 3000,
            "calling_station_id": mac,
        }
        for session_id, mac in sessions
    ]
    assessments = [
        ("AA-01", "Compliant"),
        ("AA01", "NonCompliant"),
        ("AA:02", "NonCompliant"),
        ("aa:02", None),
        (None, "NonCompliant"),
    ]
    noncompliant_df = compliance.find_noncompliant_sessions(
        make_log_df(spark, "radius_accounting", start_rows),
        make_log_df(
            spark,
            "posture_assessments",
            [
                {"endpoint_mac_address": mac, "posture_status": status}
                for mac, status in assessments
            ],
        ),
        parse_time("30 12:00"),
    )
    assert collect_rows(noncompliant_df, "acct_session_id", "mac") == [
        ("relapsed", "AA01")
    ]


@pytest.mark.parametrize(
    ("options", "respelled"),
    [
        ({}, "00-1A-2B-3C-4D-5E"),
        ({"style": "1b", "separator": ":"}, "00:1A:2B:3C:4D:5E"),
        ({"style": "2b", "separator": "."}, "001A.2B3C.4D5E"),
        ({"style": "0"}, "001A2B3C4D5E"),
    ],
)
def test_mac_column_rewrite_reformats_any_column_in_table_copy(
    spark, tmp_path, options, respelled
):
    unchanged_values = [" 001a2b3c4d5e", "10.1.2.3", None]
    rows = [
        {"id": str(i), "hostname": value, "version": "v"}
        for i, value in enumerate(["001a.2b3c.4d5e", *unchanged_values])
    ]
    write_table(tmp_path, "endpoints_data", rows)
    job_options = {
        "table": "endpoints_data",
        "column": "hostname",
        "output": f"{tmp_path}/out",
    }
    jobs.mac_column_rewrite(spark, str(tmp_path), **job_options, **options)
    output_rows = read_table_rows(f"{tmp_path}/out", "endpoints_data")
    assert [(row["hostname"], row["version"]) for row in output_rows] == [
        (value, "v") for value in (respelled, *unchanged_values)
    ]


def test_mac_column_rewrite_rejects_unknown_style(spark, small_dir):
    with pytest.raises(ValueError, match="Unknown style"):
        jobs.mac_column_rewrite(spark, small_dir, style="3b")
