import math
from collections import defaultdict
from datetime import timedelta

from portledger.plans.authentication import (
    attempts,
    identities,
    jobs,
    last_seen,
    outcomes,
)
from tests.support import (
    parse_time,
    make_log_df,
    read_table_rows,
    collect_rows,
    sort_rows,
)

NOON = parse_time("30 12:00")


def make_authentications_df(spark, rows: list[dict]):
    return make_log_df(spark, "radius_authentications", rows)


def test_totals_include_rows_without_valid_outcome_or_response_time(spark):
    rows = [
        {"timestamp": parse_time("29 08:10"), "passed": "Pass", "response_time": 1},
        {"timestamp": parse_time("29 08:20"), "passed": "Pass", "response_time": 2},
        {"timestamp": parse_time("29 08:30"), "passed": "Fail"},
        {"timestamp": parse_time("29 09:00"), "passed": "pass"},
    ]
    assert collect_rows(
        outcomes.aggregate_by_time(
            make_authentications_df(spark, rows), "hour", ["node_name"]
        )
    ) == [
        ("2024-01-29 08", None, 2, 1, 3, "33%", 2, 2),
        ("2024-01-29 09", None, 0, 0, 1, None, None, None),
    ]


def test_policy_report_groups_by_hidden_access_service_column(spark):
    rows = [
        {
            "access_service": "a",
            "location": "EU#HQ",
            "device_name": "d1",
            "passed": "Pass",
            "response_time": 12,
        },
        {
            "access_service": "a",
            "location": "EU#HQ",
            "device_name": "d2",
            "passed": "Pass",
            "response_time": 13,
        },
        {"access_service": "b", "location": "US#HQ", "passed": "Fail"},
        {"access_service": "b", "location": "EU#Lab", "passed": "Pass"},
    ]
    report_df = outcomes.aggregate_by_policy(
        make_authentications_df(spark, rows),
        NOON,
        location_like="%HQ",
        count_devices=True,
    )
    assert collect_rows(
        report_df, "authz_rule", "authz_profile", "rt_avg", "devices", "fail_pct"
    ) == [
        ("-", "ACCESS-REJECT", "      13ms", 2, "0%"),
        ("-", "ACCESS-REJECT", "ms", 0, "100%"),
    ]


def test_location_rollup_counts_endpoint_once_per_ancestor(spark):
    rows = [
        {"location": location, "calling_station_id": "m"}
        for location in ("A#B", "A#BB", "A", None)
    ]
    rollup_rows = collect_rows(
        outcomes.roll_up_by_location(make_authentications_df(spark, rows)),
        "path",
        "depth",
        "total",
        "endpoints",
    )
    assert sorted(rollup_rows) == [("A", 1, 3, 1), ("A#B", 2, 1, 1), ("A#BB", 2, 1, 1)]


def test_last_seen_uses_column_maxima_while_idle_endpoints_use_latest_attempt(spark):
    authentications_df = make_authentications_df(
        spark,
        [
            {
                "calling_station_id": "m",
                "timestamp": parse_time("01 08:00"),
                "username": "zoe",
                "passed": "Pass",
            },
            {
                "calling_station_id": "m",
                "timestamp": parse_time("02 08:00"),
                "username": "amy",
                "passed": "Fail",
            },
            {"calling_station_id": "just in time", "timestamp": parse_time("20 12:00")},
        ],
    )
    idle_threshold = timedelta(days=10)
    assert collect_rows(
        last_seen.get_endpoints_last_seen(authentications_df, NOON, idle_threshold),
        "timestamp",
        "username",
        "passed",
    ) == [("2024-01-02 08:00:00", "zoe", "Pass")]
    assert collect_rows(
        last_seen.get_idle_endpoints(authentications_df, NOON, idle_threshold),
        "username",
        "passed",
    ) == [("amy", "Fail")]


def test_errors_without_valid_code_are_grouped_under_null(spark):
    reasons = ["5411 Timed out", "5411", "No code", "12345678901 Too long", None]
    authentications_df = make_authentications_df(
        spark, [{"passed": "Fail", "failure_reason": reason} for reason in reasons]
    )
    assert collect_rows(attempts.count_errors_by_code(authentications_df)) == [
        (None, 3, "Too long"),
        (5411, 2, "Timed out"),
    ]


def test_attempts_are_ordered_by_subsecond_timestamp_then_id(spark):
    timestamps_by_device = {
        "first": "30 11:30:00.1",
        "third": "30 11:30:00.9",
        "second": "30 11:30:00.1",
    }
    rows = [
        {"device_name": name, "timestamp": parse_time(timestamp), "username": "INVALID"}
        for name, timestamp in timestamps_by_device.items()
    ]
    assert collect_rows(
        attempts.get_recent_attempts(make_authentications_df(spark, rows), NOON),
        "device_name",
    ) == [
        ("first",),
        ("second",),
        ("third",),
    ]
    assert collect_rows(
        attempts.get_masked_user_attempts(
            make_authentications_df(spark, rows), limit=2
        ),
        "device_name",
    ) == [("third",), ("second",)]


def test_identity_clusters_link_macs_by_normalized_username(spark):
    mac_a, mac_b, mac_c, mac_d = (digit * 12 for digit in "ABCD")
    mac_account_pairs = [
        (mac_c, "CORP\\Ann"),
        (mac_b, "ann@corp"),
        (mac_b.lower(), "bo"),
        (mac_a, "x\\y\\BO@z"),
        (mac_d, mac_a),
        (mac_d, "@realm"),
        ("short", "ann"),
    ]
    rows = [
        {
            "calling_station_id": mac,
            "username": username,
            "authentication_method": "dot1x",
        }
        for mac, username in mac_account_pairs
    ]
    rows.append(
        {"calling_station_id": mac_d, "username": "ann", "authentication_method": "mab"}
    )
    clusters_df = identities.build_identity_clusters(
        make_authentications_df(spark, [row | {"passed": "Pass"} for row in rows])
    )
    assert sort_rows(clusters_df.collect()) == [
        (mac_a, mac_a, 3, 2),
        (mac_b, mac_a, 3, 2),
        (mac_c, mac_a, 3, 2),
        (mac_d, mac_d, 1, 1),
    ]


def assert_percentiles_within_tolerance(row, sorted_values) -> None:
    count = len(sorted_values)
    assert (row["samples"], row["max_ms"]) == (count, sorted_values[-1])
    for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
        min_rank = max(1, math.floor((quantile - 0.001) * count))
        max_rank = math.ceil((quantile + 0.001) * count)
        assert row[column] in sorted_values[min_rank - 1 : max_rank]


def test_percentiles_within_tolerance_for_small_groups(spark, rough_dir):
    response_times_by_group = defaultdict(list)
    for row in read_table_rows(rough_dir, "radius_authentications"):
        if row["response_time"] is not None:
            response_times_by_group[row["node_name"], row["timestamp"].date()].append(
                row["response_time"]
            )
    result = jobs.response_time_percentiles(spark, rough_dir).collect()
    assert len(result) == len(response_times_by_group)
    for row in result:
        assert_percentiles_within_tolerance(
            row, sorted(response_times_by_group[row["node_name"], row["day"]])
        )


def test_percentiles_within_tolerance_for_group_larger_than_sketch(spark):
    select_exprs = [
        "'n' AS node_name",
        "TIMESTAMP_NTZ '2024-01-01' AS timestamp",
        "id * 7919 % 300000 AS response_time",
    ]
    (row,) = outcomes.estimate_response_percentiles(
        spark.range(300_000).selectExpr(*select_exprs)
    ).collect()
    assert_percentiles_within_tolerance(row, range(300_000))


def test_summary_is_written_per_hour_user_and_security_group(
    spark, small_dir, tmp_path
):
    report_df = jobs.auths_by_security_group(
        spark, small_dir, output=f"{tmp_path}/summary"
    )
    summary_df = spark.read.parquet(f"{tmp_path}/summary")
    assert summary_df.columns[:3] == ["timestamp", "username", "security_group"]
    assert sum(row["passed_count"] for row in summary_df.collect()) == sum(
        row["passed"] for row in report_df.collect()
    )
