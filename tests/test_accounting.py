import random
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql.functions import col, lit

from portledger.plans.accounting import incidents, jobs, messages, sessions, usage
from portledger.plans.accounting.codes import DEVICE_ON, INTERIM, START, STOP
from portledger.plans.accounting.session_table import SessionTable, build_session_rows
from portledger.sources.daily_log import DailyLog
from tests.support import parse_time, make_log_df, collect_rows, sort_rows

NOON = parse_time("30 12:00")
SESSION_HISTORIES = {
    "just started": [(START, "30 10:00")],
    "stopped": [(START, "30 09:00"), (STOP, "30 10:00")],
    "updated": [(START, "30 08:00"), (INTERIM, "30 09:00")],
    "updated, then stopped": [
        (START, "30 08:00"),
        (INTERIM, "30 09:00"),
        (STOP, "30 10:00"),
    ],
    "ghost": [(START, "28 12:00")],
    "expired": [(START, "20 12:00")],
    "exactly a day": [(START, "29 12:00")],
    "exactly five days": [(START, "25 12:00")],
    "start lost": [(INTERIM, "30 11:00")],
    "restart": [(DEVICE_ON, "30 11:30"), (None, "10 00:00")],
    None: [(START, "30 08:00")],
}


def make_accounting_df(spark, rows: list[dict]):
    return make_log_df(spark, "radius_accounting", rows)


def make_accounting_row(session_id, code, timestamp, **extra_fields) -> dict:
    timestamp = parse_time(timestamp) if isinstance(timestamp, str) else timestamp
    return {
        "acct_session_id": session_id,
        "syslog_message_code": code,
        "timestamp": timestamp,
        **extra_fields,
    }


@pytest.fixture
def histories(spark):
    return make_accounting_df(
        spark,
        [
            make_accounting_row(session_id, *event)
            for session_id, events in SESSION_HISTORIES.items()
            for event in events
        ],
    )


class TestSessions:
    def test_list_sessions_uses_max_code_and_sorts_oldest_first(self, histories):
        assert collect_rows(
            sessions.list_sessions(histories, NOON), "acct_session_id", "state"
        ) == [
            ("expired", "!"),
            ("exactly five days", "!"),
            ("ghost", "!"),
            ("exactly a day", "▷"),
            ("updated", "⧖"),
            ("updated, then stopped", "⧖"),
            (None, "▷"),
            ("stopped", "□"),
            ("just started", "▷"),
            ("start lost", "⧖"),
        ]

    def test_active_sessions_sort_newest_first_and_break_ties_by_id(self, histories):
        active_sessions = collect_rows(
            sessions.get_active_sessions(histories, NOON, limit=4), "acct_session_id"
        )
        assert active_sessions == [
            ("start lost",),
            ("just started",),
            ("updated",),
            ("updated, then stopped",),
        ]

    def test_open_sessions_require_start_no_stop_and_recent_message(self, histories):
        assert sorted(
            collect_rows(
                sessions.get_open_sessions(histories, NOON),
                "acct_session_id",
                "ghosted",
                "duration",
            )
        ) == [
            ("exactly a day", False, 86400),
            ("ghost", True, 172800),
            ("just started", False, 7200),
            ("updated", False, 14400),
        ]

    def test_expired_state_appears_only_with_long_lookback(self, histories):
        states = collect_rows(
            sessions.get_session_states(histories, NOON, [4, 30]),
            "lookback_days",
            "acct_session_id",
            "state",
        )
        assert sorted(row for row in states if row[2] in "∅⛝") == [
            (4, "ghost", "∅"),
            (30, "exactly five days", "∅"),
            (30, "expired", "⛝"),
            (30, "ghost", "∅"),
        ]

    def test_status_includes_device_restarts(self, histories):
        assert collect_rows(
            sessions.get_session_status(histories, NOON, limit=1), "status", "logs"
        ) == [("⏻", 1)]

    def test_builds_timeline_for_single_session(self, histories):
        assert collect_rows(
            sessions.build_session_timelines(histories, NOON, "restart"),
            "position",
            "state",
        ) == [(1, "!"), (2, "▷")]


def test_stop_to_start_ratio_rounds_exactly_and_is_zero_without_starts(spark):
    statuses = (
        [("Start", "29 08:15")] * 200
        + [("Stop", "29 08:59")] * 29
        + [("Stop", "29 09:00"), (None, "29 09:01")]
    )
    accounting_df = make_accounting_df(
        spark,
        [
            {"acct_status_type": status, "timestamp": parse_time(timestamp)}
            for status, timestamp in statuses
        ],
    )
    counts = collect_rows(
        messages.count_messages_by_time(accounting_df, "hour"),
        "hour",
        "stop_to_start",
        "total",
    )
    assert counts == [("2024-01-29 08", 0.15, 229), ("2024-01-29 09", 0.0, 2)]


def test_license_peaks_match_brute_force_counts(spark):
    rng = random.Random(1)
    time_grid = [
        parse_time("01 00:00") + timedelta(hours=6 * step)
        for step in [*range(20), *range(60, 70), *range(110, 124)]
    ]
    time_grid += [timestamp + timedelta(seconds=1.5) for timestamp in time_grid[::3]]
    events = [
        (
            f"s{rng.randrange(90)}",
            rng.choice([START, START, STOP, INTERIM]),
            rng.choice(time_grid),
        )
        for _ in range(200)
    ]

    leases = []
    for session_id in {event_session_id for event_session_id, _, _ in events}:
        times_by_code = {
            code: [
                timestamp
                for event_session_id, event_code, timestamp in events
                if (event_session_id, event_code) == (session_id, code)
            ]
            for code in (START, STOP, INTERIM)
        }
        if times_by_code[START]:
            leases.append(
                (
                    min(times_by_code[START]),
                    min(
                        times_by_code[STOP],
                        default=max(times_by_code[START] + times_by_code[INTERIM])
                        + timedelta(5),
                    ),
                )
            )
    expected = []
    for day in (
        date(2024, 1, day_of_month)
        for day_of_month in range(
            min(start for start, end in leases if end > start).day, 31
        )
    ):
        timestamps = sorted(
            [
                datetime.combine(day, time.min),
                *[timestamp for timestamp in time_grid if timestamp.date() == day],
            ]
        )
        license_counts = [
            sum(start <= timestamp < end for start, end in leases)
            for timestamp in timestamps
        ]
        expected.append(
            (
                day,
                max(license_counts),
                timestamps[license_counts.index(max(license_counts))],
            )
        )
    assert (
        collect_rows(
            usage.compute_daily_license_peaks(
                make_accounting_df(
                    spark, [make_accounting_row(*event) for event in events]
                ),
                NOON,
            )
        )
        == expected
    )


def test_license_released_at_midnight_is_not_counted_that_day(spark):
    accounting_df = make_accounting_df(
        spark,
        [
            make_accounting_row("s", START, "27 23:00"),
            make_accounting_row("s", STOP, "29 00:00"),
        ],
    )
    peaks = collect_rows(
        usage.compute_daily_license_peaks(accounting_df, NOON), "peak", "peak_at"
    )
    assert peaks == [
        (1, parse_time("27 23:00")),
        (1, parse_time("28 00:00")),
        (0, parse_time("29 00:00")),
        (0, parse_time("30 00:00")),
    ]


def test_traffic_handles_counter_wraparound_and_retransmission(spark):
    readings = [
        (20, "30 01:00", 5),
        (10, "29 23:00", 2**32 - 10),
        (10, "30 00:01", 2**32 - 10),
        (30, "30 02:00", None),
    ]
    rows = [
        make_accounting_row(
            "s",
            INTERIM,
            timestamp,
            acct_session_time=seconds,
            acct_input_octets=octets,
            acct_output_octets=seconds,
        )
        for seconds, timestamp, octets in readings
    ]
    assert sort_rows(
        usage.compute_traffic_per_user_day(make_accounting_df(spark, rows)).collect()
    ) == [
        (None, date(2024, 1, 29), 2**32 - 10, 10, 1),
        (None, date(2024, 1, 30), 15, 10, 1),
    ]


def test_returning_to_previous_ip_starts_new_interval(spark):
    observations = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, "b"), (5, "a")]
    rows = [
        make_accounting_row(
            "s", INTERIM, f"30 0{hour}:00", id=hour, framed_ip_address=ip
        )
        for hour, ip in observations
    ]
    history_df = usage.build_ip_address_history(make_accounting_df(spark, rows))
    assert sorted(
        collect_rows(history_df, "stretch", "ip", "last_seen", "replaced_at", "events")
    ) == [
        (1, "a", parse_time("30 02:00"), parse_time("30 04:00"), 2),
        (2, "b", parse_time("30 04:00"), parse_time("30 05:00"), 1),
        (3, "a", parse_time("30 05:00"), None, 1),
    ]


class TestDailyLog:
    def test_deduplicates_overlapping_out_of_order_batches(self, spark, tmp_path):
        accounting_df = make_accounting_df(
            spark,
            [
                make_accounting_row(session_id, START, f"{day} 12:00")
                for session_id, day in zip(["a", "b", "", "c"], (28, 29, 30, 28))
            ],
        )
        daily_log = DailyLog(spark, str(tmp_path / "log"))
        daily_log.load(accounting_df.where("id >= 3").withColumn("SITE", lit("north")))
        daily_log.load(
            accounting_df.where("id <= 3")
            .union(accounting_df.where("id = 1"))
            .toDF(*[name.upper() for name in accounting_df.columns])
        )
        daily_log.load(accounting_df)
        assert sorted(
            collect_rows(daily_log.read(), "id", "acct_session_id", "site")
        ) == [
            (1, "a", None),
            (2, "b", None),
            (3, None, "north"),
            (4, "c", "north"),
        ]
        assert sorted(
            partition_dir.name for partition_dir in tmp_path.glob("log/day=*")
        ) == [f"day=2024-01-{day}" for day in (28, 29, 30)]

    def test_temporary_files_from_killed_load_are_not_committed(self, spark, tmp_path):
        accounting_df = make_accounting_df(
            spark, [make_accounting_row("a", START, "28 12:00")]
        )
        finished_task_dir = (
            tmp_path / "_temporary/0/task_202401300000_0001_m_000000/day=2024-01-28"
        )
        accounting_df.write.parquet(str(finished_task_dir))
        daily_log = DailyLog(spark, str(tmp_path))
        daily_log.load(accounting_df)
        assert daily_log.read().count() == 1

    def test_load_job_registers_log_as_view(self, spark, small_dir):
        daily_counts_df = jobs.accounting_log_load(spark, small_dir, view="loaded")
        assert spark.table("loaded").count() == sum(
            record_count for (record_count,) in collect_rows(daily_counts_df, "records")
        )


def test_session_table_merge_handles_overlapping_repeated_and_interrupted_extracts(
    spark, histories, tmp_path, stop_at_marker
):
    def make_extract(min_id, max_id):
        return histories.union(histories).where(col("id").between(min_id, max_id))

    SessionTable(spark, str(tmp_path)).merge(make_extract(3, 6))
    with stop_at_marker("sessions/commits/"), pytest.raises(InterruptedError):
        SessionTable(spark, str(tmp_path)).merge(make_extract(5, 99))
    resumed_table = SessionTable(spark, str(tmp_path))
    for id_range in [(3, 6), (1, 9), (5, 99)]:
        resumed_table.merge(make_extract(*id_range))
    assert [label.partition("_")[0] for label in resumed_table.table.labels()] == [
        "3",
        "1",
        "5",
    ]
    assert sort_rows(resumed_table.read().collect()) == sort_rows(
        build_session_rows(histories).collect()
    )


def test_live_sessions_exclude_updated_then_stopped_session(histories):
    live_session_ids = [
        session_id
        for (session_id,) in collect_rows(
            sessions.get_live_sessions(histories, NOON), "acct_session_id"
        )
    ]
    assert live_session_ids == [
        "ghost",
        "exactly a day",
        None,
        "updated",
        "just started",
        "start lost",
    ]


def test_live_sessions_exclude_session_stopped_before_lookback_window(spark):
    rows = [
        make_accounting_row("old", STOP, "10 08:00"),
        make_accounting_row("old", INTERIM, "30 08:00"),
        make_accounting_row("new", START, "30 09:00"),
    ]
    assert collect_rows(
        sessions.get_live_sessions(make_accounting_df(spark, rows), NOON),
        "acct_session_id",
    ) == [("new",)]


def test_sessions_can_be_listed_longest_first(spark):
    durations = {"short": 5, "unknown": None, "long": 50}
    rows = [
        {
            "acct_session_id": session_id,
            "syslog_message_code": STOP,
            "acct_session_time": seconds,
        }
        for session_id, seconds in durations.items()
    ]
    sessions_df = sessions.list_sessions(
        make_accounting_df(spark, rows), NOON, longest_first=True
    )
    assert collect_rows(sessions_df, "acct_session_id") == [
        ("long",),
        ("short",),
        ("unknown",),
    ]


def test_first_restart_within_five_days_ends_session(spark):
    events = [
        ("cut", INTERIM, "10 00:00"),
        ("expired", START, "09 23:59:59"),
        ("stopped", STOP, "12 00:00"),
        ("same instant", START, "15 00:00"),
        *[
            (None, DEVICE_ON, timestamp)
            for timestamp in ("16 00:00", "15 00:00", "15 00:00")
        ],
    ]
    rows = [
        {
            "nas_ip_address": "switch",
            "acct_session_id": session_id,
            "syslog_message_code": code,
            "timestamp": parse_time(timestamp),
        }
        for session_id, code, timestamp in events
    ]
    ended_sessions_df = incidents.find_sessions_ended_by_restart(
        make_accounting_df(spark, [*rows, rows[0] | {"nas_ip_address": "another"}])
    )
    assert sorted(collect_rows(ended_sessions_df, "acct_session_id", "restart_id")) == [
        ("cut", 6),
        ("same instant", 5),
    ]


def test_cloned_mac_sessions_match_brute_force_pairwise_comparison(spark):
    rng, intervals = random.Random(8), {}
    for session_number in range(300):
        start = NOON + timedelta(minutes=rng.randrange(400))
        session_key = (
            rng.choice("AAB") * 12,
            f"device {rng.randrange(9)}",
            str(session_number),
        )
        intervals[session_key] = (
            start,
            start + timedelta(minutes=rng.choice([0, 1, 2, 3, 5, 70])),
        )
    expected = []
    for session_key, (start, end) in intervals.items():
        overlaps = [
            (max(start, other_start), device)
            for (mac, device, _), (other_start, other_end) in intervals.items()
            if mac == session_key[0]
            and device != session_key[1]
            and max(start, other_start) < min(end, other_end)
        ]
        if overlaps:
            expected.append(
                (
                    *session_key,
                    start,
                    end,
                    len(overlaps),
                    len({device for _, device in overlaps}),
                    min(overlaps)[0],
                )
            )

    columns = (
        "calling_station_id",
        "nas_ip_address",
        "acct_session_id",
        "timestamp",
        "syslog_message_code",
    )
    rows = [
        dict(zip(columns, (*session_key, timestamp, INTERIM)))
        for session_key, interval in intervals.items()
        for timestamp in interval
    ]
    assert sorted(
        collect_rows(
            incidents.find_cloned_mac_sessions(make_accounting_df(spark, rows))
        )
    ) == sorted(expected)
