"""Test that key lookups and small incremental loads avoid scanning, shuffling or rewriting the full history."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from portledger.operators import joins
from portledger.plans.accounting import jobs as accounting
from portledger.plans.accounting.session_store import SessionStore
from portledger.plans.assets import jobs as assets
from portledger.plans.ingest import jobs as ingest
from portledger.session import override_sql_conf
from portledger.sources import stored_table
from portledger.sources.arrivals import iter_new_extracts
from portledger.sources.daily_log import DailyLog
from portledger.sources.known_keys import BucketedKeyStore
from portledger.sources.record_log import IndexedLog
from tests.support import parse_time, collect_rows, table, sort_rows, write_table


def count_scanned_rows(df) -> int:
    """Execute a single-scan query and return the number of rows the Parquet reader did not skip."""
    with override_sql_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def history(spark):
    """Build 20 days of 1,000 messages each, two per session. Hashed session IDs make min/max pruning ineffective."""
    timestamp = expr(
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(CAST(id div 1000 AS INT))"
    )
    return spark.range(20_000).withColumns(
        {"timestamp": timestamp, "acct_session_id": expr("md5(string(id div 2))")}
    )


class TestSessionLookup:
    def test_index_prunes_lookup_to_single_day(
        self, spark, history, tmp_path, monkeypatch
    ):
        log = IndexedLog(spark, str(tmp_path), "acct_session_id")
        log.load(history)
        lookup_keys_df = history.where("id = 7000").select("acct_session_id")
        result_df = log.find(lookup_keys_df)
        (file,) = result_df.inputFiles()
        assert count_scanned_rows(result_df) <= 1000 and sorted(
            collect_rows(result_df, "id")
        ) == [(7000,), (7001,)]
        keys = (
            pq.ParquetFile(file.removeprefix("file:"))
            .read()["acct_session_id"]
            .to_pylist()
        )
        assert keys == sorted(keys)

        monkeypatch.setattr(joins, "FEW_KEYS", 0)
        assert sorted(log.find(lookup_keys_df).collect()) == sorted(result_df.collect())

    def test_lookup_skips_most_rows_of_high_volume_day(self, spark, history, tmp_path):
        log = IndexedLog(spark, str(tmp_path), "acct_session_id")
        log.load(history.withColumn("timestamp", expr("TIMESTAMP_NTZ '2024-01-01'")))
        result_df = log.find(history.where("id = 7000").select("acct_session_id"))
        assert count_scanned_rows(result_df) <= 5000 and sorted(
            collect_rows(result_df, "id")
        ) == [(7000,), (7001,)]

    def test_initial_load_writes_extract_without_staging(
        self, spark, tmp_path, monkeypatch
    ):
        def append_to_spy(df, *args):
            input_file_sets.append(set(df.inputFiles()))
            original_append_to(df, *args)

        old_time = parse_time("10 08:00")
        new_time = parse_time("11 08:00")
        rows = [
            (1, old_time, "s"),
            (1, old_time, "s"),
            (2, new_time, None),
            (2, None, "s"),
            (3, new_time, None),
            (4, new_time, "t"),
        ]
        table(
            spark, "id bigint, timestamp timestamp_ntz, key string", rows
        ).write.parquet(f"{tmp_path}/extract")
        extract_df = spark.read.parquet(f"{tmp_path}/extract")
        log = IndexedLog(spark, f"{tmp_path}/log", "key")
        input_file_sets = []
        original_append_to = stored_table.append_to
        monkeypatch.setattr(stored_table, "append_to", append_to_spy)
        log.load(extract_df)
        assert [
            files.issuperset(extract_df.inputFiles()) for files in input_file_sets
        ] == [True, True]
        assert sorted(collect_rows(log.records.read())) == [
            (1, old_time, "s"),
            (2, new_time, "s"),
            *rows[-2:],
        ]
        assert sorted(
            collect_rows(log.find(table(spark, "key string", [("s",), (None,)])), "id")
        ) == [(1,), (2,)]

    def test_daily_log_bloom_filters_skip_most_row_groups(
        self, spark, history, tmp_path
    ):
        log = DailyLog(spark, str(tmp_path))
        log.load(history)
        session_id = history.where("id = 7000").first()["acct_session_id"]
        result_df = log.read().where(col("acct_session_id") == session_id)
        assert count_scanned_rows(result_df) <= 3000 and result_df.count() == 2

    def test_incremental_load_extends_trace_without_rewriting_files(
        self, spark, tmp_path, stop_at_marker
    ):
        def make_record(record_id: int, event_time: str, **columns) -> dict:
            return {"id": record_id, "timestamp": parse_time(event_time), **columns}

        def collect_trace(*session_ids: str) -> list[tuple]:
            trace_df = accounting.session_trace(
                spark, "unread", session_ids=session_ids, store=store_path
            )
            return collect_rows(
                trace_df, "acct_session_id", "position", "view_name", "id", "status"
            )

        data_dir = tmp_path / "data"
        store_path = f"{tmp_path}/store"
        start_record = make_record(
            1,
            "10 08:00",
            acct_session_id="s",
            audit_session_id="A",
            acct_status_type="Start",
        )
        shared_audit_record = make_record(
            3, "11 08:00", acct_session_id="t", audit_session_id="A"
        )
        write_table(
            data_dir,
            "radius_accounting",
            [
                start_record,
                start_record,
                make_record(2, "10 09:00", acct_session_id="S"),
                shared_audit_record,
            ],
        )
        auth_attempts = [
            make_record(1, "10 08:00", audit_session_id="A", passed="Pass"),
            make_record(2, "10 08:00"),
        ]
        write_table(data_dir, "radius_authentications", auth_attempts)
        row_counts_df = ingest.store_sessions(spark, str(data_dir), store=store_path)
        assert [count for _, count in sorted(collect_rows(row_counts_df))] == [0, 3, 2]
        original_mtimes = {
            file: file.stat().st_mtime_ns
            for file in Path(store_path).rglob("*.parquet")
        }

        late_record = make_record(
            9, "02 08:00", acct_session_id="s", audit_session_id="B"
        )
        write_table(data_dir, "radius_accounting", [start_record, late_record], "later")
        write_table(
            data_dir,
            "posture_assessments",
            [make_record(5, "10 08:00", session_id="B", posture_status="Pending")],
        )
        with stop_at_marker("accounting/records/commits"), pytest.raises(
            InterruptedError
        ):
            SessionStore(spark, store_path).catch_up(str(data_dir))
        SessionStore(spark, store_path).catch_up(str(data_dir))
        assert collect_trace("s", "s", "t", "unknown") == [
            ("s", 1, "radius_accounting", 9, None),
            ("s", 2, "posture_assessments", 5, "Pending"),
            ("s", 3, "radius_accounting", 1, "Start"),
            ("s", 4, "radius_authentications", 1, "Pass"),
            ("t", 1, "radius_authentications", 1, "Pass"),
            ("t", 2, "radius_accounting", 3, None),
        ]
        assert original_mtimes == {
            file: file.stat().st_mtime_ns for file in original_mtimes
        }


class TestKnownKeys:
    def test_shuffles_only_candidate_rows(self, spark, tmp_path, capsys):
        path = f"{tmp_path}/it's known"
        for start in (0, 500):
            keys_df = spark.range(start, start + 1000).selectExpr("string(id)")
            BucketedKeyStore(spark, path, buckets=3 + start).add(keys_df, "id")
        key_store = BucketedKeyStore(spark, path)
        candidates_df = table(
            spark,
            "n int, mac string",
            [(1, "7"), (3, "new"), (2, "new"), (4, "1499"), (5, None)],
        )
        new_df = key_store.new_only(candidates_df, "mac", ["n"])
        new_df.explain()
        plan = capsys.readouterr().out
        assert (collect_rows(new_df), key_store.buckets, key_store.read().count()) == (
            [(2, "new")],
            3,
            1500,
        )
        assert (
            "Bucketed: true" in plan
            and "Exchange" not in plan.partition("LocalTableScan")[2]
        )

    def test_indexed_import_matches_unindexed_import(self, spark, small_dir, tmp_path):
        with pytest.raises(FileNotFoundError):
            assets.endpoint_import_files(spark, small_dir, index=str(tmp_path))
        ingest.index_endpoints(spark, small_dir, index=str(tmp_path))
        indexed_df = assets.endpoint_import_files(spark, small_dir, index=str(tmp_path))
        assert (
            sort_rows(collect_rows(indexed_df))
            == sort_rows(collect_rows(assets.endpoint_import_files(spark, small_dir)))
            != []
        )


class TestArrivals:
    @pytest.fixture
    def extracts(self, spark, tmp_path):
        def write_and_iter_extracts(name: str, ids: range):
            write_table(tmp_path, "radius_accounting", [{"id": n} for n in ids], name)
            return iter_new_extracts(
                spark, str(tmp_path), "radius_accounting", f"{tmp_path}/arrivals", 3
            )

        return write_and_iter_extracts

    def test_incremental_extracts_read_only_new_files(self, spark, tmp_path, extracts):
        assert [extract.rows.count() for extract in extracts("first", range(300))] == [
            100
        ] * 3
        incremental_dfs = [
            extract.rows for extract in extracts("second", range(300, 330))
        ]
        assert [df.count() for df in incremental_dfs] == [10] * 3
        assert {
            re.sub(".*/", "", file)
            for df in incremental_dfs
            for file in df.inputFiles()
        } == {"second.parquet"}
        assert not list(
            iter_new_extracts(
                spark, str(tmp_path), "radius_accounting", f"{tmp_path}/arrivals", 3
            )
        )

    def test_interrupted_batch_is_replayed_unchanged(self, extracts):
        next(extracts("first", range(3)))
        resumed = [
            (extract.label, collect_rows(extract.rows, "id"))
            for extract in extracts("second", range(-1, 0))
        ]
        assert resumed == [
            ("0-0", [(0,)]),
            ("0-1", [(1,)]),
            ("0-2", [(2,)]),
            ("1-0", [(-1,)]),
        ]
