"""Streaming tests that add files to a source directory and process them incrementally with a single checkpoint."""

from datetime import timedelta

import pytest
from portledger.streaming.accounting import MessageCounts
from portledger.streaming.runtime import TriggerConfig, read_table_stream
from tests.support import parse_time, collect_rows, write_table


def make_endpoint_row(mac_address: str, create_time: str = "10 08:00:30") -> dict:
    return {"mac_address": mac_address, "create_time": parse_time(create_time)}


def make_session_start_rows(*timestamps: str) -> list[dict]:
    return [
        {"timestamp": parse_time(timestamp), "acct_status_type": "Start"}
        for timestamp in timestamps
    ]


class TestCounts:

    def test_follow_mode_processes_new_files(self, spark, tmp_path):
        write_table(tmp_path, "radius_accounting", make_session_start_rows("01 08:00"))
        trigger = TriggerConfig(follow=True, period=timedelta(seconds=5))
        counts = MessageCounts(spark, f"{tmp_path}/out")
        query = counts.start(
            read_table_stream(
                spark, str(tmp_path), "radius_accounting", counts.folder, trigger
            ),
            trigger,
        )
        try:
            write_table(
                tmp_path,
                "radius_accounting",
                make_session_start_rows("01 08:30"),
                "_incoming",
            )
            (tmp_path / "radius_accounting.parquet/_incoming.parquet").rename(
                tmp_path / "radius_accounting.parquet/new.parquet"
            )
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_rows(counts.read(), "total") == [(2,)]
