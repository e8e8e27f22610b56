"""Tests for CSV record parsing. All input files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id
from portledger.plans.ingest import jobs as ingest
from portledger.session import override_sql_conf
from portledger.sources import exports
from portledger.sources.csv_records import (
    ORIGIN_COLUMN,
    REASON_TOO_LONG,
    REASON_UNCLOSED_QUOTE,
    Dialect,
    split_fields,
    read_records,
    read_typed,
)
from tests.support import parse_time, collect_rows, table


def parse_reference_records(text: str) -> list[tuple]:
    """Parse text with Python's csv module and return (record number, starting line number, fields) per record."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    records = []
    line_no = 1
    for fields in reader:
        if fields:
            records.append((len(records), line_no, fields))
        line_no = reader.line_num + 1
    return records


@pytest.mark.parametrize("block_bytes", [211, 10**6])
def test_parsing_matches_python_csv_module_for_any_partition_size(
    spark, tmp_path, block_bytes
):
    rng = random.Random(9)
    tokens = ['"', '"', '""', ",", ",", ',"', "\n", "\r\n", "a", " ", "\\", "é🙂", "#"]
    file_contents = [
        "".join(rng.choices(tokens, k=2500)) + 'x"\n',
        '1,"' + "no quote here\n" * 100 + '",2\nlast,',
    ]
    for file_index, text in enumerate(file_contents):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    with override_sql_conf(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    ):
        num_partitions = (
            spark.read.text(f"{tmp_path}/0.csv")
            .select(spark_partition_id())
            .distinct()
            .count()
        )
        records_df = read_records(spark, str(tmp_path))
    parsed_df = records_df.orderBy("line_id").select(
        "record_no", "line_no", split_fields(col("text"))
    )
    assert collect_rows(parsed_df) == [
        record for text in file_contents for record in parse_reference_records(text)
    ]
    assert num_partitions >= len(file_contents[0].encode()) // block_bytes


def test_malformed_records_are_rejected_with_position_and_reason(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(
        b'\xef\xbb\xbfID,Timestamp,event\r\n1,2024-03-10 02:30:00.000001," two\r\nlines\\ "\r\n2,\r\n3,,,\r\n'
        b'4.5,,\r\n5,2024-01-01 10:00:00+02:00,\r\n\r\n6,,""\r\n7,,"cut\r\n8,,swallowed\r\n'
    )
    (tmp_path / "in/b.csv").write_text('site,event,id\nnorth,5" disk,9')
    loaded_df = ingest.load_csv(
        spark, str(tmp_path), files=f"{tmp_path}/in", table="admin_audit_log"
    )
    assert sorted(
        collect_rows(
            loaded_df.select(
                "id",
                "timestamp",
                "event",
                "site",
                "http_code",
                f"{ORIGIN_COLUMN}.line_no",
            )
        )
    ) == [
        (
            1,
            parse_time("2024-03-10 02:30:00.000001"),
            " two\r\nlines\\ ",
            None,
            None,
            2,
        ),
        (6, None, None, None, None, 9),
        (9, None, '5" disk', "north", None, 2),
    ]
    rejected_df = spark.read.parquet(
        f"{tmp_path}/admin_audit_log_rejected.parquet"
    ).where(col("file").endswith("a.csv"))
    assert sorted(
        collect_rows(rejected_df, "record_no", "line_no", "reason", "text")
    ) == [
        (2, 4, "2 fields instead of 3", "2,"),
        (3, 5, "4 fields instead of 3", "3,,,"),
        (4, 6, "id is no bigint", "4.5,,"),
        (5, 7, "timestamp is no timestamp_ntz", "5,2024-01-01 10:00:00+02:00,"),
        (7, 10, REASON_UNCLOSED_QUOTE, '7,,"cut'),
    ]


def test_oversized_record_is_not_reassembled(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a\n"first\n' + "more\n" * 50 + '"\nb\n')
    records_df = read_records(spark, str(tmp_path), Dialect(max_record_bytes=100))
    expected = [(1, "a", None), (2, '"first', REASON_TOO_LONG), (54, "b", None)]
    assert sorted(collect_rows(records_df, "line_no", "text", "reason")) == expected


def test_csv_export_round_trips(spark, tmp_path):
    schema = "n int, text string, raw binary, checks array<struct<name: string, ok: boolean>>"
    source_df = table(
        spark,
        schema,
        [
            (1, 'a\r"b",\n', b"\xc3\x28", [{"name": "x\ny", "ok": True}]),
            (2, None, None, None),
        ],
    )
    exports.write_csv(source_df, f"{tmp_path}/out")
    accepted_df, rejected_df = read_typed(spark, f"{tmp_path}/out", schema)
    assert (
        sorted(accepted_df.drop(ORIGIN_COLUMN).collect()) == source_df.collect()
        and rejected_df.isEmpty()
    )


def test_import_csv_rejects_entire_file_on_malformed_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        '# a "comment\nnode_name, cpu_count\n  "two\n# lines", 8\nb, many\n'
    )
    with pytest.raises(ValueError, match="Line 5 of .*in.csv: cpu_count is no int"):
        ingest.import_csv(
            spark, str(tmp_path), files=f"{tmp_path}/in.csv", table="system_summary"
        )
    assert not (tmp_path / "system_summary.parquet").exists()
