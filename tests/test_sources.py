import json
import re
import uuid
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, lit, unhex

from portledger import workspace
from portledger.plans.ingest import jobs as ingest
from portledger.session import override_sql_conf
from portledger.sources import exports, registry
from portledger.sources.schemas import conform_to_schema
from portledger.sources.stored_table import StoredTable
from portledger.sources.tables import FilteredFolder, split_id_ranges, read_table
from portledger.sources.text_files import read_lines
from tests.support import (
    parse_time,
    read_csv_records,
    read_json_lines,
    list_part_files,
    collect_rows,
    table,
    sort_rows,
)

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    "two\r\nlines\n",
    "\r",
    "  padded\t",
    "back\\slash\\",
    "#hash",
    "né 🙂",
    "null",
    None,
]


class TestWorkspace:
    def test_materialize_writes_under_checkpoint_dir(self, spark):
        (file,) = workspace.materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in file

    def test_staging_scope_deletes_only_its_own_staged_data(self, spark, tmp_path):
        df = spark.range(0, 3, 1, 1)
        outer_df = workspace.materialize(df)
        with workspace.staging_scope(spark):
            staged_df = workspace.materialize(df)
            result_df = workspace.materialize(df, f"{tmp_path}/result")
            staging_dir = staged_df.inputFiles()[0].rpartition("/")[0]
        assert (
            outer_df.count(),
            result_df.count(),
            workspace.list_folder(spark, staging_dir),
        ) == (3, 3, [])

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestTables:
    def test_conform_to_schema_normalizes_columns_and_types(self, spark):
        raw_df = table(spark, "Extra string, ID string, NAME string", [("", "7", "")])
        conformed_df = conform_to_schema(
            raw_df, "id bigint, seen timestamp_ntz, name string", empty_is_null=True
        )
        assert conformed_df.dtypes == [
            ("id", "bigint"),
            ("seen", "timestamp_ntz"),
            ("name", "string"),
            ("extra", "string"),
        ]
        assert collect_rows(conformed_df) == [(7, None, None, None)]

    def test_id_ranges_have_no_gaps_or_overlaps(self, spark):
        assert split_id_ranges(spark.range(-2, 8), 3) == [(-2, 0), (1, 3), (4, 7)]
        assert split_id_ranges(spark.range(5, 6), 3) == [(5, 5)]

    def test_filtered_folder_filters_only_specified_table(self, spark, small_dir):
        folder = FilteredFolder(
            small_dir, {"radius_accounting": "acct_status_type = 'Stop'"}
        )
        assert collect_rows(
            read_table(spark, folder, "radius_accounting")
            .select("acct_status_type")
            .distinct()
        ) == [("Stop",)]
        assert not read_table(spark, folder, "system_summary").isEmpty()


class TestExports:
    @pytest.fixture
    def rows(self, spark):
        values = [
            (n, text, datetime(2024, 3, 10, 2, 30, 0, n), Decimal("0.10"))
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ]
        return table(
            spark, "n int, text string, time timestamp_ntz, share decimal(9,2)", values
        )

    @pytest.mark.parametrize("file_format", exports.FORMATS)
    def test_every_format_round_trips(self, rows, tmp_path, file_format):
        assert sort_rows(
            exports.export_and_read(rows, f"{tmp_path}/out", file_format).collect()
        ) == sort_rows(rows.collect())

    def test_csv_is_readable_by_standard_parser(self, rows, tmp_path):
        nested_df = rows.select(
            "text", array("n").alias("list"), unhex(lit("C328")).alias("bytes")
        )
        exports.write_csv(nested_df, f"{tmp_path}/out")
        expected = [
            {"text": text or "", "list": f"[{n}]", "bytes": "C328"}
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ]
        assert read_csv_records(tmp_path / "out") == expected

    def test_single_column_csv_preserves_null_rows(self, rows, tmp_path):
        text_df = rows.select("text")
        assert sort_rows(
            exports.export_and_read(text_df, f"{tmp_path}/out", "csv").collect()
        ) == sort_rows(text_df.collect())

    def test_json_preserves_null_fields(self, rows, tmp_path):
        exports.write_json(rows.where("text IS NULL"), f"{tmp_path}/out")
        assert read_json_lines(tmp_path / "out") == [
            {"n": 9, "text": None, "time": "2024-03-10 02:30:00.000009", "share": 0.1}
        ]

    def test_wrapped_json_writes_one_document_per_arrow_batch(
        self, spark, rows, tmp_path
    ):
        with override_sql_conf(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
        ):
            exports.write_wrapped_json(rows.coalesce(1), f"{tmp_path}/out")
        assert [
            len(json.loads(file.read_bytes())["table"])
            for file in list_part_files(tmp_path / "out")
        ] == [4, 4, 2]

    def test_does_not_overwrite_existing_directory(self, rows, tmp_path):
        (tmp_path / "precious").write_text("keep")
        with pytest.raises(PySparkException, match="already exists"):
            exports.write_csv(rows, str(tmp_path))
        assert (tmp_path / "precious").read_text() == "keep"


class TestStoredTable:
    SCHEMA = "key string, value int"

    def test_commits_upsert_and_delete_by_key(self, spark, tmp_path):
        stored_table = StoredTable(spark, str(tmp_path), ["key"], self.SCHEMA)
        assert collect_rows(stored_table.read()) == []
        stored_table.commit(
            "first", table(spark, self.SCHEMA, [("a", 1), ("a", 2), ("b", 3), ("c", 4)])
        )
        stored_table.commit(
            "a/b.c d",
            table(spark, self.SCHEMA, [("a", 5)]),
            table(spark, "key string", [("a",), ("b",)]),
        )
        stored_table.commit("first", table(spark, self.SCHEMA, [("c", 99)]))

        reopened_table = StoredTable(spark, str(tmp_path), ["key"])
        assert reopened_table.labels() == ["first", "a/b.c d"]
        assert sort_rows(reopened_table.read().collect()) == [("a", 5), ("c", 4)]
        assert collect_rows(
            reopened_table.read(matching=table(spark, "key string", [("a",), ("b",)]))
        ) == [("a", 5)]

    def test_batch_interrupted_before_commit_marker_is_not_visible(
        self, spark, tmp_path, stop_at_marker
    ):
        df = table(spark, self.SCHEMA, [("a", 1)])
        with stop_at_marker("batch.only"), pytest.raises(InterruptedError):
            StoredTable(spark, str(tmp_path)).commit("only", df)
        reopened_table = StoredTable(spark, str(tmp_path))
        assert not reopened_table.exists()
        reopened_table.commit("only", df)
        assert collect_rows(reopened_table.read()) == [("a", 1)]

    def test_read_skips_batches_compacted_into_snapshot(self, spark, tmp_path):
        stored_table = StoredTable(spark, str(tmp_path), ["key"], max_folders=2)
        for batch_id in range(4):
            stored_table.commit(
                str(batch_id),
                table(
                    spark,
                    self.SCHEMA,
                    [("same", batch_id), (f"own{batch_id}", batch_id)],
                ),
            )
        current_df = StoredTable(spark, str(tmp_path), ["key"]).read()
        assert sort_rows(current_df.collect()) == [
            ("own0", 0),
            ("own1", 1),
            ("own2", 2),
            ("own3", 3),
            ("same", 3),
        ]
        assert len({file.rpartition("/")[0] for file in current_df.inputFiles()}) == 2
        assert stored_table.labels() == ["0", "1", "2", "3"]

    def test_single_key_reads_and_compacts_only_its_partition(self, spark, tmp_path):
        def get_partitions(files):
            return {re.search(r"_part=\d+", file)[0] for file in files}

        stored_table = StoredTable(
            spark, str(tmp_path), ["key"], partition_by="key", max_folders=2
        )
        stored_table.commit(
            "all", table(spark, self.SCHEMA, [(str(n), 0) for n in range(100)])
        )
        initial_files = set(stored_table.read().inputFiles())
        for value in (1, 2):
            stored_table.commit(str(value), table(spark, self.SCHEMA, [("7", value)]))

        matched_df = stored_table.read(matching=table(spark, "key string", [("7",)]))
        assert collect_rows(matched_df) == [("7", 2)] and len(
            matched_df.inputFiles()
        ) == 1 < len(get_partitions(initial_files))
        assert get_partitions(
            initial_files - set(stored_table.read().inputFiles())
        ) == get_partitions(matched_df.inputFiles())
        assert stored_table.read().count() == 100

    def test_upsert_can_move_key_to_later_date_partition(self, spark, tmp_path):
        stored_table = StoredTable(
            spark, str(tmp_path), ["key"], partition_by="seen", max_folders=1
        )
        batches = [
            [("a", "01 08:00"), ("b", "01 09:00")],
            [("a", "03 08:00")],
            [("c", "01 10:00"), ("d", "03 07:00")],
        ]
        for batch_id, batch in enumerate(batches):
            rows = [(key, parse_time(seen)) for key, seen in batch]
            stored_table.commit(
                str(batch_id), table(spark, "key string, seen timestamp_ntz", rows)
            )
        recent_df = stored_table.read(since=parse_time("03 08:00"))
        assert (
            collect_rows(recent_df) == [("a", parse_time("03 08:00"))]
            and len(recent_df.inputFiles()) == 1
        )
        assert sorted(collect_rows(stored_table.read()))[:2] == [
            ("a", parse_time("03 08:00")),
            ("b", parse_time("01 09:00")),
        ]


class TestTextFiles:
    def test_lines_are_numbered_across_splits_and_files(self, spark, tmp_path):
        lines_by_file = {
            "a +1.csv": [f"line {n}" for n in range(200)],
            "b.csv": ["first", "", "last"],
        }
        for name, lines in lines_by_file.items():
            (tmp_path / name).write_text("\n".join(lines))
        with override_sql_conf(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
            actual = sorted(collect_rows(read_lines(spark, str(tmp_path))))
        expected = [
            (name, line_number, line)
            for name, lines in lines_by_file.items()
            for line_number, line in enumerate(lines, 1)
        ]
        assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]

    def test_parses_oui_registry_into_vendor_lookup(self, spark, tmp_path):
        (tmp_path / "oui.txt").write_bytes(
            b"OUI/MA-L   Organization\r\n00-00-0C   (hex)\t\tFirst\r\n00000C     (base 16)\t\tFirst\r\n\r\n"
            b' 00000C (base 16)\t"Second",  (base 16) Ltd.\t\r\nAABBCC (base 16)\t\r\nDDEEFF(base 16) No space\r\n'
        )
        ingest.import_text(
            spark,
            str(tmp_path),
            files=f"{tmp_path}/oui.txt",
            table="oui_registry_lines",
        )
        registry.write_vendor_csv(
            registry.read_vendors(spark, str(tmp_path)), f"{tmp_path}/out"
        )
        expected = [("00000C", '"Second",  (base 16) Ltd.'), ("AABBCC", "")]
        assert (
            sort_rows(registry.read_vendor_csv(spark, f"{tmp_path}/out").collect())
            == expected
        )
        assert list(read_csv_records(tmp_path / "out")[0]) == ["OUI", "Organization"]

    def test_rejects_empty_registry(self, spark, tmp_path):
        lines_df = table(
            spark, "oui_registry_lines", [(1, "<html>Too many requests</html>")]
        )
        with pytest.raises(ValueError, match="no entries"):
            registry.write_vendor_csv(
                registry.parse_registry(lines_df), f"{tmp_path}/out"
            )

    def test_padded_csv_is_cast_to_declared_schema(self, spark, tmp_path):
        (tmp_path / "in.csv").write_text(
            '# nodes\nNODE_NAME,   CPU_COUNT\n"a, b",      8\n# gone,  1\nc ,          16\n'
        )
        imported_df = ingest.import_csv(
            spark, str(tmp_path), files=f"{tmp_path}/in.csv", table="system_summary"
        )
        assert collect_rows(imported_df, "node_name", "cpu_count", "timestamp") == [
            ("a, b", 8, None),
            ("c", 16, None),
        ]


class TestDatabase:
    TIMES = [
        parse_time("01 00:00"),
        parse_time("02 00:00"),
        parse_time("03 00:00:00.000001"),
        datetime(2024, 3, 10, 2, 30),
        None,
    ]

    @pytest.fixture
    def url(self, spark):
        """Return the JDBC URL of an embedded in-memory Derby database with sample rows; no server is needed."""
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        rows = [(time, 8, Decimal("0.10")) for time in self.TIMES * 2]
        samples_df = table(
            spark,
            "TIMESTAMP timestamp_ntz, CPU_COUNT bigint, CPU_UTILIZATION decimal(9,2)",
            rows,
        )
        samples_df.coalesce(1).write.jdbc(url, "SYSTEM_SUMMARY")
        return url

    @pytest.mark.parametrize("connections", [1, 5])
    def test_reads_each_row_exactly_once(self, spark, url, tmp_path, connections):
        extract_df = ingest.pull_view(
            spark,
            str(tmp_path),
            url=url,
            view="SYSTEM_SUMMARY",
            time_column='"TIMESTAMP"',
            max_connections=connections,
        )
        assert dict(extract_df.dtypes)["cpu_count"] == "int"
        expected = [(time, None, Decimal("0.10")) for time in self.TIMES * 2]
        assert sort_rows(
            collect_rows(extract_df, "timestamp", "node_name", "cpu_utilization")
        ) == sort_rows(expected)

    def test_raises_if_extract_already_exists(self, spark, url, tmp_path):
        ingest.pull_view(spark, str(tmp_path), url=url, view="SYSTEM_SUMMARY")
        with pytest.raises(FileExistsError):
            ingest.pull_view(spark, str(tmp_path), url=url, view="SYSTEM_SUMMARY")
