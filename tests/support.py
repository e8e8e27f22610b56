"""Helpers for building small tables and comparing results."""

import csv
import io
import json
import math
import random
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portledger.sources.schemas import SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def parse_time(text: str) -> datetime:
    """Parse an ISO timestamp. The shorthand `30 12:00` means that day and time in January 2024."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-{text}")


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        arrow_schema.names
    )
    assert not unknown_columns, unknown_columns
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_log_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for the named log table, filling in a default id and timestamp where omitted."""
    return table(
        spark,
        name,
        [
            {"id": row_id, "timestamp": parse_time("30 11:30")} | row
            for row_id, row in enumerate(rows, 1)
        ],
    )


def write_table(data_dir: Path, name: str, rows: list, part: str = "part-0") -> None:
    """Write rows as a Parquet part file of the named table in `data_dir`."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path / f"{part}.parquet")


def random_text(seed: int, length: int) -> str:
    """Generate random hex text that compresses poorly, for building wide rows."""
    return random.Random(seed).randbytes(length // 2).hex()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total size in bytes of the new shuffle files on local disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            # Spark may be concurrently cleaning up files from an earlier shuffle.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    before = get_shuffle_file_sizes()
    action()
    return sum(
        size for file, size in get_shuffle_file_sizes().items() if file not in before
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read the named table in `data_dir` as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_part_files(output_dir: Path) -> list[Path]:
    """List the part files in a Spark output directory, sorted by name."""
    return sorted(output_dir.glob("part-*"))


def read_csv_records(output_dir: Path) -> list[dict]:
    """Read the records from all CSV part files in a directory, using each file's own header."""
    texts = [file.read_bytes().decode() for file in list_part_files(output_dir)]
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def read_json_lines(output_dir: Path) -> list:
    """Read the records from all JSON Lines part files in a directory."""
    return [
        json.loads(line)
        for file in list_part_files(output_dir)
        for line in file.read_bytes().splitlines()
    ]


def make_response_rows(responses: list[tuple]) -> list[dict]:
    """Build API response rows from `(resource, body[, status])`. Non-null, non-string bodies are JSON-encoded."""
    return [
        {
            "response_id": response_id,
            "host": "node",
            "resource": resource,
            "path": f"/config/{resource}",
            "status": status[0] if status else 200,
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for response_id, (resource, body, *status) in enumerate(responses, 1)
    ]


def make_responses_df(spark: SparkSession, responses: list[tuple]) -> DataFrame:
    """Create an `api_responses` DataFrame using `make_response_rows`."""
    return table(spark, "api_responses", make_response_rows(responses))


def make_list_page(*entries: tuple, total: int = 0) -> dict:
    """Build one page of a paginated list response from `(id, name)` entries."""
    return {
        "SearchResult": {
            "total": total,
            "resources": [{"id": key, "name": name} for key, name in entries],
        }
    }


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as plain tuples, preserving row order."""
    return [
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in result.collect()
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows into a canonical order, keeping duplicates."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def run_duckdb(sql: str, data_dir: str):
    """Run a DuckDB query over the tables in `data_dir` and return its schema and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**/*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files), hive_partitioning=True).create_view(
            path.stem
        )
    relation = connection.sql(sql)
    return list(zip(relation.columns, map(str, relation.types))), relation.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    columns, expected = run_duckdb(sql, data_dir)
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ] == columns, columns
    actual = sort_rows(result.collect())
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    return len(actual)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
