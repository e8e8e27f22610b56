"""Lossless CSV and JSON exports. Files are written by the executors, and existing directories are never overwritten."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from portledger.functions import ColumnOrName, column, quoted_col
from portledger.functions.times import format_time

FORMATS = ("parquet", "csv", "json", "wrapped-json")

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_JSON_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multi-line CSV files are not splittable and are read by a single task, so cap their size.
_CSV_ROWS_PER_FILE = 1_000_000


def export(df: DataFrame, path: str, file_format: str) -> None:
    """Write `df` in one of the supported `FORMATS`."""
    if file_format == "parquet":
        df.write.parquet(path)
    elif file_format == "csv":
        write_csv(df, path)
    elif file_format == "json":
        write_json(df, path)
    elif file_format == "wrapped-json":
        write_wrapped_json(df, path)
    else:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}."
        )


def export_and_read(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Export `df` and read it back from the exported files."""
    export(df, path, file_format)
    spark = df.sparkSession
    if file_format == "csv":
        return read_csv(spark, path, _stringify_complex_columns(df).schema)
    if file_format == "parquet":
        return spark.read.schema(df.schema).parquet(path)
    return (read_json if file_format == "json" else read_wrapped_json)(
        spark, path, df.schema
    )


def format_time_columns(df: DataFrame) -> DataFrame:
    """Format `timestamp_ntz` columns as the strings used in exports."""
    return df.withColumns(
        {
            name: format_time(quoted_col(name), "microsecond")
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, minimal quoting and doubled quotes. Nested values are encoded as JSON, binary as hex."""
    writer = _stringify_complex_columns(df).write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_CSV_ROWS_PER_FILE
    )
    if len(df.columns) == 1:
        # Unquoted, a null or empty value would produce a blank line, which readers skip.
        writer = writer.options(emptyValue='""', nullValue='""')
    writer.csv(path)


def _stringify_complex_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *[_stringify_complex_field(field).alias(field.name) for field in df.schema]
    )


def _stringify_complex_field(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return to_json(value, _JSON_OPTIONS)
    return F.hex(value) if isinstance(field.dataType, BinaryType) else value


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read flat columns written by `write_csv`. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def write_payloads(
    df: DataFrame, kind: str, fields: Mapping[str, ColumnOrName], path: str
) -> None:
    """Write one REST request body per line: `{kind: {field: value, ...}}`. Null fields are omitted."""
    body = struct(*[column(value).alias(name) for name, value in fields.items()])
    df.select(body.alias(kind)).write.option("ignoreNullFields", "true").json(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, keeping null fields and formatting timestamps with microsecond precision."""
    df.write.options(**_JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_json`."""
    return (
        spark.read.schema(schema)
        .options(**_TIMESTAMP_OPTIONS, mode="FAILFAST")
        .json(path)
    )


def write_wrapped_json(df: DataFrame, path: str, name: str = "table") -> None:
    """Write one `{"table": [...]}` document per file, for importers that cannot read JSON Lines.

    Each document holds one Arrow batch, so `spark.sql.execution.arrow.maxRecordsPerBatch` limits its size.
    """
    prefix = f"{{{json.dumps(name)}: ["

    def wrap_batches(batches):
        for batch in batches:
            if len(batch):
                yield batch.head(1).assign(text=prefix + ",".join(batch["text"]) + "]}")

    json_df = df.select(to_json(struct("*"), _JSON_OPTIONS).alias("text"))
    json_df.mapInPandas(wrap_batches, "text string").write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_wrapped_json(
    spark: SparkSession, path: str, schema: StructType, name: str = "table"
) -> DataFrame:
    """Read files written by `write_wrapped_json`."""
    return read_json(spark, path, StructType().add(name, ArrayType(schema))).select(
        inline(quoted_col(name))
    )
