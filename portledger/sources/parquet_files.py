"""Read and append to Parquet directories that accumulate files from many extracts."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from portledger.sources.evolution import merge_schemas

# A point lookup reads at least one row group, so lookup files use smaller row groups than Parquet's 128 MB default.
_LOOKUP_ROW_GROUP_BYTES = 16 * 2**20
# In a sorted row group, a lookup reads only pages whose min/max range covers the value. The default is 20,000 rows.
_LOOKUP_PAGE_ROWS = 2000


class DataFile(NamedTuple):
    """A file path and a `version` that changes when the file is overwritten."""

    path: str
    version: str


def list_data_files(spark: SparkSession, *paths: str) -> list[DataFile]:
    """Recursively list the files in `paths`, oldest first, without opening them."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    files = listing_df.select(
        unix_millis("modificationTime"), "path", "length"
    ).collect()
    return [DataFile(file, f"{mtime}-{size}") for mtime, file, size in sorted(files)]


def escape_glob_paths(files: Sequence[str]) -> list[str]:
    """Escape glob characters so that paths match literally, since Spark treats every path as a glob."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]


def read_with_schema_evolution(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with the union of its files' columns, each widened to a common type.

    By default Spark infers the schema from a single file, and its `mergeSchema` option rejects even widened integers.
    """
    schema = _try_merge_schema(spark, [path])
    if schema is None:
        schema = _infer_widest_schema(
            spark,
            escape_glob_paths([file.path for file in list_data_files(spark, path)]),
        )
    return spark.read.schema(schema).parquet(path)


def read_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read one or more files of a table, merging schemas like `read_with_schema_evolution`."""
    paths = escape_glob_paths(files)
    return spark.read.schema(
        _try_merge_schema(spark, paths) or _infer_widest_schema(spark, paths)
    ).parquet(*paths)


def append_to(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    lookup_by: Sequence[str] = (),
) -> None:
    """Append Parquet files to a directory without committing leftover output from an interrupted write.

    Hadoop commits all completed task output under the application attempt id, regardless of which job wrote it.
    Spark always uses attempt 0, so this write uses a random attempt id instead.
    """
    attempt_id = uuid.uuid4().int % 2**31
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", attempt_id
    ).options(**bloom_filter_options(lookup_by))
    writer.mode("append").partitionBy(*partition_by).parquet(path)


def bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    """Return writer options that enable Bloom filters on `columns`, so lookups can skip non-matching row groups."""
    if not columns:
        return {}
    size_options = {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.block.size": str(_LOOKUP_ROW_GROUP_BYTES),
    }
    size_options["parquet.page.row.count.limit"] = str(_LOOKUP_PAGE_ROWS)
    # Each filter uses the smallest of 11 candidate sizes (1 MB, repeatedly halved) that fits its row group.
    column_options = {
        "parquet.bloom.filter.enabled": "true",
        "parquet.bloom.filter.candidates.number": "11",
    }
    return size_options | {
        f"{option}#{name}": value
        for name in columns
        for option, value in column_options.items()
    }


def _try_merge_schema(spark: SparkSession, paths: Sequence[str]) -> StructType | None:
    """Return the files' merged schema, or `None` if their types conflict. Footers are read on the executors."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def _infer_widest_schema(spark: SparkSession, files: Sequence[str]) -> StructType:
    """Infer the widest schema by recursively bisecting files with conflicting types.

    Types change only on upgrades, so most halves merge cleanly when the files are sorted by age.
    """
    halves = files[: len(files) // 2], files[len(files) // 2 :]
    return merge_schemas(
        _try_merge_schema(spark, half) or _infer_widest_schema(spark, half)
        for half in halves
    )
