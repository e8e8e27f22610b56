"""Read manually maintained text files as tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from portledger.operators.joins import lookup_join
from portledger.workspace import materialize


def file_name(path: Column) -> Column:
    """Extract and decode the file name from a URL-encoded path as reported by Spark."""
    return url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id` (global, in file name order), `file_name`, `line_no` (per file) and `line`.

    Large files are read in parallel blocks. A line's number is its position in its block plus the line counts of
    the preceding blocks, so only one row per block needs to be sorted.
    """
    block_keys = ["_file", "_block"]
    lines_df = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_block"),
            monotonically_increasing_id().alias("_serial"),
            file_name(col("_metadata.file_path")).alias("file_name"),
            col("value").alias("line"),
        )
    )
    block_sizes_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("_lines"), F.max("_serial").alias("_last")
    )
    offsets_df = block_sizes_df.select(
        *block_keys,
        (F.sum("_lines").over(Window.orderBy(*block_keys)) - col("_last")).alias(
            "_to_id"
        ),
        (
            F.sum("_lines").over(Window.partitionBy("_file").orderBy("_block"))
            - col("_last")
        ).alias("_to_no"),
    )
    return lookup_join(lines_df, materialize(offsets_df), block_keys, "inner").select(
        (col("_serial") + col("_to_id")).alias("line_id"),
        "file_name",
        (col("_serial") + col("_to_no")).alias("line_no"),
        "line",
    )
