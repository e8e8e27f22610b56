"""Access to the tables in a data folder, each stored as a Parquet file or folder named `<table>.parquet`."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

from portledger.operators.time_ranges import DAY_COLUMN
from portledger.sources.parquet_files import read_with_schema_evolution
from portledger.sources.retained_log import RetainedLog
from portledger.sources.schemas import SCHEMAS, conform_to_schema
from portledger.workspace import list_folder

_SUFFIX = ".parquet"


class FilteredFolder(str):
    """A data folder path with per-table SQL filters, used to restrict any job to a site, user or period."""

    conditions: Mapping[str, str]

    def __new__(cls, path: str, conditions: Mapping[str, str]):
        folder = super().__new__(cls, path)
        folder.conditions = conditions
        return folder


def get_table_filter(data_dir: str, name: str) -> str | None:
    """Return the data folder's SQL filter for a table, or None if it has none."""
    return (
        data_dir.conditions.get(name) if isinstance(data_dir, FilteredFolder) else None
    )


def apply_table_filter(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Apply the data folder's SQL filter for this table, if it has one."""
    condition = get_table_filter(data_dir, name)
    return df.where(condition) if condition else df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}{_SUFFIX}"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the tables in a data folder."""
    return [
        name.removesuffix(_SUFFIX)
        for name in list_folder(spark, str(data_dir))
        if name.endswith(_SUFFIX)
    ]


def plain_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table for file-level reads or appends. Raise if the table is a retained log."""
    path = table_path(data_dir, name)
    if RetainedLog(spark, path).live.exists():
        raise ValueError(
            f"{path} is a retained log. Its files replace each other and cannot be used one by one."
        )
    return path


def open_retained_log(spark: SparkSession, data_dir: str, name: str) -> RetainedLog:
    """Open a table as a log that supports updates and archiving. Jobs read its live tier like any other table."""
    path = table_path(data_dir, name)
    if any(
        entry.endswith(_SUFFIX) or "=" in entry for entry in list_folder(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds plain Parquet, which a retained log would hide. Load it as an extract."
        )
    return RetainedLog(spark, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No data file is opened until an action runs."""
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    live_tier = RetainedLog(spark, path).live
    if live_tier.exists():
        df = conform_to_schema(live_tier.read_with_day(DAY_COLUMN), schema).select(
            *StructType.fromDDL(schema).names, DAY_COLUMN
        )
    else:
        df = spark.read.schema(schema).parquet(path)
    return apply_table_filter(df, data_dir, name)


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table, declared or not, with the merged schema of its files and lowercase column names."""
    path = table_path(data_dir, name)
    live_tier = RetainedLog(spark, path).live
    df = (
        live_tier.read_with_day(DAY_COLUMN)
        if live_tier.exists()
        else read_with_schema_evolution(spark, path)
    )
    is_lower_case = all(column == column.lower() for column in df.columns)
    return apply_table_filter(
        df if is_lower_case else conform_to_schema(df, None), data_dir, name
    )


def split_id_ranges(log_df: DataFrame, num_ranges: int) -> list[tuple[int, int]]:
    """Split a log into at most `num_ranges` contiguous, inclusive `id` ranges. Ids increase in arrival order."""
    if num_ranges < 1:
        raise ValueError("A log needs at least one range.")
    min_id, max_id = log_df.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_ranges
            for i in range(num_ranges + 1)
        }
    )
    return [(start, next_start - 1) for start, next_start in pairwise(boundaries)]


def compute_fingerprint(extract_df: DataFrame) -> str:
    """Fingerprint the record ids in a log extract. The id range alone is not enough, as late records may fill gaps."""
    checksum = F.sum(xxhash64("id").cast("decimal(38,0)"))
    return "_".join(
        map(str, extract_df.agg(F.min("id"), F.max("id"), count("*"), checksum).first())
    )
