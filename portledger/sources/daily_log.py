"""A day-partitioned log table that deduplicates overlapping extracts on load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.types import StructType

from portledger.operators.time_ranges import DAY_COLUMN
from portledger.sources.evolution import merge_schemas
from portledger.sources.parquet_files import append_to, read_with_schema_evolution
from portledger.sources.schemas import (
    LOG_TABLES,
    SCHEMAS,
    SESSION_COLUMNS,
    conform_to_schema,
)
from portledger.workspace import list_folder

# A daily extract, including late-arriving rows, touches at most this many day partitions.
SMALL_DAY_COUNT = 5


class DailyLog:
    """One of the `LOG_TABLES`, stored as plain Parquet partitioned by `day` and deduplicated by record id.

    The session column has Bloom filters, so a session lookup reads only the matching row groups.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: str = "radius_accounting"
    ):
        if table not in LOG_TABLES:
            raise ValueError(
                f"{table!r} is not a log; choose from {', '.join(LOG_TABLES)}."
            )
        self.spark = spark
        self.path = path
        self.schema = SCHEMAS[table]
        self.lookup_by = [SESSION_COLUMNS[table]] if table in SESSION_COLUMNS else []

    def load(self, extract_df: DataFrame) -> None:
        """Cast a raw extract to the log's schema, convert empty strings to null, and `add` it.

        If an extra column's type is incompatible with the stored type, the load fails before anything is written.
        """
        records_df = conform_to_schema(extract_df, self.schema, empty_is_null=True)
        if len(records_df.columns) > len(StructType.fromDDL(self.schema)):
            records_df = records_df.to(
                merge_schemas([records_df.schema, self.read().schema])
            )
        self.add(records_df)

    def add(self, records_df: DataFrame, key: Sequence[str] = ("id",)) -> None:
        """Append the records whose `key` is not already stored.

        Writes are append-only, and records are deduplicated against the day partitions they touch. Late-arriving
        rows therefore land in the right partition, and retrying an interrupted write adds only the missing rows.
        """
        records_df = records_df.withColumn(DAY_COLUMN, col("timestamp").cast("date"))
        days = records_df.agg(collect_set(DAY_COLUMN)).first()[0]
        new_df = records_df.distinct()
        join_key = struct(*key).alias("_key")
        if self._has_days():
            stored_df = self.spark.read.schema(
                f"{self.schema}, {DAY_COLUMN} date"
            ).parquet(self.path)
            stored_keys_df = stored_df.where(
                col(DAY_COLUMN).isin(days) | col(DAY_COLUMN).isNull()
            ).select(join_key)
            new_df = (
                new_df.select("*", join_key)
                .join(stored_keys_df, "_key", "left_anti")
                .drop("_key")
            )
        if len(days) > SMALL_DAY_COUNT:
            # Rebalance so tasks don't each write a small file to every partition. Oversized days are still split.
            new_df = new_df.hint("rebalance", DAY_COLUMN)
        append_to(new_df, self.path, [DAY_COLUMN], self.lookup_by)

    def read(self) -> DataFrame:
        """Read the log, including any extra columns added by extracts."""
        if not self._has_days():
            return self.spark.createDataFrame([], f"{self.schema}, {DAY_COLUMN} date")
        return read_with_schema_evolution(self.spark, self.path)

    def _has_days(self) -> bool:
        return any(
            name.startswith(f"{DAY_COLUMN}=")
            for name in list_folder(self.spark, self.path)
        )
