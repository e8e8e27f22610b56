"""A log table with schema evolution and a retention policy that archives old records."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import StructType

from portledger.functions import quoted_col
from portledger.operators.shaping import union_by_name
from portledger.sources.csv_records import ORIGIN_COLUMN, Dialect, read_typed
from portledger.sources.evolution import ColumnChange, diff_schemas, merge_schemas
from portledger.sources.record_log import RecordLog
from portledger.sources.schemas import conform_to_schema

_KEY_SCHEMA = "id bigint, timestamp timestamp_ntz"


class RetainedLog:
    """Two day-partitioned tiers, `live` and `archive`, with record ids unique across both.

    The schema is not declared up front. It is the union of the columns of all loaded extracts, with lowercase names
    and the widest type seen for each column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.live = RecordLog(spark, f"{path}/live")
        self.archive = RecordLog(spark, f"{path}/archive")

    def load(self, extract_df: DataFrame) -> None:
        """Insert new records into the live tier and backfill missing values of existing records in their own tier.

        Extracts may therefore overlap, repeat or arrive out of order. An extract is rejected before anything is
        written if a type cannot be widened losslessly or a record has no `id` or `timestamp`.
        """
        records_df = conform_to_schema(extract_df, None)
        if (
            "id" not in records_df.columns
            or ("timestamp", "timestamp_ntz") not in records_df.dtypes
        ):
            raise ValueError("An extract needs an id and a timestamp without a zone.")
        schema = merge_schemas([self.columns(), records_df.schema])
        if not records_df.where(
            col("id").isNull() | col("timestamp").isNull()
        ).isEmpty():
            raise ValueError("The extract has a record without an id or a timestamp.")
        for tier in self.tiers().values():
            tier.fill_in(records_df)
        self.live.add(self.archive.unseen(records_df.to(schema)))

    def load_csv(
        self,
        files: str,
        declared_schema: str | None = None,
        dialect: Dialect = Dialect(),
    ) -> DataFrame:
        """Load the valid records of CSV exports and return the rejected ones in the format of `read_typed`.

        CSV is untyped, so each column uses its stored type, falling back to `declared_schema` and then to string.
        A record without an `id` or a `timestamp` is rejected individually and does not fail the load.
        """
        fields = {
            field.name: field
            for field in [
                *StructType.fromDDL(declared_schema or _KEY_SCHEMA),
                *self.columns(),
            ]
        }
        schema = StructType(list(fields.values())).toDDL()
        valid_df, rejected_df = read_typed(
            self.live.spark, files, schema, dialect, required=["id", "timestamp"]
        )
        self.load(valid_df.drop(ORIGIN_COLUMN))
        return rejected_df

    def compare(self, extract_df: DataFrame) -> DataFrame:
        """Return each `ColumnChange` a load would cause, with the extract's non-null count in `values`."""
        records_df = conform_to_schema(extract_df, None)

        def build_change_struct(column_change: ColumnChange) -> Column:
            name, change, *dtypes = column_change
            field_values = zip(
                column_change._fields,
                [name, change, *(dtype and dtype.simpleString() for dtype in dtypes)],
            )
            non_null_count = count(
                quoted_col(name) if name in records_df.columns else lit(None)
            ).alias("values")
            return struct(
                *[
                    lit(value).cast("string").alias(field)
                    for field, value in field_values
                ],
                non_null_count,
            )

        changes = array(
            *map(build_change_struct, diff_schemas(self.columns(), records_df.schema))
        )
        return records_df.agg(changes.alias("columns")).select(inline("columns"))

    def compact(self) -> None:
        """Compact each day partition written by multiple loads into a single folder."""
        for tier in self.tiers().values():
            tier.compact()

    def expire(self, as_of: datetime, retention: timedelta) -> None:
        """Move records at or before `as_of - retention` to the archive.

        Records are copied before they are deleted, so an interrupted run can safely be retried. Only the expiring
        day partitions are read.
        """
        cutoff = as_of - retention
        self.archive.copy_from(self.live, until=cutoff)
        self.live.remove_through(cutoff)

    def tiers(self) -> dict[str, RecordLog]:
        """Return the existing tiers, keyed by name."""
        return {
            name: table
            for name, table in (("live", self.live), ("archive", self.archive))
            if table.exists()
        }

    def columns(self) -> StructType:
        """Return the merged schema of both tiers, which is empty before the first load."""
        return merge_schemas(tier.columns() for tier in self.tiers().values())

    def read(self) -> DataFrame:
        """Return one row per record, with its `tier` name and a `record` struct of all columns."""
        schema = self.columns()
        return union_by_name(
            tier.read()
            .to(schema)
            .select(lit(name).alias("tier"), struct("*").alias("record"))
            for name, tier in self.tiers().items()
        )

    def days(self) -> DataFrame:
        """Return the count of `records` and their `first_time` and `last_time` per `tier` and `day`."""
        timestamps_df = self.read().select("tier", "record.timestamp")
        return timestamps_df.groupBy(
            "tier", col("timestamp").cast("date").alias("day")
        ).agg(
            count("*").alias("records"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
