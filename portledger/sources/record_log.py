"""Day-partitioned log tables that support record updates and indexed key lookups."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import any_value, coalesce, col, struct

from portledger.functions import quoted_col
from portledger.operators.joins import split_by_candidate_duplicates, filter_by_keys
from portledger.operators.shaping import union_by_name
from portledger.sources.evolution import merge_schemas
from portledger.sources.stored_table import StoredTable
from portledger.workspace import materialize, materialize_and_count


def merge_duplicates(records_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge duplicates into one row per `id`, adding any `extra_aggs`.

    Each column takes any non-null value, so duplicates from before and after an upgrade fill each other's nulls.
    """
    value_aggs = [
        any_value(quoted_col(name), True).alias(name)
        for name in records_df.columns
        if name != "id"
    ]
    return records_df.groupBy("id").agg(*value_aggs, *extra_aggs)


def merge_sparse_duplicates(records_df: DataFrame, reused: bool = False) -> DataFrame:
    """Like `merge_duplicates`, but optimized for mostly unique records, which are not shuffled.

    If the result is `reused`, the merged duplicates are materialized so that each use scans `records_df` only once.
    """
    candidates_df, unique_df = split_by_candidate_duplicates(records_df, "id")
    merged_df = merge_duplicates(candidates_df)
    return union_by_name([materialize(merged_df) if reused else merged_df, unique_df])


class RecordLog(StoredTable):
    """A table with one row per `id` and an evolving schema, partitioned by the day of `timestamp`.

    Each write touches only the day partitions of its input records.
    """

    def __init__(self, spark: SparkSession, path: str, lookup_by: str | None = None):
        super().__init__(spark, path, partition_by="timestamp", lookup_by=lookup_by)

    def unseen(self, records_df: DataFrame) -> DataFrame:
        """Return the records whose id is not already stored."""
        return (
            records_df.join(self.read_near(records_df).select("id"), "id", "left_anti")
            if self.exists()
            else records_df
        )

    def add(self, records_df: DataFrame) -> None:
        """Deduplicate and append the records that are not already stored."""
        self.append(merge_sparse_duplicates(self.unseen(records_df)))

    def copy_from(self, source: "RecordLog", until: datetime) -> None:
        """Copy new records from another log, up to and including `until`.

        The source is already deduplicated and partitioned by day, so only days present in both logs are joined and
        shuffled. The remaining days are read once.
        """
        source_days = set(source._days(None, until))
        target_days = set(self._live_folders())
        overlap_df = source._read_days(source_days & target_days, until)
        source_only_df = source._read_days(source_days - target_days, until)
        self.append(self.unseen(overlap_df), clustered=[source_only_df])

    def fill_in(self, records_df: DataFrame) -> None:
        """Backfill nulls in stored records from incoming records with the same id. Non-null values are never overwritten."""
        if self.exists():
            self.replace(self.amended(records_df))

    def amended(self, records_df: DataFrame) -> DataFrame:
        """Return the stored records that `fill_in` would update, with the updates applied."""
        schema = merge_schemas([self.columns(), records_df.schema])
        stored_df = (
            self.read_near(records_df)
            .to(schema)
            .select("id", struct("*").alias("stored"))
        )
        joined_df = stored_df.join(
            records_df.to(schema).select("id", struct("*").alias("copy")), "id"
        )
        old, new = col("stored"), col("copy")
        has_new_values = reduce(
            or_, (old[name].isNull() & new[name].isNotNull() for name in schema.names)
        )
        coalesced_columns = [
            coalesce(old[name], new[name]).alias(name) for name in schema.names
        ]
        return joined_df.where(has_new_values).select(*coalesced_columns)

    def replace(self, records_df: DataFrame) -> None:
        """Upsert records by id, atomically rewriting the affected day partitions."""
        records_df, count = materialize_and_count(merge_duplicates(records_df))
        if count:
            self.rewrite(
                union_by_name(
                    [
                        self.read_near(records_df).join(
                            records_df.select("id"), "id", "left_anti"
                        ),
                        records_df,
                    ]
                )
            )


class IndexedLog:
    """A `RecordLog` with a secondary index for looking up records by `key` without a full scan.

    The index is hash-partitioned by key and maps each value to the days on which it occurs. Index and data files are
    sorted by key and have Bloom filters. A load appends to both, and rewrites an existing day partition only to
    backfill null values.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        self.records = RecordLog(spark, f"{path}/records", lookup_by=key)
        self.days = StoredTable(spark, f"{path}/days", partition_by=key, lookup_by=key)

    def load(self, extract_df: DataFrame) -> None:
        """Append new records and backfill nulls in existing ones.

        The index is written first, so an interrupted load may leave extra index entries but never missing ones.
        """
        unseen_df = self.records.unseen(extract_df)
        # The first load appends the whole extract without a join, so materializing it would save nothing.
        new_df = merge_sparse_duplicates(
            materialize(unseen_df) if self.records.exists() else unseen_df, reused=True
        )
        update_dfs = (
            [materialize(self.records.amended(extract_df))]
            if self.records.exists()
            else []
        )
        day = col("timestamp").cast("date").cast("timestamp_ntz").alias("timestamp")
        index_df = union_by_name(
            df.select(self.key, day) for df in (new_df, *update_dfs)
        )
        self.days.append(index_df.dropna(subset=self.key).distinct())
        for df in update_dfs:
            self.records.replace(df)
        self.records.append(new_df)

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the records whose key appears in the single-column `keys_df`."""
        keys_df = materialize(keys_df.toDF(self.key).dropna().distinct())
        return filter_by_keys(
            self.records.read_near(
                filter_by_keys(self.days.read_near(keys_df), keys_df)
            ),
            keys_df,
        )
