"""Aggregate profiling results and upsert them into the endpoint table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from portledger.operators.aggregates import build_value_counts
from portledger.operators.ranking import get_latest_per_key
from portledger.sources.stored_table import StoredTable
from portledger.sources.tables import compute_fingerprint
from portledger.workspace import materialize


def count_profiles_by_probe(
    profiling_results: DataFrame, profiles: Sequence[str]
) -> DataFrame:
    """Count profiling results per probe, with one column for each of `profiles`."""
    profile_by_column = {
        profile.lower().replace("-", "_"): profile for profile in profiles
    }
    return profiling_results.groupBy("source").agg(
        *build_value_counts("endpoint_profile", profile_by_column)
    )


def count_results_by_profile(profiling_results: DataFrame) -> DataFrame:
    """Count profiling results per profile. Null profiles are grouped into one row with a count of 0."""
    return profiling_results.groupBy("endpoint_profile").agg(
        count("endpoint_profile").alias("total")
    )


class EndpointTable:
    """A persisted endpoint snapshot into which profiling results are upserted.

    Each row stores the id of the result that last updated it, which breaks timestamp ties across batches. Results
    may therefore be late, duplicated or batched arbitrarily. `change` is the row's status relative to the snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, ["mac_address"], partition_by="mac_address"
        )

    def start(self, snapshot: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has one."""
        tracking_columns = {
            "verdict_id": lit(None).cast("bigint"),
            "change": lit("kept"),
        }
        self.table.commit("snapshot", snapshot.withColumns(tracking_columns))

    def merge(self, profiling_results: DataFrame) -> None:
        """Upsert each endpoint's latest result if it is newer than the stored row. Static assignments are skipped."""
        batch_label = compute_fingerprint(profiling_results)
        if batch_label in self.table.labels():
            return
        valid_df = profiling_results.where(
            col("endpoint_id").isNotNull() & col("endpoint_profile").isNotNull()
        ).select(
            col("endpoint_id").alias("mac_address"),
            struct("timestamp", "id", "endpoint_profile").alias("verdict"),
        )
        latest_df = materialize(
            get_latest_per_key(valid_df, ["mac_address"], ["verdict"])
        )
        existing_df = self.table.read(matching=latest_df.select("mac_address"))

        result_time = col("verdict.timestamp")
        last_modified = coalesce("update_time", "create_time")
        is_newer = (result_time > last_modified) | (
            (result_time == last_modified) & (col("verdict.id") > col("verdict_id"))
        )
        is_new = col("change").isNull()
        upserts_df = (
            latest_df.join(existing_df, "mac_address", "left")
            .where(is_new | (is_newer & ~col("static_assignment").eqNullSafe("true")))
            .withColumns(
                {
                    "endpoint_policy": col("verdict.endpoint_profile"),
                    "update_time": result_time,
                    "verdict_id": col("verdict.id"),
                    "change": when(
                        is_new | (col("change") == "inserted"), "inserted"
                    ).otherwise("updated"),
                }
            )
        )
        self.table.commit(batch_label, upserts_df.select(*existing_df.columns))

    def read(self) -> DataFrame:
        """Return the current state of each endpoint."""
        return self.table.read().drop("verdict_id")
