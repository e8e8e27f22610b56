"""A large persistent key set for repeatedly deduplicating small batches of candidates."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from portledger.operators.ranking import get_earliest_per_key
from portledger.session import get_parallelism
from portledger.workspace import create_marker, list_folder, materialize, qualify_path

_BUCKETS_PREFIX = "_buckets-"


class BucketedKeyStore:
    """String keys in a bucketed table at `path`. Joins shuffle only the candidates, never the stored keys.

    Spark reads bucketing metadata only from its catalog, so the directory is registered as an external table. The
    number of `buckets` is fixed when the directory is created and defaults to the session's parallelism.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        stored_counts = [
            int(name.removeprefix(_BUCKETS_PREFIX))
            for name in list_folder(spark, path)
            if name.startswith(_BUCKETS_PREFIX)
        ]
        self.buckets = (
            stored_counts[0] if stored_counts else buckets or get_parallelism(spark)
        )
        if not stored_counts:
            create_marker(spark, f"{path}/{_BUCKETS_PREFIX}{self.buckets}")
        location = qualify_path(spark, path, encoded=False)
        self.name = f"known_keys_{hashlib.sha256(location.encode()).hexdigest()[:16]}_{self.buckets}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (key STRING) USING parquet "
            f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Return the stored keys in a single `key` column."""
        return self.spark.table(self.name)

    def new_only(
        self, candidates_df: DataFrame, key: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Return the first candidate by `order_by` for each key that is not already stored. Null keys are dropped."""
        return self._unknown(get_earliest_per_key(candidates_df, [key], order_by), key)

    def add(self, df: DataFrame, key: str) -> None:
        """Insert the new keys, writing at most one file per bucket. This operation is idempotent."""
        new_keys_df = materialize(
            self._unknown(df.select(col(key).alias("key")).distinct(), "key")
        )
        new_keys_df.repartition(self.buckets, "key").write.insertInto(self.name)

    def _unknown(self, df: DataFrame, key: str) -> DataFrame:
        # Match the bucket count, or Spark would shuffle the stored keys whenever shuffle partitions outnumber buckets.
        repartitioned_df = df.where(col(key).isNotNull()).repartition(self.buckets, key)
        return repartitioned_df.join(
            self.read().toDF(key).hint("merge"), key, "left_anti"
        ).select(*df.columns)
