"""The current asset table, updated incrementally from CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from portledger.operators.shaping import union_by_name
from portledger.sources.asset_csv import FIELDS, parse_asset_lines
from portledger.sources.stored_table import StoredTable

_ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_LINE_KEYS = ["file_name", "line_no"]
_RECENCY_ORDER = ["updated", "line_id"]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, cast `updated` to a timestamp and add a rejection `reason`, which is null for valid lines."""
    reason = (
        when(~col("is_complete"), f"not {len(FIELDS)} fields")
        .when(col("inventory_id").isNull(), "no Inventory-Id")
        .when(col("updated").isNull(), "no valid Updated time")
    )
    updated = when(
        col("updated").rlike(_ISO_TIMESTAMP_PATTERN),
        col("updated").try_cast("timestamp_ntz"),
    )
    return (
        parse_asset_lines(lines)
        .withColumn("updated", updated)
        .withColumn("reason", reason)
        .drop("is_complete")
    )


class AssetTable:
    """Three stored tables under one path: all parsed `lines`, the `rejected` lines, and the current `assets`.

    A load first commits its new lines, then applies every pending batch to the other two tables, so an
    interrupted load is completed by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.lines = StoredTable(spark, f"{path}/lines", partition_by="file_name")
        self.rejected = StoredTable(spark, f"{path}/rejected")
        self.assets = StoredTable(
            spark, f"{path}/assets", ["inventory_id"], partition_by="inventory_id"
        )

    def load(self, lines: DataFrame) -> None:
        """Upsert assets from CSV lines, skipping lines already loaded with the same file name, line number and content."""
        lines = lines.withColumns(
            {"line_no": col("line_no").cast("bigint"), "line_hash": xxhash64("line")}
        )
        if self.lines.exists():
            lines = lines.join(
                self.lines.read_near(lines), [*_LINE_KEYS, "line_hash"], "left_anti"
            )
        validated_lines = validate_lines(lines).withColumn(
            "line", when(col("reason").isNotNull(), col("line"))
        )
        self.lines.commit(str(len(self.lines.labels())), validated_lines)
        for label in self.lines.labels()[len(self.assets.labels()) :]:
            self._apply(label)

    def _apply(self, label: str) -> None:
        batch = self.lines.read_batch(label)
        self.rejected.commit(
            label,
            batch.where(col("reason").isNotNull()).select(
                *_LINE_KEYS, "reason", "line"
            ),
        )
        versions = batch.where(col("reason").isNull()).select(
            *FIELDS, "line_id", lit(1).alias("lines")
        )
        if self.assets.exists():
            versions = union_by_name(
                [
                    versions,
                    self.assets.read(
                        matching=versions.select("inventory_id").distinct()
                    ),
                ]
            )
        value_cols = [
            name for name in FIELDS if name not in ("inventory_id", *_RECENCY_ORDER)
        ]
        merged = versions.groupBy("inventory_id").agg(
            F.max(struct(*_RECENCY_ORDER, *value_cols)).alias("latest"),
            F.sum("lines").alias("lines"),
        )
        self.assets.commit(
            label, merged.select("*", "latest.*").select(*FIELDS, "line_id", "lines")
        )
