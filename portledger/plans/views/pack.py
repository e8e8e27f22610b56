"""Build and publish the standard report pack of audit, log and inventory extracts."""

import uuid
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from portledger.functions.times import timestamp_literal
from portledger.operators.time_ranges import filter_by_lookback
from portledger.plans.audit.activity import get_changed_object_types, get_config_changes
from portledger.plans.inventory.resources import current_entries
from portledger.session import run_concurrently
from portledger.sources.exports import export_and_read
from portledger.sources.stored_table import StoredTable
from portledger.workspace import materialize

INVENTORY_RESOURCES = (
    "networkdevicegroup",
    "networkdevice",
    "endpointgroup",
    "node",
    "policyset",
    "authorizationprofile",
    "sgt",
    "sgacl",
)


def build_standard_extracts(
    audit: DataFrame,
    authentications: DataFrame,
    accounting: DataFrame,
    endpoints: DataFrame,
    responses: DataFrame,
    as_of: datetime,
) -> dict[str, DataFrame]:
    """Build the thirteen standard extracts, keyed by name, using a single `as_of` time.

    The responses are parsed once and reused for all inventory extracts.
    """
    inventory_df = materialize(current_entries(responses, *INVENTORY_RESOURCES))
    return {
        "object_types": get_changed_object_types(audit),
        "config_audit": get_config_changes(audit, as_of),
        "authentications": filter_by_lookback(
            authentications, timedelta(hours=1), as_of
        ),
        "accounting": filter_by_lookback(accounting, timedelta(hours=1), as_of),
        "endpoints": endpoints,
        **{
            name: inventory_df.where(col("resource") == name).drop("resource")
            for name in INVENTORY_RESOURCES
        },
    }


def write_pack(
    extracts: dict[str, DataFrame],
    as_of: datetime,
    path: str,
    file_format: str = "parquet",
) -> None:
    """Write the extracts concurrently to a new version directory under `path`, then commit the manifest.

    Publishing is atomic for readers that use the manifest: they see the previous pack until the new one is complete.
    """
    spark = next(iter(extracts.values())).sparkSession
    version = f"{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def write_extract(report: str) -> Column:
        location = f"{path}/{version}/{report}"
        row_count = lit(
            export_and_read(extracts[report], location, file_format).count()
        ).cast("bigint")
        return struct(
            lit(report).alias("report"),
            row_count.alias("row_count"),
            lit(location).alias("location"),
        )

    entries = run_concurrently(
        spark, [partial(write_extract, report) for report in extracts]
    )
    manifest_df = spark.range(0, 1, numPartitions=1).select(
        inline(array(*entries)), timestamp_literal(as_of).alias("as_of")
    )
    _manifest_table(spark, path).commit(version, manifest_df)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the `report`, `row_count`, `location` and `as_of` of each extract in the current pack."""
    manifests = _manifest_table(spark, path)
    return manifests.read_batch(manifests.labels()[-1])


def _manifest_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, f"{path}/manifest")
