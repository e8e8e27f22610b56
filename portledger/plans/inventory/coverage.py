"""Reconcile the device inventory with the RADIUS logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from portledger.operators.shaping import union_by_name
from portledger.sources.responses import get_listed_entries


def compute_device_coverage(
    responses: DataFrame, authentications: DataFrame, accounting: DataFrame
) -> DataFrame:
    """Count distinct log records per device name and assign a `finding`: unlisted, unused, no_accounting or ok."""
    activity_dfs = [
        log_df.groupBy("device_name").agg(
            count_distinct("id").alias(name), F.max("timestamp").alias("last_seen")
        )
        for name, log_df in (
            ("authentications", authentications),
            ("accounting", accounting),
        )
    ]
    inventory_df = get_listed_entries(responses, "networkdevice").select(
        col("name").alias("device_name"), lit(1).alias("listing")
    )
    authentication_count, accounting_count = (
        coalesce(F.sum(name), lit(0)) for name in ("authentications", "accounting")
    )
    finding = (
        when(count("listing") == 0, "unlisted")
        .when(authentication_count + accounting_count == 0, "unused")
        .when(accounting_count == 0, "no_accounting")
        .otherwise("ok")
    )
    return (
        union_by_name([*activity_dfs, inventory_df])
        .where(col("device_name").isNotNull())
        .groupBy("device_name")
        .agg(
            authentication_count.alias("authentications"),
            accounting_count.alias("accounting"),
            F.max("last_seen").alias("last_seen"),
            finding.alias("finding"),
        )
    )
