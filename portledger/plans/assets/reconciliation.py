"""Reconcile the asset inventory with the devices seen on the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from portledger.functions import mac
from portledger.operators.ranking import get_latest_per_key
from portledger.operators.shaping import union_by_name
from portledger.plans.assets.asset_table import validate_lines
from portledger.plans.authentication.outcomes import PASS

RETIRED_STATUS = "Retired"


def reconcile(
    lines: DataFrame, endpoints: DataFrame, authentications: DataFrame
) -> DataFrame:
    """Assign a `finding` to every valid MAC address in the assets, endpoints or passed authentications.

    In order of precedence: `no_asset`, `shared_mac` (used by multiple assets), `retired_in_use`, `never_seen`, or `ok`.
    """
    valid_records = validate_lines(lines).where(col("reason").isNull())
    asset_cols = ["updated", "line_id", "inventory_id", "operational_status"]
    assets = get_latest_per_key(
        valid_records.select(*asset_cols, "mac"),
        ["inventory_id"],
        ["updated", "line_id"],
    )
    passed_auths_by_mac = authentications.where(col("passed") == PASS).groupBy(
        col("calling_station_id").alias("mac")
    )
    mac_records = union_by_name(
        [
            assets.select("mac", struct(*asset_cols).alias("asset")),
            endpoints.select(col("mac_address").alias("mac"), lit(True).alias("known")),
            passed_auths_by_mac.agg(F.max("timestamp").alias("last_pass")),
        ]
    )
    has_passed_auth = col("last_pass").isNotNull()
    finding = (
        when(col("assets") == 0, "no_asset")
        .when(col("assets") > 1, "shared_mac")
        .when(
            (col("operational_status") == RETIRED_STATUS) & has_passed_auth,
            "retired_in_use",
        )
        .when(~col("known") & ~has_passed_auth, "never_seen")
        .otherwise("ok")
    )
    return (
        mac_records.withColumn("mac", mac.normalize_if_valid("mac"))
        .where(col("mac").isNotNull())
        .groupBy("mac")
        .agg(
            count("asset").alias("assets"),
            *[
                F.max("asset")[name].alias(name)
                for name in ("inventory_id", "operational_status")
            ],
            (count("known") > 0).alias("known"),
            F.max("last_pass").alias("last_pass"),
        )
        .withColumn("finding", finding)
    )
