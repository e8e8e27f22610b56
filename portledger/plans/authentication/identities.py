"""Identity resolution: cluster endpoints by the accounts they share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lower, substring_index

from portledger.functions import mac
from portledger.operators.graphs import connected_components
from portledger.operators.joins import lookup_join
from portledger.plans.authentication.outcomes import PASS
from portledger.workspace import materialize

# MAC Authentication Bypass authenticates an endpoint by MAC address alone, so it does not identify a user.
MAC_AUTH_BYPASS_METHOD = "mab"


def normalize_account_name(username_col: str) -> Column:
    """Normalize `name`, `NAME@realm` and `REALM\\name` to a lowercase account name without the realm."""
    return substring_index(substring_index(lower(username_col), "\\", -1), "@", 1)


def get_mac_account_pairs(authentications: DataFrame) -> DataFrame:
    """Return distinct normalized (`mac`, `account`) pairs from successful non-MAB authentications."""
    return (
        authentications.where(
            (col("passed") == PASS)
            & (col("authentication_method") != MAC_AUTH_BYPASS_METHOD)
        )
        .select(
            mac.normalize("calling_station_id").alias("mac"),
            normalize_account_name("username").alias("account"),
        )
        .where(mac.is_complete("mac") & (col("account") != ""))
        .distinct()
    )


def build_identity_clusters(authentications: DataFrame) -> DataFrame:
    """Return each MAC with its `cluster` ID (the cluster's minimum MAC) and the cluster's MAC and account counts.

    Each of an account's MACs is linked to the account's minimum MAC (its anchor), so a shared account produces
    one edge per MAC rather than one per pair of MACs.
    """
    pairs_df = materialize(get_mac_account_pairs(authentications))
    anchors_df = pairs_df.groupBy("account").agg(F.min("mac").alias("anchor"))
    edges_df = materialize(
        lookup_join(pairs_df, anchors_df, "account", "inner").select("mac", "anchor")
    )
    components_df = connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
        "node", "mac"
    )

    # Each account has exactly one row where mac == anchor, so counting those rows counts accounts.
    members_df = materialize(
        edges_df.groupBy("mac")
        .agg(count_if(col("mac") == col("anchor")).alias("anchored_accounts"))
        .join(components_df, "mac", "left")
        .withColumn("component", coalesce("component", "mac"))
    )
    cluster_sizes_df = members_df.groupBy("component").agg(
        F.min("mac").alias("cluster"),
        count("*").alias("macs"),
        F.sum("anchored_accounts").alias("accounts"),
    )
    return lookup_join(members_df, cluster_sizes_df, "component", "inner").select(
        "mac", "cluster", "macs", "accounts"
    )
