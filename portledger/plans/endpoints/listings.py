"""Reports on the endpoint table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from portledger.functions import mac
from portledger.functions.times import age_days, format_time, truncate
from portledger.operators.joins import lookup_join
from portledger.operators.ordered import build_ordered_groups
from portledger.operators.shaping import parse_sort_keys
from portledger.workspace import materialize

# Policy assigned to endpoints that profiling could not classify.
UNKNOWN_POLICY = "Unknown"
# Short aliases for long column names. `cf` is the profile's certainty factor.
COLUMN_ALIASES = {
    "matched_value": "cf",
    "static_assignment": "is_static",
    "static_group_assignment": "static_group",
}
GROWTH_GRAINS = ("year", "quarter", "month", "day", "hour", "minute")


def _alias_columns(*names: str) -> list[Column]:
    return [col(name).alias(COLUMN_ALIASES[name]) for name in names]


def get_endpoint_activity(endpoints: DataFrame, as_of: datetime) -> DataFrame:
    """Return each endpoint with its age and days since its last update, most recently updated first."""
    return endpoints.orderBy(
        *parse_sort_keys(["update_time desc", "mac_address"])
    ).select(
        "mac_address",
        mac.randomized_digit("mac_address", otherwise=" ").alias("random"),
        truncate("create_time", "second").alias("created"),
        truncate("update_time", "second").alias("updated"),
        age_days("update_time", as_of).alias("inactive_days"),
        age_days("create_time", as_of).alias("age_days"),
        "endpoint_ip",
        "endpoint_policy",
        *_alias_columns(*COLUMN_ALIASES),
        "version",
    )


def flag_randomized_macs(endpoints: DataFrame, only_random: bool = False) -> DataFrame:
    """Return endpoints sorted by MAC address, with the digit that marks it as randomized, or `✕` if none."""
    filtered_df = (
        endpoints.where(mac.is_randomized("mac_address")) if only_random else endpoints
    )
    return filtered_df.orderBy("mac_address").select(
        "mac_address",
        mac.randomized_digit("mac_address", otherwise="✕").alias("random"),
        format_time("create_time").alias("created"),
        "endpoint_ip",
        "endpoint_policy",
        "matched_value",
        *_alias_columns("static_assignment", "static_group_assignment"),
        "version",
    )


def get_unprofiled_endpoints(endpoints: DataFrame) -> DataFrame:
    """Return the endpoints without a profile, oldest first."""
    return (
        endpoints.where(col("endpoint_policy") == UNKNOWN_POLICY)
        .orderBy("create_time", "mac_address")
        .select(
            "mac_address",
            mac.randomized_marker("mac_address").alias("random"),
            "endpoint_policy",
            *_alias_columns("matched_value"),
            "create_time",
            "update_time",
            col("version").alias("ver"),
        )
    )


def compute_endpoint_growth(
    endpoints: DataFrame, grains: Sequence[str] = GROWTH_GRAINS
) -> DataFrame:
    """Count new endpoints per calendar period at each grain, with a running total. Pre-aggregates by minute."""
    if not set(grains) <= set(GROWTH_GRAINS):
        raise ValueError(f"Choose grains from {', '.join(GROWTH_GRAINS)}.")
    minute_counts = endpoints.groupBy(
        truncate("create_time", "minute").alias("minute")
    ).agg(
        count("*").alias("created"),
        count_if(mac.is_randomized("mac_address")).alias("random_macs"),
    )
    periods = [
        struct(lit(grain).alias("grain"), truncate("minute", grain).alias("period"))
        for grain in grains
    ]
    period_counts = materialize(
        minute_counts.select("created", "random_macs", inline(array(*periods)))
        .groupBy("grain", "period")
        .agg(
            F.sum("created").alias("created"), F.sum("random_macs").alias("random_macs")
        )
    )
    running_totals = (
        build_ordered_groups(period_counts, ["grain"], ["period"])
        .running_sum("cumulative", col("created"))
        .result()
    )
    return running_totals.withColumn("period", format_time("period"))


def get_logical_profile_members(
    endpoints: DataFrame, logical_profiles: DataFrame
) -> DataFrame:
    """Return the endpoints in each logical profile (a named set of profiles). An endpoint can belong to several."""
    members = endpoints.select(
        col("endpoint_policy").alias("assigned_policies"), "mac_address"
    )
    profile_lookup = logical_profiles.select("logical_profile", "assigned_policies")
    columns = ["logical_profile", "assigned_policies", "mac_address"]
    return (
        lookup_join(members, profile_lookup, "assigned_policies", "inner")
        .select(*columns)
        .orderBy(*columns)
    )
