"""Match log records to configured network devices and policy objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    inline,
    lit,
    max_by,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from portledger.operators.ranking import get_earliest_per_key
from portledger.operators.shaping import union_by_name
from portledger.plans.inventory.resources import (
    DEVICE_TYPE,
    LOCATION,
    device_details,
    device_group,
    list_entries,
)
from portledger.sources.responses import field_text
from portledger.workspace import materialize

# Authentication log column that references each resource type. Only authorization profiles are multi-valued.
RESOURCE_TO_LOG_COLUMN = {
    "policyset": "policy_set_name",
    "sgt": "security_group",
    "endpointgroup": "identity_group",
    "authorizationprofile": "authorization_profiles",
}

_IPV4_BITS = 32
_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"
_PREFIX_LENGTH_PATTERN = r"^(?:3[0-2]|[12]?[0-9])\z"


def match_senders_to_devices(responses: DataFrame, *logs: DataFrame) -> DataFrame:
    """Match each sender IP address to a configured device by longest prefix match.

    Each address is expanded to one row per distinct prefix length, so this is an equi-join regardless of subnet size.
    """
    records = union_by_name(
        log.select("nas_ip_address", "id").dropna().distinct() for log in logs
    )
    senders = records.groupBy("nas_ip_address").agg(count("*").alias("messages"))
    ip_entries = (
        device_details(responses)
        .select("*", posexplode("NetworkDeviceIPList").alias("position", "entry"))
        .where(
            col("entry.mask").rlike(_PREFIX_LENGTH_PATTERN)
            & col("entry.ipaddress").rlike(_IPV4_PATTERN)
        )
        .withColumn("mask", col("entry.mask").try_cast("int"))
        .select(
            "mask",
            _get_network_prefix("entry.ipaddress").alias("network"),
            col("id").alias("device_id"),
            "position",
            "name",
            concat_ws("/", "entry.ipaddress", "entry.mask").alias("ip_mask"),
            col("profileName").alias("profile_name"),
            device_group(LOCATION).alias("location"),
            device_group(DEVICE_TYPE).alias("type"),
        )
    )
    subnets = materialize(
        get_earliest_per_key(ip_entries, ["mask", "network"], ["device_id", "position"])
    )
    prefix_lengths = subnets.agg(collect_set("mask")).first()[0]
    device = struct("device_id", "name", "ip_mask", "profile_name", "location", "type")
    return (
        senders.withColumn(
            "mask", explode_outer(lit(prefix_lengths).cast("array<int>"))
        )
        .withColumn("network", _get_network_prefix("nas_ip_address"))
        .join(subnets, ["mask", "network"], "left")
        .groupBy("nas_ip_address", "messages")
        .agg(
            max_by(device, when(col("device_id").isNotNull(), col("mask"))).alias(
                "device"
            )
        )
        .select("nas_ip_address", "messages", "device.*")
    )


def _get_network_prefix(ip_col: str) -> Column:
    """Return the first `mask` bits of a dotted IPv4 address, or null if the address is invalid."""
    octets = split(ip_col, r"\.").cast("array<int>")
    ip_int = aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return when(
        col(ip_col).rlike(_IPV4_PATTERN),
        call_function("shiftright", ip_int, _IPV4_BITS - col("mask")),
    )


def compute_policy_object_usage(
    responses: DataFrame, authentications: DataFrame
) -> DataFrame:
    """Return `hits` and a `finding` (`unlisted`, `unused` or `used`) for each configured or logged policy object."""
    state = when(col("resource") == "policyset", field_text(col("entry"), "state"))
    configured_objects = (
        list_entries(responses, *RESOURCE_TO_LOG_COLUMN)
        .groupBy("resource", field_text(col("entry"), "name").alias("name"))
        .agg(
            F.max(
                struct("response_id", "position", state.alias("policyset_status"))
            ).alias("listing")
        )
    )

    def build_refs(resource: str, column: str) -> Column:
        names = (
            split(coalesce(column, lit("")), ",")
            if resource == "authorizationprofile"
            else array(column)
        )
        return transform(
            array_distinct(names),
            lambda name: struct(lit(resource).alias("resource"), name.alias("name")),
        )

    # Pre-aggregate attempts before exploding, since only a few distinct combinations of objects occur.
    attempts = authentications.select(
        "id", "timestamp", *RESOURCE_TO_LOG_COLUMN.values()
    ).distinct()
    hit_counts = (
        attempts.groupBy(*RESOURCE_TO_LOG_COLUMN.values())
        .agg(count("*").alias("hits"), F.max("timestamp").alias("last_hit"))
        .select(
            "hits",
            "last_hit",
            inline(
                concat(*[build_refs(*item) for item in RESOURCE_TO_LOG_COLUMN.items()])
            ),
        )
        .groupBy("resource", "name")
        .agg(F.sum("hits").alias("hits"), F.max("last_hit").alias("last_hit"))
    )
    finding = (
        when(col("listing").isNull(), "unlisted")
        .when(col("hits") == 0, "unused")
        .otherwise("used")
    )
    return (
        configured_objects.join(hit_counts, ["resource", "name"], "full")
        .where(col("name") != "")
        .fillna({"hits": 0})
        .select(
            "resource",
            "name",
            "listing.policyset_status",
            "hits",
            "last_hit",
            finding.alias("finding"),
        )
    )
