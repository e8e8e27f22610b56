"""Generate synthetic endpoints, users and asset records."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    initcap,
    length,
    lit,
    lpad,
    translate,
    upper,
    when,
    xxhash64,
)

from portledger.functions import mac
from portledger.functions.draws import RowRandom, FeistelPermutation
from portledger.functions.numbers import int_divide
from portledger.functions.times import format_time
from portledger.operators.joins import lookup_join
from portledger.operators.ordered import build_ordered_groups
from portledger.operators.usernames import assign_usernames
from portledger.plans.assets import provisioning
from portledger.plans.assets.provisioning import (
    EMPLOYEE_GROUP,
    MAIL_DOMAIN,
    UNKNOWN_GROUP,
)
from portledger.plans.synthetic.addresses import (
    NIC_BITS,
    generate_row_numbers,
    generate_unused_addresses,
)
from portledger.session import run_concurrently
from portledger.sources.asset_csv import FIELDS, HEADER
from portledger.sources.responses import lookup_id
from portledger.workspace import materialize, materialize_and_count

RANDOM_GROUP = "random"
NARROW_FIELDS = (
    "mac",
    "hardware_type",
    "ipsk",
    "operational_status",
    "created",
    "updated",
)

# Values sampled to populate asset records.
STATUSES = (
    "Ordered",
    "Being-Imaged",
    "Issued",
    "On-Loan",
    "Returned",
    "Mislaid",
    "Written-Off",
)
DEPARTMENTS = (
    "Archive",
    "Canteen",
    "Dispatch",
    "Fleet",
    "Laboratory",
    "Reception",
    "Training",
    "Workshop",
)
AUTHORIZATIONS = ("Internet", "Employee", "Quarantine", "Guest", "IOT")
NETWORK_TYPES = ("wired", "wireless")
HARDWARE_TYPES = (
    "Cameras",
    "Handhelds",
    "Laptops",
    "Phones",
    "Printers",
    "Sensors",
    "Servers",
    "Workstations",
)
HOST_ROLES = ("book", "desk", "hand", "host", "unit", "vm")
# Operating systems as (family, name, version).
SYSTEMS = (
    ("RHEL", "RHEL", "8.10"),
    ("RHEL", "RHEL", "9.4"),
    ("Linux", "Debian", "12"),
    ("Linux", "Ubuntu", "22.04"),
    ("Windows", "Windows", "10"),
    ("Windows", "Windows", "11"),
    ("macOS", "macOS", "14.2"),
    ("Android", "Android", "14"),
    ("iOS", "iOS", "17.2"),
)
# OS families that join wireless networks with a per-device pre-shared key (iPSK).
KEYED_FAMILIES = ("RHEL", "Linux")
# Number of buildings per site.
SITES = {
    "AMS": 2,
    "BLR": 4,
    "DEN": 3,
    "GRU": 1,
    "LIS": 1,
    "NBO": 1,
    "OSA": 2,
    "SEA": 6,
    "SYD": 1,
}


def build_new_endpoints(
    existing_df: DataFrame,
    responses: DataFrame,
    count: int,
    seed: int,
    group: str = UNKNOWN_GROUP,
) -> DataFrame:
    """Generate endpoints with MAC addresses that are not in `existing_df`.

    All endpoints are assigned to `group`. If it is `random`, each gets a random group from `responses`.
    """
    generate_addresses = partial(generate_unused_addresses, existing_df, count, seed)
    if group != RANDOM_GROUP:
        df = _with_group(generate_addresses(), group, responses)
    else:
        index_groups = partial(
            _index_choices, provisioning.get_endpoint_groups(responses)
        )
        df, (groups_df, group_count) = run_concurrently(
            existing_df.sparkSession, [generate_addresses, index_groups]
        )
        assigned_df = df.withColumn(
            "choice", RowRandom(seed, col("n")).below("group", group_count)
        )
        df = (
            lookup_join(assigned_df, groups_df, "choice")
            if group_count
            else _with_group(df, UNKNOWN_GROUP, responses)
        )
    return df.select("n", *provisioning.build_endpoint_columns(col("mac"), lit("")))


def _with_group(df: DataFrame, name: str, responses: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "group_name": lit(name),
            "group_id": lookup_id(responses, "endpointgroup", name),
        }
    )


def generate_person_names(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate `count` rows with a row number `n` and a synthetic `first_name` and `last_name`."""
    rng = RowRandom(seed, col("n"))
    names = {
        name: initcap(rng.word(name, syllables))
        for name, syllables in (("first_name", 2), ("last_name", 3))
    }
    return generate_row_numbers(spark, count).withColumns(names)


def assets(
    vendors: DataFrame, count: int, seed: int, as_of: datetime, narrow: bool = False
) -> DataFrame:
    """Generate asset records with all export columns, or only `NARROW_FIELDS` if `narrow` is set.

    Each MAC address is unique and has a registered vendor prefix (OUI).
    """
    rng = RowRandom(seed, col("n"))
    update_window = timedelta(days=180)
    ipsk = rng.hex_digits("ipsk", 12)
    common_columns = {
        "hardware_type": rng.choice("hardware_type", HARDWARE_TYPES),
        "operational_status": rng.choice("operational_status", STATUSES),
        "created": _format_iso_timestamp(
            rng.time_before(
                "created",
                as_of - update_window,
                timedelta(days=5 * 365) - update_window,
            )
        ),
        "updated": _format_iso_timestamp(
            rng.time_before("updated", as_of, update_window)
        ),
        "ipsk": ipsk,
    }
    owners_df = generate_person_names(vendors.sparkSession, count, seed)
    if narrow:
        return (
            _with_vendor_address(owners_df, vendors, count, seed)
            .withColumns(common_columns)
            .select(*NARROW_FIELDS)
        )

    os_info = rng.choice("os", SYSTEMS)
    buildings = [
        (site, f"{index + 1:02d}")
        for site, building_count in SITES.items()
        for index in range(building_count)
    ]
    location = rng.choice("site", buildings)
    network_type = rng.choice("network_type", NETWORK_TYPES)
    static_ip = concat_ws(
        ".", lit("10"), *[rng.below(f"octet/{octet}", 254) + 1 for octet in range(3)]
    )
    detail_columns = {
        "inventory_id": rng.uuid("inventory_id"),
        "name": concat_ws(
            "-", rng.choice("role", HOST_ROLES), rng.hex_digits("name", 6)
        ),
        "description": concat_ws(
            " ",
            *[rng.word(f"description/{index}", 2 + index % 2) for index in range(4)],
        ),
        "os": os_info[1],
        "os_version": os_info[2],
        "owner_first_name": col("first_name"),
        "owner_last_name": col("last_name"),
        "owner_email": concat("username", lit(f"@{MAIL_DOMAIN}")),
        "department": rng.choice("department", DEPARTMENTS),
        "zone": concat(lit("Zone "), rng.below("zone", 9) + 1),
        "network_type": network_type,
        "ipsk": when(
            (network_type == "wireless") & os_info[0].isin(*KEYED_FAMILIES), ipsk
        ),
        "endpoint_ipv4_static": when(rng.below("has_static_ip", 10) == 0, static_ip),
        "identity_group": lit(EMPLOYEE_GROUP),
        "authorization": rng.choice("authorization", AUTHORIZATIONS),
        "site": location[0],
        "building": location[1],
        "floor": lit(None).cast("string"),
        "room": lit(None).cast("string"),
    }
    assets_df = _with_vendor_address(
        assign_usernames(owners_df, "n"), vendors, count, seed
    )
    return assets_df.withColumns(common_columns | detail_columns).select(*FIELDS)


def with_export_header(assets_df: DataFrame) -> DataFrame:
    """Rename the asset columns to match the CSV export header."""
    return assets_df.withColumnsRenamed(dict(zip(FIELDS, HEADER)))


def _format_iso_timestamp(timestamp: Column) -> Column:
    return translate(format_time(timestamp), " ", "T")


def _index_choices(options: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based `choice` index, ordered by the first column, and return the result with its row count."""
    materialized_df, row_count = materialize_and_count(options)
    indexed_df = (
        build_ordered_groups(
            materialized_df, [], materialized_df.columns[:1], row_count=row_count
        )
        .number("choice")
        .result()
    )
    return materialize(indexed_df.withColumn("choice", col("choice") - 1)), row_count


def _with_vendor_address(
    df: DataFrame, vendors: DataFrame, count: int, seed: int
) -> DataFrame:
    """Add a unique `mac`, assigning vendor prefixes round-robin and permuting the suffixes separately per prefix."""
    valid_vendors_df = vendors.where(
        mac.is_hex("oui") & (length("oui") == mac.OUI_DIGITS)
    )
    prefixes_df, prefix_count = _index_choices(
        valid_vendors_df.select(upper("oui").alias("oui")).distinct()
    )
    if count > prefix_count << NIC_BITS:
        raise ValueError(
            f"The registry's {prefix_count} prefixes cannot give {count} addresses."
        )
    permutation = FeistelPermutation(NIC_BITS, xxhash64(lit(seed), "choice"))
    suffix = lpad(
        F.hex(permutation.apply(int_divide(col("n") - 1, prefix_count))),
        mac.MAC_HEX_DIGITS - mac.OUI_DIGITS,
        "0",
    )
    prefixed_df = lookup_join(
        df.withColumn("choice", (col("n") - 1) % prefix_count), prefixes_df, "choice"
    )
    return prefixed_df.withColumn("mac", concat("oui", suffix)).withColumn(
        "mac", mac.group_digits("mac", ":")
    )
