"""Build and write endpoints and user accounts in the appliance's import formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from portledger.functions import mac
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import get_first_per_new_key
from portledger.operators.usernames import assign_usernames
from portledger.session import run_concurrently
from portledger.sources.exports import write_csv, write_payloads
from portledger.sources.known_keys import BucketedKeyStore
from portledger.sources.responses import lookup_id, get_ids_by_name, get_listed_entries
from portledger.workspace import materialize

# The default identity group for unassigned endpoints.
UNKNOWN_GROUP = "Unknown"
# The header of the bulk-import CSV for endpoints.
IMPORT_HEADER = (
    "MACAddress",
    "EndPointPolicy",
    "IdentityGroup",
    "Description",
    "User-Name",
    "StaticAssignment",
    "StaticGroupAssignment",
)
# The root JSON keys that the REST API expects in endpoint and user payloads.
ENDPOINT_KEY = "ERSEndPoint"
USER_KEY = "InternalUser"
EMPLOYEE_GROUP = "Employee"
MAIL_DOMAIN = "corp.example"
PASSWORD_STORE = "Internal Users"


def build_endpoint_columns(address: Column, description: Column) -> list[Column]:
    """Build the column expressions for a new endpoint. Input rows must have `group_name` and `group_id`."""
    formatted_mac = mac.group_digits(address, ":")
    return [
        formatted_mac.alias("name"),
        formatted_mac.alias("mac"),
        description.alias("description"),
        col("group_name"),
        col("group_id"),
        (col("group_name") != UNKNOWN_GROUP).alias("static_group_assignment"),
        lit(False).alias("static_profile_assignment"),
    ]


def get_endpoint_groups(responses: DataFrame) -> DataFrame:
    """Return the `group_name` and `group_id` of every endpoint group."""
    return get_ids_by_name(responses, "endpointgroup").toDF("group_name", "group_id")


def get_normalized_addresses(endpoints: DataFrame) -> DataFrame:
    """Return the normalized MAC `address` of each endpoint."""
    return endpoints.select(mac.normalize("mac_address").alias("address"))


def find_unregistered_assets(
    assets: DataFrame, endpoints: DataFrame | BucketedKeyStore, responses: DataFrame
) -> DataFrame:
    """Return a new endpoint for each valid, unregistered asset MAC address, using the hardware type as its group.

    `endpoints` is either the endpoints table or a key store of `get_normalized_addresses` output, which avoids
    normalizing and shuffling the existing addresses again.
    """
    candidates = assets.select(
        mac.normalize("mac").alias("address"),
        "line_id",
        coalesce("hardware_type", lit(UNKNOWN_GROUP)).alias("group_name"),
        "description",
    ).where(mac.is_complete("address"))
    if isinstance(endpoints, BucketedKeyStore):
        unregistered = endpoints.new_only(candidates, "address", ["line_id"])
    else:
        unregistered = get_first_per_new_key(
            candidates, get_normalized_addresses(endpoints), "address", ["line_id"]
        )
    with_group_ids = lookup_join(
        unregistered, materialize(get_endpoint_groups(responses)), "group_name"
    )
    return with_group_ids.select(
        *build_endpoint_columns(col("address"), coalesce("description", lit("")))
    )


def build_import_rows(endpoints: DataFrame) -> DataFrame:
    """Select the import columns of new endpoints in `IMPORT_HEADER` order, followed by `group_id`."""
    return endpoints.select(
        col("mac").alias("mac_address"),
        lit("").alias("endpoint_policy"),
        col("group_name").alias("identity_group"),
        "description",
        col("name").alias("user_name"),
        col("static_profile_assignment").cast("string").alias("static_assignment"),
        col("static_group_assignment").cast("string"),
        "group_id",
    )


def write_endpoint_csv(endpoints: DataFrame, path: str) -> None:
    """Write the bulk-import CSV, which references groups by name."""
    write_csv(build_import_rows(endpoints).drop("group_id").toDF(*IMPORT_HEADER), path)


def write_endpoint_payloads(endpoints: DataFrame, path: str) -> None:
    """Write one REST request body per endpoint, referencing its group by id."""
    fields = {
        "name": "name",
        "description": "description",
        "mac": "mac",
        "groupId": "group_id",
        "staticGroupAssignment": "static_group_assignment",
        "staticGroupAssignmentDefined": "static_group_assignment",
        "staticProfileAssignment": "static_profile_assignment",
        "staticProfileAssignmentDefined": "static_profile_assignment",
    }
    write_payloads(endpoints, ENDPOINT_KEY, fields, path)


def write_endpoint_files(endpoints: DataFrame, path: str) -> None:
    """Write both import formats, to `path/csv` and `path/json`."""
    run_concurrently(
        endpoints.sparkSession,
        [
            lambda: write_endpoint_csv(endpoints, f"{path}/csv"),
            lambda: write_endpoint_payloads(endpoints, f"{path}/json"),
        ],
    )


def owners(assets: DataFrame) -> DataFrame:
    """Return distinct owner names with their first `line_id`, excluding names with digits, which are rooms or teams."""
    return (
        assets.where(~concat("owner_first_name", "owner_last_name").rlike("[0-9]"))
        .groupBy(
            col("owner_first_name").alias("first_name"),
            col("owner_last_name").alias("last_name"),
        )
        .agg(F.min("line_id").alias("line_id"))
    )


def build_new_accounts(
    people: DataFrame, order_col: str, responses: DataFrame, group: str = EMPLOYEE_GROUP
) -> DataFrame:
    """Add a `username` not taken by an existing account, its `email`, and the `group_id` of the given user group."""
    return assign_usernames(
        people, order_col, get_listed_entries(responses, "internaluser")
    ).withColumns(
        {
            "email": concat("username", lit(f"@{MAIL_DOMAIN}")),
            "group_id": lookup_id(responses, "identitygroup", group),
        }
    )


def write_account_payloads(accounts: DataFrame, path: str) -> None:
    """Write one REST request body per account. The import tool must add passwords, so none are written to disk."""
    fields = {
        "name": "username",
        "enabled": lit(True),
        "email": "email",
        "firstName": "first_name",
        "lastName": "last_name",
        "identityGroups": "group_id",
        "passwordIDStore": lit(PASSWORD_STORE),
        "changePassword": lit(False),
        "expiryDateEnabled": lit(False),
        "passwordNeverExpires": lit(True),
    }
    write_payloads(accounts, USER_KEY, fields, path)
