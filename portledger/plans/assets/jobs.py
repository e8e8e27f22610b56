"""Asset jobs."""

from pyspark.sql import DataFrame, SparkSession

from portledger.plans.assets import provisioning, reconciliation
from portledger.plans.assets.asset_table import AssetTable
from portledger.sources.asset_csv import parse_valid_asset_records
from portledger.sources.known_keys import BucketedKeyStore
from portledger.sources.tables import read_table
from portledger.workspace import list_folder, materialize, new_scratch_path

_SUMMARY_COLUMNS = (
    "inventory_id",
    "name",
    "description",
    "operational_status",
    "updated",
    "hardware_type",
    "os",
    "os_version",
    "department",
    "mac",
    "site",
    "line_id",
    "lines",
)


def _read_asset_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_csv_lines")


def asset_csv_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert CSV exports into the asset table at `output`, quarantine malformed lines and return the current assets."""
    table = AssetTable(spark, output or new_scratch_path(spark, "assets"))
    table.load(_read_asset_lines(spark, data_dir))
    return table.assets.read().select(*_SUMMARY_COLUMNS)


def asset_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the inventory with endpoints and authentications to find unknown, retired-but-active and missing devices."""
    table_names = ("asset_csv_lines", "endpoints_data", "radius_authentications")
    return reconciliation.reconcile(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def endpoint_import_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Write import files under `output` for assets missing from the endpoints table, or from `index` if given."""
    if index and not list_folder(spark, index):
        raise FileNotFoundError(
            f"There is no index at {index}; make one with index_endpoints."
        )
    new_endpoints = provisioning.find_unregistered_assets(
        parse_valid_asset_records(_read_asset_lines(spark, data_dir)),
        (
            BucketedKeyStore(spark, index)
            if index
            else read_table(spark, data_dir, "endpoints_data")
        ),
        read_table(spark, data_dir, "api_responses"),
    )
    new_endpoints = materialize(new_endpoints)
    provisioning.write_endpoint_files(
        new_endpoints, output or new_scratch_path(spark, "endpoint-import")
    )
    return provisioning.build_import_rows(new_endpoints)


def user_accounts_from_owners(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = provisioning.EMPLOYEE_GROUP,
    output: str | None = None,
) -> DataFrame:
    """Build an account with a unique username for each asset owner and write the request bodies to `output`."""
    owners = provisioning.owners(
        parse_valid_asset_records(_read_asset_lines(spark, data_dir))
    )
    accounts = provisioning.build_new_accounts(
        owners, "line_id", read_table(spark, data_dir, "api_responses"), group
    )
    accounts = materialize(accounts.drop("line_id"))
    provisioning.write_account_payloads(
        accounts, output or new_scratch_path(spark, "accounts")
    )
    return accounts
