"""Synthetic data jobs. `count` defaults to the deployment's current row count, which doubles its size."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from portledger.clock import DEFAULT_AS_OF
from portledger.operators.shaping import union_by_name
from portledger.plans.assets import provisioning
from portledger.plans.synthetic import addresses, records
from portledger.sources.exports import export_and_read
from portledger.sources.registry import read_vendors
from portledger.sources.responses import get_ids_by_name
from portledger.sources.tables import read_table
from portledger.workspace import materialize, new_scratch_path


def generate_macs(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = 1,
    prefix: str = "A8B1C4",
) -> DataFrame:
    """Generate unique MAC addresses of three kinds: unrestricted, locally administered, and with a vendor `prefix`."""
    count = (
        read_table(spark, data_dir, "endpoints_data").count()
        if count is None
        else count
    )
    spaces = {
        "any": addresses.ANY,
        "local": addresses.LOCAL_UNICAST,
        "vendor": addresses.address_space_for_oui(prefix),
    }
    return union_by_name(
        addresses.generate_addresses(spark, count, seed, space).select(
            lit(kind).alias("kind"), "*"
        )
        for kind, space in spaces.items()
    )


def generate_endpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = 1,
    group: str = provisioning.UNKNOWN_GROUP,
    output: str | None = None,
) -> DataFrame:
    """Generate endpoints that do not exist on the appliance and write their import files under `output`."""
    existing = read_table(spark, data_dir, "endpoints_data")
    responses = read_table(spark, data_dir, "api_responses")
    endpoints = records.build_new_endpoints(
        existing, responses, existing.count() if count is None else count, seed, group
    )
    provisioning.write_endpoint_files(
        endpoints, output or new_scratch_path(spark, "test-endpoints")
    )
    return endpoints


def generate_grouped_endpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Generate endpoints distributed evenly across the appliance's identity groups."""
    return generate_endpoints(
        spark,
        data_dir,
        count=count,
        seed=seed,
        group=records.RANDOM_GROUP,
        output=output,
    )


def generate_users(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = 1,
    group: str = provisioning.EMPLOYEE_GROUP,
    output: str | None = None,
) -> DataFrame:
    """Generate user accounts with unused usernames and write their request payloads to `output`."""
    responses = read_table(spark, data_dir, "api_responses")
    count = (
        get_ids_by_name(responses, "internaluser").count() if count is None else count
    )
    accounts = materialize(
        provisioning.build_new_accounts(
            records.generate_person_names(spark, count, seed), "n", responses, group
        )
    )
    provisioning.write_account_payloads(
        accounts, output or new_scratch_path(spark, "test-users")
    )
    return accounts.select(
        "n",
        col("username").alias("name"),
        "first_name",
        "last_name",
        "email",
        "group_id",
        lit(True).alias("enabled"),
        lit(provisioning.PASSWORD_STORE).alias("password_id_store"),
    )


def generate_asset_records(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = 1,
    narrow: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
    file_format: str = "csv",
    output: str | None = None,
) -> DataFrame:
    """Generate an asset inventory with 24 columns, or 6 if `narrow`, and write it to `output`."""
    count = (
        read_table(spark, data_dir, "asset_csv_lines").count()
        if count is None
        else count
    )
    assets = records.assets(read_vendors(spark, data_dir), count, seed, as_of, narrow)
    output = output or new_scratch_path(spark, "test-assets")
    return export_and_read(
        records.with_export_header(assets), output, file_format
    ).toDF(*assets.columns)
