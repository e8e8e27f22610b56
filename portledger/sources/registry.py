"""Vendor lookup table built from the public registry of MAC prefixes (OUIs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, split

from portledger.functions import mac
from portledger.functions.text import strip
from portledger.operators.joins import lookup_join
from portledger.sources.exports import read_csv, write_csv
from portledger.sources.tables import read_table

# Delimiter between the prefix and the organization on a registry entry line.
_ENTRY_MARKER_PATTERN = r"(?U)\s\(base 16\)\s"


def parse_registry(lines_df: DataFrame) -> DataFrame:
    """Parse registry lines into one `oui` and `organization` row per prefix, keeping the last entry for duplicates."""
    parts = split("line", _ENTRY_MARKER_PATTERN, 2)
    return (
        lines_df.where(col("line").rlike(_ENTRY_MARKER_PATTERN))
        .groupBy(strip(parts[0]).alias("oui"))
        .agg(max_by(strip(parts[1]), "line_no").alias("organization"))
    )


def read_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendor lookup table from a data directory."""
    return parse_registry(read_table(spark, data_dir, "oui_registry_lines"))


def with_vendor(df: DataFrame, mac_column: str, vendors_df: DataFrame) -> DataFrame:
    """Add `oui` and `organization` for a MAC address column in any format. `organization` is null if unregistered."""
    with_oui_df = df.withColumn("oui", mac.oui(mac.normalize(mac_column)))
    return lookup_join(with_oui_df, vendors_df, "oui").select(
        *with_oui_df.columns, "organization"
    )


def write_vendor_csv(vendors_df: DataFrame, path: str) -> None:
    """Write the vendor lookup as CSV. An empty lookup is rejected, as it means the download was not a valid registry."""
    if vendors_df.isEmpty():
        raise ValueError("The registry has no entries.")
    write_csv(
        vendors_df.select(
            col("oui").alias("OUI"), col("organization").alias("Organization")
        ),
        path,
    )


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a vendor lookup CSV. Missing organizations are returned as empty strings, never null."""
    return read_csv(spark, path, "oui string, organization string").fillna("")
