"""Parse asset inventory CSV exports, which contain whitespace padding, comments and occasional malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv

from portledger.functions import evaluate_once
from portledger.functions.text import empty_as_null, strip
from portledger.session import repartition_if_small

# Column names in the export header, in file order.
HEADER = (
    "Inventory-Id,Name,Description,Operational-Status,Created,Updated,Hardware-Type,OS,OS-Version,"
    "Owner-First-Name,Owner-Last-Name,Owner_Email,Department,Zone,Network_Type,iPSK,MAC,"
    "Endpoint-IPv4-Static,Identity-Group,Authorization,Site,Building,Floor,Room"
).split(",")
FIELDS = [title.lower().replace("-", "_") for title in HEADER]

_CORRUPT_RECORD_COLUMN = "_malformed"
_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_asset_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and add the `FIELDS` columns as trimmed strings, with empty values as null.

    `is_complete` flags lines with exactly the expected number of fields. Blank lines, `#` comments and header rows
    are dropped.
    """
    schema = ", ".join(f"`{name}` string" for name in [*FIELDS, _CORRUPT_RECORD_COLUMN])
    content_df = lines_df.where((strip("line") != "") & ~col("line").startswith("#"))
    parsed_df = repartition_if_small(content_df, "line_id").withColumn(
        "fields", evaluate_once(from_csv("line", schema, _OPTIONS))
    )
    cleaned_df = parsed_df.select(
        *lines_df.columns,
        *[empty_as_null(strip(f"fields.{name}")).alias(name) for name in FIELDS],
        col("fields")[_CORRUPT_RECORD_COLUMN].isNull().alias("is_complete"),
    )
    return cleaned_df.where(~col(FIELDS[0]).eqNullSafe(HEADER[0]))


def parse_valid_asset_records(lines_df: DataFrame) -> DataFrame:
    """Parse the lines and keep only records with the expected number of fields."""
    return parse_asset_lines(lines_df).where("is_complete").drop("is_complete")
