"""Extract endpoint attributes set by probes and administrators, with one row per attribute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    inline,
    instr,
    is_valid_utf8,
    left,
    length,
    lit,
    map_entries,
    schema_of_variant,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from portledger.functions import evaluate_once
from portledger.functions.documents import (
    JSON_OBJECT_TYPE,
    allow_duplicate_json_keys,
    parse_json_strict,
)
from portledger.sources.parquet_files import bloom_filter_options

# This charset maps every byte to one character, so string functions can split arbitrary binary data losslessly.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def extract_attributes(endpoints: DataFrame) -> DataFrame:
    """Return `mac_address`, `source`, `name`, `value` and `is_hex` per attribute. Duplicate names keep the last value.

    Probe data is binary in the format `name=value;...`. Values that are not valid UTF-8 are hex-encoded, and tokens
    without a valid name are skipped. Custom attributes are included only if they form a valid JSON object, and their
    non-string values become null. Whitespace is not trimmed, and no shuffle is required.
    """
    allow_duplicate_json_keys(endpoints.sparkSession)
    pairs = col("pairs")
    deduplicated_pairs = F.filter(
        pairs,
        lambda pair, index: ~get(pairs, index + 1)["name"].eqNullSafe(pair["name"]),
    )
    custom_entries = map_entries(
        parse_json_strict("custom_attributes").try_cast(JSON_OBJECT_TYPE)
    )
    attribute_arrays = [
        coalesce(attrs, array())
        for attrs in (
            transform(deduplicated_pairs, _build_probe_attribute),
            transform(custom_entries, _build_custom_attribute),
        )
    ]
    parsed_df = endpoints.select(
        "mac_address",
        "custom_attributes",
        evaluate_once(_parse_probe_pairs()).alias("pairs"),
    )
    return parsed_df.select("mac_address", inline(concat(*attribute_arrays)))


def write_attributes(attributes_df: DataFrame, path: str) -> None:
    """Write attributes as sorted Parquet with a Bloom filter, so name and value lookups can skip most of each file."""
    attributes_df.sortWithinPartitions("source", "name", "value").write.options(
        **bloom_filter_options(["value"])
    ).parquet(path)


def _parse_probe_pairs() -> Column:
    """Parse valid probe tokens into (`name`, `place`, `value`) structs, sorted by those fields. Names and values stay binary."""

    def parse_pair(token: Column, index: Column) -> Column:
        separator_pos = instr(token, "=")
        name, value = (
            encode(part, _BYTE_PRESERVING_CHARSET)
            for part in (
                left(token, separator_pos - 1),
                substr(token, separator_pos + 1),
            )
        )
        return struct(name.alias("name"), index.alias("place"), value.alias("value"))

    pairs = transform(
        split(decode("probe_data", _BYTE_PRESERVING_CHARSET), ";"), parse_pair
    )
    return sort_array(
        F.filter(
            pairs,
            lambda pair: (length(pair["name"]) > 0) & _is_valid_utf8(pair["name"]),
        )
    )


def _is_valid_utf8(raw_bytes: Column) -> Column:
    return is_valid_utf8(raw_bytes.cast("string"))


def _build_probe_attribute(pair: Column) -> Column:
    value = when(_is_valid_utf8(pair["value"]), pair["value"].cast("string")).otherwise(
        F.hex(pair["value"])
    )
    return _build_attribute_struct(
        "probe", pair["name"].cast("string"), value, ~_is_valid_utf8(pair["value"])
    )


def _build_custom_attribute(entry: Column) -> Column:
    value = when(
        schema_of_variant(entry["value"]) == "STRING", entry["value"].cast("string")
    )
    return _build_attribute_struct("custom", entry["key"], value, lit(False))


def _build_attribute_struct(
    source: str, name: Column, value: Column, is_hex: Column
) -> Column:
    return struct(
        lit(source).alias("source"),
        name.alias("name"),
        value.alias("value"),
        is_hex.alias("is_hex"),
    )
