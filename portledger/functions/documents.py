"""Strict JSON parsing into Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from portledger.functions import ColumnOrName, column

JSON_OBJECT_TYPE = "map<string,variant>"

_END_SENTINEL = "end-of-document-7c1e9d52"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which are valid JSON. The last value for a key is used.

    Spark only exposes this as a session config that is read at execution time, so it is left enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse `text` as a variant, returning null unless the entire string is exactly one valid JSON value.

    `try_parse_json` ignores anything after the first value. To detect trailing content, the text is parsed as
    the first element of an array whose second element is a sentinel.
    """
    wrapped = try_parse_json(
        concat(lit("["), column(text), lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(pair: Column) -> Column:
        has_sentinel = try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return when(has_sentinel, try_variant_get(pair, "$[0]", "variant"))

    # Bind the parsed value to a lambda argument so Spark does not re-parse it for each reference.
    return transform(array(wrapped), unwrap)[0]
