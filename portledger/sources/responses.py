"""Extract records from saved REST responses.

Only HTTP 200 responses with a fully valid JSON body are used. Records come from the first rule that matches:

1. the elements of a top-level array;
2. the elements of `SearchResult.resources`, on a list page;
3. the elements of a `response` array;
4. the value of the body's only key, if that is an object, on a detail page;
5. the body itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    arrays_zip,
    coalesce,
    col,
    from_json,
    get,
    get_json_object,
    inline,
    json_object_keys,
    lit,
    map_filter,
    map_values,
    posexplode_outer,
    size,
    struct,
    try_element_at,
    try_variant_get,
    when,
)

from portledger.functions.documents import (
    JSON_OBJECT_TYPE,
    allow_duplicate_json_keys,
    parse_json_strict,
)
from portledger.session import repartition_if_small

HTTP_OK = 200
# Key of each record's self link. It carries no record data and is dropped.
SELF_LINK = "link"

LIST_PAGE_PATH = "$.SearchResult.resources"
RESPONSE_ARRAY_PATH = "$.response"


def with_document(responses_df: DataFrame) -> DataFrame:
    """Add `document`: the parsed body, null for a failed call or an unreadable body. Keys may repeat."""
    allow_duplicate_json_keys(responses_df.sparkSession)
    return responses_df.withColumn(
        "document", parse_json_strict(when(col("status") == HTTP_OK, col("body")))
    )


def documents(responses_df: DataFrame, *resources: str) -> DataFrame:
    """Return successful responses with their parsed `document`, optionally filtered to `resources`."""
    filtered_df = (
        responses_df.where(col("resource").isin(*resources))
        if resources
        else responses_df
    )
    return with_document(filtered_df.where(col("status") == HTTP_OK))


def extract_json_path(path: str, schema: str) -> Column:
    """Extract a JSON path from `document` and cast it to `schema`. Missing or incompatible values are null."""
    return try_variant_get("document", path, schema)


def get_listed_entries(responses_df: DataFrame, resource: str) -> DataFrame:
    """Return the `id` and `name` of each entry on a resource's list pages, without deduplicating repeated fetches."""
    return documents(responses_df, resource).select(
        inline(
            extract_json_path(LIST_PAGE_PATH, "array<struct<id:string,name:string>>")
        )
    )


def get_ids_by_name(responses_df: DataFrame, resource: str) -> DataFrame:
    """Return one `name` and `id` row per listed name, keeping the lowest id if there are several."""
    return (
        get_listed_entries(responses_df, resource)
        .dropna(subset="name")
        .groupBy("name")
        .agg(F.min("id").alias("id"))
    )


def lookup_id(responses_df: DataFrame, resource: str, name: str) -> Column:
    """Return a scalar subquery for the lowest id listed under `name`, which is null if there is no match."""
    return (
        get_listed_entries(responses_df, resource)
        .where(col("name") == name)
        .agg(F.min("id"))
        .scalar()
    )


def records(
    responses_df: DataFrame, without: Sequence[str] = (), key_order: bool = False
) -> DataFrame:
    """Return one row per record with `response_id`, `resource`, its `position` in the body, and `record`.

    `record` maps each top-level key not in `without` to a variant. Variants do not preserve key order, so
    `key_order` parses the body a second time and adds a `keys` column in the original order.
    """
    successful_df = responses_df.where(col("status") == HTTP_OK)
    return (
        parse_records_and_errors(successful_df, without, key_order)
        .where(col("problem").isNull())
        .drop("problem")
    )


def parse_records_and_errors(
    responses_df: DataFrame, without: Sequence[str] = (), key_order: bool = False
) -> DataFrame:
    """Return the rows of `records` and `get_response_errors` from a single parse, with errors in the `problem` struct."""
    body = extract_json_path("$", JSON_OBJECT_TYPE)
    unwrapped_object = when(
        size(body) == 1, get(map_values(body), 0).try_cast(JSON_OBJECT_TYPE)
    )
    arrays_by_path = {
        path: extract_json_path(path, f"array<{JSON_OBJECT_TYPE}>")
        for path in ("$", LIST_PAGE_PATH, RESPONSE_ARRAY_PATH)
    }
    arrays_to_zip = [
        coalesce(
            *arrays_by_path.values(), F.array(coalesce(unwrapped_object, body))
        ).alias("object")
    ]
    excluded_keys = lit([SELF_LINK, *without])
    columns = [
        map_filter(
            "col.object", lambda key, _: ~array_contains(excluded_keys, key)
        ).alias("record")
    ]

    if key_order:
        array_jsons = [
            when(array.isNotNull(), get_json_object("body", path))
            for path, array in arrays_by_path.items()
        ]
        unwrapped_json = when(
            unwrapped_object.isNotNull(),
            map_values(from_json("body", "map<string,string>")),
        )
        record_jsons = coalesce(
            from_json(coalesce(*array_jsons), "array<string>"),
            unwrapped_json,
            F.array("body"),
        )
        arrays_to_zip.append(record_jsons.alias("text"))
        columns.append(
            array_except(json_object_keys("col.text"), excluded_keys).alias("keys")
        )

    objects = F.filter(
        arrays_zip(*arrays_to_zip), lambda element: element["object"].isNotNull()
    )
    return (
        with_document(repartition_if_small(responses_df, "response_id"))
        .select(
            "response_id",
            "resource",
            _error_struct().alias("problem"),
            objects.alias("objects"),
        )
        .select("response_id", "resource", "problem", posexplode_outer("objects"))
        .where(col("pos").isNotNull() | col("problem").isNotNull())
        .select(
            "response_id",
            "resource",
            (col("pos") + 1).alias("position"),
            *columns,
            "problem",
        )
    )


def field_text(record: Column, key: Column | str) -> Column:
    """Return a record field as a string: strings unquoted, nested values as JSON, and null if missing or JSON null."""
    return try_element_at(record, lit(key)).try_cast("string")


def get_response_errors(responses_df: DataFrame) -> DataFrame:
    """Return the responses that failed or could not be parsed, with the error type in `problem`."""
    return with_document(responses_df).select(
        inline(array_compact(F.array(_error_struct())))
    )


def _error_struct() -> Column:
    error_type = (
        when(col("status") == HTTP_OK, "unreadable body")
        .otherwise("failed call")
        .alias("problem")
    )
    return when(
        col("document").isNull(),
        struct("response_id", "host", "resource", "path", "status", error_type),
    )
