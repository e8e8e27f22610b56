"""Export inventory records as JSON or CSV files, partitioned by resource type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    map_keys,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
)

from portledger.functions.text import to_csv_line
from portledger.operators.joins import lookup_join
from portledger.operators.shaping import validate_show_or_hide, union_by_name
from portledger.session import get_parallelism, run_concurrently
from portledger.sources.exports import write_csv
from portledger.sources.responses import field_text, records, parse_records_and_errors
from portledger.workspace import materialize


def export_json(
    responses: DataFrame, path: str, resource: str | None = None, drop_ids: bool = False
) -> DataFrame:
    """Write the records to `path/records/resource=…` and the response errors to `path/problems`.

    Returns the records with their `id`, `name`, sorted `fields` and JSON text.
    """
    filtered_df = (
        responses if resource is None else responses.where(col("resource") == resource)
    )
    parsed_df = materialize(
        parse_records_and_errors(
            filtered_df, without=["id"] if drop_ids else []
        ).select(
            "response_id",
            "position",
            "resource",
            field_text(col("record"), "id").alias("id"),
            field_text(col("record"), "name").alias("name"),
            sort_array(map_keys("record")).alias("fields"),
            to_json("record").alias("record"),
            "problem",
        )
    )
    valid_df = parsed_df.where(col("problem").isNull()).drop("problem")
    run_concurrently(
        responses.sparkSession,
        [
            lambda: valid_df.select("resource", "record")
            .write.partitionBy("resource")
            .text(f"{path}/records"),
            lambda: write_csv(
                parsed_df.where(col("problem").isNotNull()).select("problem.*"),
                f"{path}/problems",
            ),
        ],
    )
    return valid_df


def export_csv(
    responses: DataFrame,
    path: str,
    show: Sequence[str] = (),
    hide: Sequence[str] = (),
    records_per_file: int = 100_000,
) -> DataFrame:
    """Write CSV to `path/resource=…`, with a header of all that resource's record keys in first-seen order.

    Returns each header `field` with its `position`, total `records` and non-null count (`filled`). One job writes
    all resources and Spark's CSV writer supports only one header per write, so the lines are rendered as text.
    """
    validate_show_or_hide(show, hide)
    selected_keys = array_intersect("keys", lit(list(show))) if show else col("keys")
    records_df = materialize(
        records(responses, without=hide, key_order=True).select(
            "resource",
            "response_id",
            "position",
            selected_keys.alias("keys"),
            transform_values("record", lambda _, value: value.try_cast("string")).alias(
                "values"
            ),
        )
    )
    fields_df = materialize(_collect_header_fields(records_df))
    _write_with_headers(records_df, fields_df, path, records_per_file)
    return fields_df


def _collect_header_fields(records_df: DataFrame) -> DataFrame:
    # Each record explodes to exactly one row where `place` is 0 (or null if it has no keys), so it is counted once.
    field_stats = (
        records_df.select("*", posexplode_outer("keys").alias("place", "field"))
        .groupBy("resource", "field")
        .agg(
            F.min(struct("response_id", "position", "place")).alias("first_seen"),
            count_if(coalesce("place", lit(0)) == 0).alias("opened"),
            count(try_element_at("values", "field")).alias("filled"),
        )
    )
    resource_window = Window.partitionBy("resource")
    return (
        field_stats.withColumn("records", F.sum("opened").over(resource_window))
        .where(col("field").isNotNull())
        .select(
            "resource",
            "field",
            row_number().over(resource_window.orderBy("first_seen")).alias("position"),
            "records",
            "filled",
        )
    )


def _write_with_headers(
    records_df: DataFrame, fields_df: DataFrame, path: str, records_per_file: int
) -> None:
    num_partitions = get_parallelism(records_df.sparkSession)
    headers = fields_df.groupBy("resource").agg(
        sort_array(collect_list(struct("position", "field")))["field"].alias("header"),
        least(ceil(F.max("records") / records_per_file), lit(num_partitions))
        .cast("int")
        .alias("files"),
    )
    header_lines = headers.select(
        "resource",
        explode(sequence(lit(0), col("files") - 1)).alias("file"),
        to_csv_line("header").alias("line"),
    )
    record_lines = lookup_join(records_df, headers, "resource", "inner").select(
        "resource",
        pmod(F.hash("response_id", "position"), "files").alias("file"),
        to_csv_line(
            transform("header", lambda field: try_element_at("values", field))
        ).alias("line"),
        "response_id",
        "position",
    )
    # Put a resource's files in separate partitions so each gets one header. Its null `response_id` sorts it first.
    partition_id = pmod(
        pmod(F.hash("resource"), lit(num_partitions)) + col("file"), lit(num_partitions)
    )
    lines = union_by_name([header_lines, record_lines]).repartitionById(
        num_partitions, partition_id
    )
    sorted_lines = lines.sortWithinPartitions(
        "resource", "response_id", "position"
    ).select("resource", "line")
    sorted_lines.write.partitionBy("resource").text(path)
