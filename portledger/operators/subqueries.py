"""SQL quantified comparisons (`> ALL`, `= ANY`, `NOT IN`), which Spark SQL only partially supports."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from portledger.operators.joins import lookup_join

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def where_any(
    rows: DataFrame, name: str, comparison: str, values: DataFrame
) -> DataFrame:
    """Keep rows where column `name` satisfies `comparison` for any of the single-column `values`. `=` is `IN`."""
    if comparison == "=":
        return lookup_join(
            rows, values.toDF(name).distinct(), name, "left_semi"
        ).select(*rows.columns)
    compare = _COMPARISONS[comparison]
    stats = _summarize_values(values)
    return rows.where(
        compare(col(name), stats["least"]) | compare(col(name), stats["greatest"])
    )


def where_all(
    rows: DataFrame, name: str, comparison: str, values: DataFrame
) -> DataFrame:
    """Keep rows where column `name` satisfies `comparison` for all `values`. `!=` is `NOT IN`.

    As in SQL, all rows match if `values` is empty, and none match if it contains a null.
    """
    compare = _COMPARISONS[comparison]
    stats = _summarize_values(values)
    holds_for_min_and_max = compare(col(name), stats["least"]) & compare(
        col(name), stats["greatest"]
    )
    filtered_df = rows.where(
        stats["is_empty"] | (~stats["has_null"] & holds_for_min_and_max)
    )
    if comparison == "!=":
        return lookup_join(
            filtered_df, values.toDF(name).distinct(), name, "left_anti"
        ).select(*rows.columns)
    return filtered_df


def _summarize_values(values: DataFrame):
    stats = struct(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        (count("*") == 0).alias("is_empty"),
        (count("*") > count("value")).alias("has_null"),
    )
    return values.toDF("value").agg(stats).scalar()
