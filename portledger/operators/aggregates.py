"""Aggregations shared by several reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from portledger.functions.numbers import rounded_divide


def build_value_counts(
    name: str, values_by_alias: Mapping[str, object]
) -> list[Column]:
    """Build one count per alias, of the rows where column `name` equals its value. Unlike `pivot`, counts are never null."""
    return [
        count_if(col(name) == value).alias(alias)
        for alias, value in values_by_alias.items()
    ]


def build_max_aggregates(**source_cols: str) -> list[Column]:
    """Build a max aggregate for each source column, aliased to its keyword. The maxima may come from different rows."""
    return [F.max(source_col).alias(alias) for alias, source_col in source_cols.items()]


def aggregate_counts_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, counts: Sequence[Column]
) -> DataFrame:
    """Compute, per key, the given `counts` and the exact `median` (rounded) and `maximum` of integer column `value_col`.

    Rows are pre-aggregated into a histogram before the shuffle, and the median is derived from its cumulative counts.
    The cost per key depends on its distinct values rather than its row count, which suits integer millisecond metrics.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("_weight"), *counts
    )
    count_cols = histogram.columns[len(keys) + 2 :]
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative = histogram.withColumns(
        {
            "_through": F.sum("_weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_all": F.sum("_weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    lower_median = F.min(when(2 * col("_through") >= col("_all"), col(value_col)))
    upper_median = F.min(when(2 * col("_through") > col("_all"), col(value_col)))
    return cumulative.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        rounded_divide(lower_median + upper_median, lit(2)).alias("median"),
        F.max(value_col).alias("maximum"),
    )
