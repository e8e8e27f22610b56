"""Earliest and latest rows per key, top-k with ties, and pagination."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from portledger.operators.joins import lookup_join
from portledger.operators.ordered import build_ordered_groups
from portledger.workspace import materialize, materialize_and_count

# Maximum number of rows a top-k may collect in one task. Beyond this, row numbers are computed in parallel.
MAX_TOP_K_ROWS = 1000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by `order` for each key. With partial aggregation, each task shuffles one row per key."""
    return _select_row_per_key(rows, keys, order, F.max)


def get_earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by `order` for each key."""
    return _select_row_per_key(rows, keys, order, F.min)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    selected_df = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_columns)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*rows.columns)


def get_latest_with_ties(
    rows: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return all rows with the maximum `time_col` for their key. Rows with a null key or time are excluded."""
    latest_df = rows.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return lookup_join(rows, latest_df, [*keys, time_col], "left_semi").select(
        *rows.columns
    )


def get_first_per_new_key(
    candidates: DataFrame, existing: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the first candidate by `order` for each key that is not in `existing`."""
    return get_earliest_per_key(candidates, [key], order).join(
        existing.select(key).distinct(), key, "left_anti"
    )


def get_top_n_with_position(
    rows: DataFrame, order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first `count` rows with a 1-based `position`. Only those rows go through a single-partition window."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def paginate(
    rows: DataFrame,
    order: Sequence[str],
    size: int,
    offset: int = 0,
    descending: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return `size` rows after skipping `offset`, globally or per group of `keys`, with their `position`.

    Consecutive pages have no overlaps or gaps, provided only identical rows tie on `order`.
    """
    if size < 0 or offset < 0:
        raise ValueError("The size and offset of a page cannot be negative.")
    end = offset + size
    sort_exprs = [desc(name) if descending else asc(name) for name in order]
    if end > MAX_TOP_K_ROWS:
        numbered_df = _paginate_large_offset(rows, keys, order, descending, offset, end)
    elif keys:
        # Spark applies this limit within each input partition before the shuffle.
        position = row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
        numbered_df = rows.withColumn("position", position).where(
            col("position") <= end
        )
    else:
        numbered_df = get_top_n_with_position(rows, sort_exprs, end)
    return numbered_df.where(col("position") > offset).withColumn(
        "position", col("position").cast("bigint")
    )


def _paginate_large_offset(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool,
    offset: int,
    end: int,
) -> DataFrame:
    """Compute cumulative counts on the sort keys alone, then fetch full rows only for keys that overlap the page."""
    sort_key = struct(*keys, *order).alias("_point")
    key_counts_df = materialize(
        rows.groupBy(*keys, *order).agg(F.count("*").alias("_rows"))
    )
    cumulative_df = (
        build_ordered_groups(key_counts_df, keys, order, descending)
        .running_sum("_through", col("_rows"))
        .result()
    )
    rows_before = (col("_through") - col("_rows")).alias("_before")
    page_keys_df = materialize(
        cumulative_df.where((col("_through") > offset) & (rows_before < end)).select(
            sort_key, rows_before
        )
    )

    page_rows_df = lookup_join(
        rows.select("*", sort_key), page_keys_df, "_point", "inner"
    )
    duplicate_counts_df = page_rows_df.groupBy(*page_rows_df.columns).agg(
        F.count("*").alias("_copies")
    )
    tiebreak_window = Window.partitionBy("_point").orderBy(*rows.columns)
    positioned_df = duplicate_counts_df.withColumn(
        "_through", col("_before") + F.sum("_copies").over(tiebreak_window)
    )
    first_position = greatest(col("_through") - col("_copies") + 1, lit(offset + 1))
    last_position = least("_through", lit(end))
    return positioned_df.where(first_position <= last_position).select(
        *rows.columns,
        explode(sequence(first_position, last_position)).alias("position")
    )


def get_top_n_with_ties(
    rows: DataFrame, by: str, count: int | None = None, percent: float | None = None
) -> DataFrame:
    """Return the top `count` rows, or top `percent` of rows rounded up, by descending `by`, including ties.

    Adds a `place` column, equivalent to SQL `RANK()`. Rows with a null `by` are excluded.
    """
    if (count is None) == (percent is None):
        raise ValueError("Give either a count or a percentage.")
    non_null_df, row_count = materialize_and_count(rows.where(col(by).isNotNull()))
    max_rank = (
        count
        if percent is None
        else math.ceil(Fraction(str(percent)) * row_count / 100)
    )
    value_counts_df = non_null_df.groupBy(by).agg(F.count("*").alias("_ties"))
    ranks_df = (
        build_ordered_groups(materialize(value_counts_df), [], [by], descending=True)
        .running_sum("_through", col("_ties"))
        .result()
        .select(by, (col("_through") - col("_ties") + 1).alias("place"))
        .where(col("place") <= max_rank)
    )
    return lookup_join(non_null_df, materialize(ranks_df), by, "inner").select(
        *rows.columns, "place"
    )
