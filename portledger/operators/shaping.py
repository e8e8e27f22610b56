"""Generic DataFrame helpers for projection, sorting, unions and column profiling."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, length, lit, struct

from portledger.functions import quoted_col


def project_columns(
    rows: DataFrame,
    show: Sequence[str] = (),
    hide: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the columns in `show` or drop those in `hide`, then apply `rename`. Names must match exactly."""
    validate_show_or_hide(show, hide)
    unknown_columns = [name for name in show if name not in rows.columns]
    if unknown_columns:
        raise ValueError(f"No such column to show: {', '.join(unknown_columns)}.")
    selected_columns = show or [name for name in rows.columns if name not in hide]
    return rows.select(
        *[
            quoted_col(name).alias((rename or {}).get(name, name))
            for name in selected_columns
        ]
    )


def validate_show_or_hide(show: Sequence[str], hide: Sequence[str]) -> None:
    """Raise if both lists are given, or if either is a bare string, which would match names by substring."""
    if isinstance(show, str) or isinstance(hide, str):
        raise TypeError("Give column names as a list, not as one string.")
    if show and hide:
        raise ValueError("Give columns to show or columns to hide, not both.")


def parse_sort_keys(order: Iterable[str]) -> list[Column]:
    """Sort columns from names such as `name` and `timestamp desc`. Null is the highest value, as on the appliance."""
    return [
        (
            quoted_col(key.removesuffix(" desc")).desc_nulls_first()
            if key.endswith(" desc")
            else quoted_col(key).asc_nulls_last()
        )
        for key in order
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. The result has all input columns, in first-seen order."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_max_string_lengths(rows: DataFrame) -> DataFrame:
    """Return the maximum character length of each string column, computed in one pass."""
    string_columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    max_lengths = array(
        *[struct(lit(name), F.max(length(quoted_col(name)))) for name in string_columns]
    )
    stats_df = rows.agg(
        count("*"),
        max_lengths.cast("array<struct<column_name:string,width:int>>").alias("widths"),
    )
    return stats_df.select(inline("widths"))
