"""Parallel assignment of unique usernames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    when,
)

from portledger.operators.ordered import build_ordered_groups
from portledger.operators.shaping import union_by_name
from portledger.workspace import materialize

MAX_SURNAME_LENGTH = 8

# A base and an optional numeric suffix (2 or more, no leading zeros). No other name can collide with a generated one.
_NUMBERED_NAME_PATTERN = r"^([^0-9]*)([2-9]|[1-9][0-9]{1,17})?\z"


def build_base_username(first_name_col: str, last_name_col: str) -> Column:
    """Return the lowercase first initial and truncated surname, with digits removed to avoid suffix collisions."""
    raw_base = concat_ws(
        "",
        substring(first_name_col, 1, 1),
        substring(last_name_col, 1, MAX_SURNAME_LENGTH),
    )
    return regexp_replace(lower(raw_base), "[0-9]", "")


def assign_usernames(
    people_df: DataFrame, order_col: str, taken_df: DataFrame | None = None
) -> DataFrame:
    """Add a `username` column, assigning each person the first available of `base`, `base2`, `base3`, etc.

    People are processed in order of `order_col`, which must be unique. `people_df` has `first_name` and `last_name`
    columns; `taken_df` lists each `name` already in use. The usernames for a base are numbered as slots 1, 2, 3, etc.
    The k-th person gets slot k plus the number of taken slots that have fewer than k free slots below them. This
    needs only two running counts, with no retries on collision.
    """
    requests_df = people_df.select(
        build_base_username("first_name", "last_name").alias("base"),
        lit(False).alias("is_taken"),
        col(order_col).cast("bigint").alias("place"),
        struct(*people_df.columns).alias("person"),
    )
    combined_df = materialize(
        requests_df
        if taken_df is None
        else union_by_name([requests_df, _parse_taken_slots(taken_df)])
    )
    ranked_df = (
        build_ordered_groups(combined_df, ["base", "is_taken"], ["place"])
        .number("rank")
        .result()
    )
    assigned_df = (
        ranked_df.withColumn("slot", col("rank"))
        if taken_df is None
        else _skip_taken_slots(ranked_df)
    )
    suffix = when(col("slot") > 1, col("slot").cast("string"))
    return assigned_df.select(
        "person.*", concat_ws("", "base", suffix).alias("username")
    )


def _parse_taken_slots(taken_df: DataFrame) -> DataFrame:
    suffix = regexp_extract("name", _NUMBERED_NAME_PATTERN, 2).try_cast("bigint")
    return (
        taken_df.where(col("name").rlike(_NUMBERED_NAME_PATTERN))
        .select(
            regexp_extract("name", _NUMBERED_NAME_PATTERN, 1).alias("base"),
            lit(True).alias("is_taken"),
            coalesce(suffix, lit(1)).alias("place"),
        )
        .distinct()
    )


def _skip_taken_slots(ranked_df: DataFrame) -> DataFrame:
    free_slots = when(col("is_taken"), col("place") - col("rank")).otherwise(
        col("rank")
    )
    free_slots_df = materialize(ranked_df.withColumn("free_slots", free_slots))
    return (
        build_ordered_groups(
            free_slots_df, ["base"], ["free_slots", "is_taken", "place"]
        )
        .running_sum("skipped", col("is_taken").cast("int"))
        .result()
        .where(~col("is_taken"))
        .withColumn("slot", col("rank") + col("skipped"))
    )
