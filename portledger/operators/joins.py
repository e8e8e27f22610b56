"""Skew-tolerant joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from portledger.operators.ordered import build_ordered_groups
from portledger.operators.shaping import union_by_name
from portledger.session import fits_broadcast, get_parallelism
from portledger.workspace import materialize

SALTS_PER_TASK = 4
# Maximum number of keys to inline in a plan as literals. Larger key sets use an equivalent semi join.
FEW_KEYS = 200
# Maximum number of 64-bit words that `split_by_candidate_keys` broadcasts, regardless of the key count.
SIEVE_WORDS = 2**19


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, handling key skew in `rows`.

    A lookup within the session's broadcast threshold is broadcast. A larger one uses a salted shuffle join: each
    hot key in `rows` is spread over several tasks, and its lookup rows are replicated for each salt. Salting reads
    `rows` twice, so materialize an input that is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    if rows.isStreaming:
        return rows.join(lookup, keys, how)

    hot_keys_df = broadcast(_find_hot_keys(rows, keys))
    num_salts = coalesce("_salts", lit(1))

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(hot_keys_df, xxhash64(*keys) == col("_key_hash"), "left")

    # A retried task sees the same rows under the same partition id, so the salt is stable across retries.
    salted_df = (
        add_salt_counts(rows)
        .withColumn("_salt", spark_partition_id() % num_salts)
        .drop("_key_hash", "_salts")
    )
    cast_lookup_df = lookup.withColumns(
        {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    replicated_df = add_salt_counts(cast_lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("_key_hash", "_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys`, a single-column DataFrame with the same column name.

    A small key set becomes a pushed-down predicate, so the scan can skip data using statistics or Bloom filters.
    """
    (key_col,), key_rows = keys.columns, keys.take(FEW_KEYS + 1)
    if len(key_rows) > FEW_KEYS:
        return lookup_join(rows, keys, key_col, "left_semi").select(*rows.columns)
    return rows.where(col(key_col).isin([key for (key,) in key_rows]))


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches.

    `keys` is a single-column DataFrame with the same column name. `rows` is checked against a bitmap of key hashes
    without a shuffle. The first result contains every match, including nulls, plus false positives (about 3% of
    the other rows per million keys). Only that result still needs an exact join.
    """
    (key_field,) = keys.schema
    key_hash = xxhash64(col(key_field.name).try_cast(key_field.dataType))
    return _split_by_bitmap(rows, key_hash, keys.select(key_hash.alias("_code")))


def split_by_candidate_duplicates(
    rows: DataFrame, key: str, *other_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_candidate_keys`, for keys duplicated across `rows` and `other_dfs`. Only hashes are shuffled."""
    keys_df = union_by_name(df.select(key) for df in (rows, *other_dfs))
    key_hash = xxhash64(col(key).cast(keys_df.schema[key].dataType))
    return _split_by_bitmap(
        rows,
        key_hash,
        keys_df.groupBy(key_hash.alias("_code")).count().where(col("count") > 1),
    )


def _split_by_bitmap(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def word_index(hash_value: Column) -> Column:
        return pmod(shiftright(hash_value, 6), lit(SIEVE_WORDS))

    def bit_mask(hash_value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(hash_value, lit(64)).cast("int")
        )

    bitmap_df = hashes_df.groupBy(word_index(col("_code")).alias("_word")).agg(
        bit_or(bit_mask(col("_code"))).alias("_bits")
    )
    joined_df = rows.join(
        broadcast(materialize(bitmap_df)), word_index(key_hash) == col("_word"), "left"
    )
    is_candidate = zeroifnull("_bits").bitwiseAND(bit_mask(key_hash)) != 0
    return joined_df.where(is_candidate).drop(*bitmap_df.columns), joined_df.where(
        ~is_candidate
    ).drop(*bitmap_df.columns)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with over 1/`num_buckets` of the rows (under `num_buckets` keys)."""
    num_buckets = SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    key_counts_df = rows.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
        count("*").alias("_rows")
    )
    total_rows = key_counts_df.agg(F.sum("_rows")).scalar()
    num_salts = ceil(col("_rows") / total_rows * num_buckets).cast("int")
    return key_counts_df.select("_key_hash", num_salts.alias("_salts")).where(
        col("_salts") > 1
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    on: str,
    row_time_col: str,
    event_time_col: str,
    event_id_col: str,
    tolerance: timedelta | None = None,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before the row's timestamp.

    Timestamp ties are broken by the highest integer `event_id_col`. With `forward`, match the earliest event
    strictly after the row's timestamp and break ties by the lowest id. `rows` must be distinct; `events` may contain
    duplicates. Both sides are read once and unioned into one timeline per key, which costs a sort rather than a
    per-key cross join.
    """
    row_columns = [name for name in rows.columns if name != on]
    event_columns = [name for name in events.columns if name != on]
    left_df = rows.select(
        on,
        col(row_time_col).alias("_time"),
        lit(True).alias("_asks"),
        xxhash64(*row_columns).alias("_tie"),
        struct(*row_columns).alias("_row"),
    )
    right_df = events.dropna(subset=[on, event_time_col]).select(
        on,
        col(event_time_col).alias("_time"),
        lit(False).alias("_asks"),
        col(event_id_col).alias("_tie"),
        struct(*event_columns).alias("_event"),
    )
    combined_df = materialize(union_by_name([left_df, right_df.distinct()]))
    timelines = build_ordered_groups(
        combined_df, [on], ["_time", "_asks", "_tie"], descending=forward
    )
    matched_df = timelines.previous("_match", col("_event")).result()
    match = col("_match")
    if tolerance is not None:
        match = when(
            match[event_time_col].between(
                col("_time") - tolerance, col("_time") + tolerance
            ),
            match,
        )
    flattened_df = (
        matched_df.where("_asks")
        .withColumn("_match", match)
        .select(on, "_row.*", "_match.*")
    )
    return flattened_df.select(*rows.columns, *event_columns)
