"""A fixed-size bitmap (a single-hash Bloom filter) that drops most non-matching rows before a join shuffles them.

There are no false negatives. The false positive rate is about 1% per 700,000 target hashes, so an exact join must
follow. The bitmap has at most `BITMAP_WORDS` words regardless of the number of hashes, so it is safe to broadcast.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
)

BITMAP_WORDS = 2**20


def prefilter_by_hash(
    df: DataFrame, hash_col: Column, target_hashes_df: DataFrame
) -> DataFrame:
    """Return the rows whose 64-bit hash may be in `target_hashes_df`, which must have a single column."""
    is_bit_set = (_word_index(hash_col) == col("_word")) & (
        getbit("_bits", _bit_index(hash_col)) == 1
    )
    return df.join(
        broadcast(_build_bitmap_words(target_hashes_df)), is_bit_set, "left_semi"
    )


@dataclass(frozen=True)
class Sieve:
    """The same filter for NumPy arrays of hashes, stored as the non-zero words' indices (`numbers`) and `bits`."""

    numbers: np.ndarray
    bits: np.ndarray

    @staticmethod
    def of(target_hashes_df: DataFrame) -> "Sieve":
        return Sieve(
            *(
                column.to_numpy()
                for column in _build_bitmap_words(target_hashes_df).toArrow().columns
            )
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the signed hashes that may be in the target set."""
        bitmap = np.zeros(BITMAP_WORDS, np.int64)
        bitmap[self.numbers] = self.bits
        return (bitmap[(hashes >> 6) % BITMAP_WORDS] >> (hashes & 63) & 1).astype(bool)


def _build_bitmap_words(target_hashes_df: DataFrame) -> DataFrame:
    (hash_col,) = map(col, target_hashes_df.columns)
    mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_index(hash_col))
    return target_hashes_df.groupBy(_word_index(hash_col).alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )


def _word_index(hash_col: Column) -> Column:
    return shiftright(hash_col, 6).bitwiseAND(BITMAP_WORDS - 1).cast("int")


def _bit_index(hash_col: Column) -> Column:
    return hash_col.bitwiseAND(63).cast("int")
