"""Generate unique MAC addresses."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lpad,
    raise_error,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from portledger.functions import evaluate_once, mac
from portledger.functions.draws import FeistelPermutation
from portledger.operators.joins import lookup_join
from portledger.workspace import materialize

ADDRESS_BITS = 48
NIC_BITS = 24
# Offset of the two lowest bits of the first octet: multicast (bit 0) and locally administered (bit 1).
_FLAG_BITS_SHIFT = 40


@dataclass(frozen=True)
class AddressSpace:
    """MAC addresses with `width` bits fixed to `value` at offset `shift` from the right, in pseudorandom order."""

    value: int = 0
    width: int = 0
    shift: int = 0

    @property
    def size(self) -> int:
        """The number of addresses in this space."""
        return 1 << (ADDRESS_BITS - self.width)

    def address(self, index: Column, seed: int) -> Column:
        """Return the address at `index` as twelve hex digits."""
        free_bits = self._order(seed).apply(index)
        high_bits = shiftleft(
            shiftright(free_bits, self.shift), self.shift + self.width
        )
        return lpad(
            F.hex(
                high_bits + (self.value << self.shift) + free_bits % (1 << self.shift)
            ),
            mac.MAC_HEX_DIGITS,
            "0",
        )

    def index(self, mac_int: Column, seed: int) -> Column:
        """Return the index of an address given as an integer, or null if it is outside this space."""
        free_bits = shiftleft(
            shiftright(mac_int, self.shift + self.width), self.shift
        ) + mac_int % (1 << self.shift)
        fixed_bits = shiftright(mac_int, self.shift) % (1 << self.width)
        return when(fixed_bits == self.value, self._order(seed).invert(free_bits))

    def _order(self, seed: int) -> FeistelPermutation:
        return FeistelPermutation(
            ADDRESS_BITS - self.width,
            xxhash64(lit(f"{seed}/{self.width}/{self.value}")),
        )


ANY = AddressSpace()
LOCAL_UNICAST = AddressSpace(0b10, 2, _FLAG_BITS_SHIFT)
UNIVERSAL_UNICAST = AddressSpace(0b00, 2, _FLAG_BITS_SHIFT)


def address_space_for_oui(oui: str) -> AddressSpace:
    """Return the address space for a vendor OUI."""
    digits = re.sub(r"[:.-]", "", oui)
    if not re.fullmatch(r"[0-9A-Fa-f]{6}", digits):
        raise ValueError(f"A prefix has six hex digits, unlike {oui!r}.")
    return AddressSpace(int(digits, 16), ADDRESS_BITS - NIC_BITS, NIC_BITS)


def generate_row_numbers(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame with column `n` ranging from 1 to `count`."""
    if count < 0:
        raise ValueError("The count cannot be negative.")
    return spark.range(1, count + 1).toDF("n")


def generate_addresses(
    spark: SparkSession, count: int, seed: int, space: AddressSpace = ANY
) -> DataFrame:
    """Generate `count` rows of `n` and a unique `mac`, capped at the size of the address space."""
    return generate_row_numbers(spark, min(count, space.size)).withColumn(
        "mac", space.address(col("n") - 1, seed)
    )


def generate_unused_addresses(
    existing: DataFrame, count: int, seed: int, space: AddressSpace = UNIVERSAL_UNICAST
) -> DataFrame:
    """Like `generate_addresses`, but exclude every `mac_address` in `existing`, even those from the same seed.

    Row n probes the indexes n - 1, n - 1 + count, n - 1 + 2 * count and so on, and takes the first free one.
    Existing addresses are mapped back to indexes to find the colliding rows; no other row is shuffled.
    """
    index = col("index")
    used_indexes = (
        existing.select(
            evaluate_once(mac.to_integer(mac.normalize("mac_address"))).alias("number")
        )
        .select(evaluate_once(space.index(col("number"), seed)).alias("index"))
        .dropna()
        .distinct()
        .withColumn("n", index % max(count, 1) + 1)
    )
    collisions = used_indexes.join(
        used_indexes.where(index < count).select("n"), "n", "left_semi"
    )
    free_indexes = collisions.withColumn("index", index + count).join(
        collisions, ["n", "index"], "left_anti"
    )
    reassigned = materialize(
        free_indexes.groupBy("n").agg(F.min("index").alias("index"))
    )

    final_index = coalesce("index", col("n") - 1)
    address = when(
        final_index < space.size, space.address(final_index, seed)
    ).otherwise(raise_error("No address is left."))
    return lookup_join(
        generate_row_numbers(existing.sparkSession, count), reassigned, "n"
    ).select("n", address.alias("mac"))
