"""Deterministic pseudorandom values.

Each value is a hash of the seed, the row number and the field name. Unlike `rand`, the result does not depend
on partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    md5,
    pmod,
    regexp_replace,
    shiftleft,
    shiftright,
    substring,
    xxhash64,
)

from portledger.functions.times import timestamp_literal

_SYLLABLES = "".join(
    consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"
)
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class RowRandom:
    """Pseudorandom value generator keyed by `seed` and the row number column `row`."""

    seed: int
    row: Column

    def below(self, field: str, bound: int) -> Column:
        """Return a random integer in the range [0, `bound`)."""
        return pmod(xxhash64(lit(f"{self.seed}/{field}"), self.row), lit(bound))

    def choice(self, field: str, options: Sequence) -> Column:
        """Return a random element of `options`. Tuples of strings are returned as arrays."""
        values = [
            list(option) if isinstance(option, tuple) else option for option in options
        ]
        return get(lit(values), self.below(field, len(values)).cast("int"))

    def word(self, field: str, num_syllables: int) -> Column:
        """Return a pronounceable lowercase pseudoword."""
        indices = [
            self.below(f"{field}/{position}", len(_SYLLABLES) // 2)
            for position in range(num_syllables)
        ]
        return concat(
            *[
                substring(lit(_SYLLABLES), (2 * index + 1).cast("int"), 2)
                for index in indices
            ]
        )

    def hex_digits(self, field: str, length: int) -> Column:
        """Return a random lowercase hex string of up to 32 digits."""
        return substring(
            md5(concat(lit(f"{self.seed}/{field}/"), self.row.cast("string"))),
            1,
            length,
        )

    def uuid(self, field: str) -> Column:
        """Return a random string in UUID version 4 format."""
        return regexp_replace(
            self.hex_digits(field, 30),
            "(.{8})(.{4})(.{3})(.{3})(.{12})",
            "$1-$2-4$3-a$4-$5",
        )

    def time_before(self, field: str, latest: datetime, span: timedelta) -> Column:
        """Return a random timestamp within `span` before `latest`, offset by a whole number of seconds."""
        return timestamp_literal(latest) - self.below(
            field, int(span.total_seconds())
        ).cast("interval second")


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of `bits`-bit integers, implemented as a Feistel network. `bits` must be even.

    Distinct inputs map to distinct, uniformly distributed outputs, so unique values need no collision check.
    """

    bits: int
    key: Column

    def apply(self, value: Column) -> Column:
        """Apply the permutation to `value`."""
        return self._mix(value, range(_FEISTEL_ROUNDS))

    def invert(self, value: Column) -> Column:
        """Apply the inverse permutation to `value`."""
        return self._mix(value, range(_FEISTEL_ROUNDS)[::-1])

    def _mix(self, value: Column, rounds: range) -> Column:
        half_bits = self.bits // 2
        mask = (1 << half_bits) - 1
        value = value.cast("bigint")
        high = shiftright(value, half_bits)
        low = value.bitwiseAND(mask)
        for round_index in rounds:
            high, low = low, high.bitwiseXOR(
                xxhash64(self.key, lit(round_index), low).bitwiseAND(mask)
            )
        return shiftleft(low, half_bits).bitwiseOR(high)
