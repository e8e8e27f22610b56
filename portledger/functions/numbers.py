"""Exact rounding and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    when,
)

from portledger.functions import ColumnOrName, column
from portledger.functions.text import pad_left


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Round `dividend / divisor` to the nearest integer, ties away from zero; null unless `divisor` is positive.

    Uses only integer arithmetic, because a floating-point quotient can fall just below an exact half.
    """
    dividend = column(dividend).cast("bigint")
    divisor = column(divisor).cast("bigint")
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return int_divide(2 * dividend + rounding_offset, when(divisor > 0, 2 * divisor))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact quotient of two integers, rounded to two decimal places."""
    return rounded_divide(column(dividend).cast("bigint") * 100, divisor) / 100


def format_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Format `part / total` as an integer percentage such as `13%`; null if `total` is 0."""
    return concat(rounded_divide(column(part) * 100, total).cast("string"), lit("%"))


def format_decimal(
    value: ColumnOrName, unit: str, places: int = 0, width: int = 0
) -> Column:
    """Round a number half up, right-align it to `width` and append `unit`. A null value yields only the unit.

    The leading zero before the decimal point is omitted: `.50%`.
    """
    formatted = column(value).cast(f"decimal(38,{places})").cast("string")
    if places:
        formatted = regexp_replace(formatted, r"^(-?)0\.", "$1.")
    return concat_ws("", pad_left(formatted, width) if width else formatted, lit(unit))
