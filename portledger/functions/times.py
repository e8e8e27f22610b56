"""Arithmetic and formatting for `timestamp_ntz` columns.

Spark's `date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, which shifts any
timestamp that falls in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    lit,
    pmod,
    rpad,
    substring,
    trunc,
    when,
)

from portledger.functions import ColumnOrName, column
from portledger.functions.numbers import int_divide, ratio

CALENDAR_GRAINS = ("year", "quarter", "month")
GRAIN_SECONDS = {"day": 86400, "hour": 3600, "minute": 60, "second": 1}
# Length of the `yyyy-MM-dd HH:mm:ss` prefix shown at each precision.
_FORMAT_LENGTHS = {
    "year": 4,
    "quarter": 7,
    "month": 7,
    "day": 10,
    "hour": 13,
    "minute": 16,
    "second": 19,
}
_FRACTION_DIGITS = {"millisecond": 3, "microsecond": 6}
_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Timezone-aware datetimes are converted to UTC first."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def to_whole_seconds(ts: ColumnOrName) -> Column:
    """Return seconds since 0001-01-01, truncating any fraction. Useful for differences and fixed-width buckets."""
    return (column(ts) - timestamp_literal(datetime.min)).cast("bigint")


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (column(ts) - timestamp_literal(_EPOCH)).cast("decimal(19,6)") * 10**6
    ).cast("bigint")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + lit(timedelta(microseconds=1)) * column(micros)


def truncate(ts: ColumnOrName, grain: str) -> Column:
    """Truncate `ts` to the start of its year, quarter, month, day, hour, minute or second."""
    if grain in CALENDAR_GRAINS:
        return trunc(column(ts).cast("date"), grain).cast("timestamp_ntz")
    if grain not in GRAIN_SECONDS:
        raise ValueError(
            f"Unknown grain {grain!r}; choose from {', '.join([*CALENDAR_GRAINS, *GRAIN_SECONDS])}."
        )
    width = GRAIN_SECONDS[grain]
    return timestamp_literal(datetime.min) + (
        int_divide(to_whole_seconds(ts), width) * width
    ).cast("interval second")


def format_time(ts: ColumnOrName, precision: str = "second") -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss.SSSSSS` up to `precision`: a `truncate` grain, millisecond or microsecond."""
    text = column(ts).cast("string")
    if precision in _FRACTION_DIGITS:
        fraction = rpad(substring(text, 21, 6), _FRACTION_DIGITS[precision], "0")
        return concat(substring(text, 1, 19), lit("."), fraction)
    return substring(text, 1, _FORMAT_LENGTHS[precision])


def age_seconds(ts: ColumnOrName, as_of: datetime) -> Column:
    """Return the seconds from `ts` to `as_of`, after truncating both to whole seconds."""
    return to_whole_seconds(timestamp_literal(as_of)) - to_whole_seconds(ts)


def age_days(ts: ColumnOrName, as_of: datetime) -> Column:
    """Return the days from `ts` to `as_of`, rounded to two decimal places."""
    return ratio(age_seconds(ts, as_of), lit(GRAIN_SECONDS["day"]))


def format_duration(seconds: ColumnOrName) -> Column:
    """Format whole seconds as a duration: 93784 becomes `1d 2h 3m 4s`. Only the day component can be negative."""
    seconds = column(seconds)
    rem = pmod(seconds, lit(86400))
    parts = (
        int_divide(seconds - rem, 86400),
        int_divide(rem, 3600),
        int_divide(rem % 3600, 60),
        rem % 60,
    )
    return when(seconds.isNotNull(), format_string("%dd %dh %dm %ds", *parts))
