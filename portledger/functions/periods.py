"""Timestamp predicates. Each compares the raw column with literals to allow predicate pushdown to the file scan."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

from portledger.functions import ColumnOrName, column
from portledger.functions.times import GRAIN_SECONDS, timestamp_literal, truncate


def within_lookback(ts: ColumnOrName, lookback: timedelta, as_of: datetime) -> Column:
    """Check whether `ts` is strictly after `as_of - lookback`. There is no upper bound, as node clocks can be ahead."""
    return column(ts) > timestamp_literal(as_of - lookback)


def older_than(ts: ColumnOrName, age: timedelta, as_of: datetime) -> Column:
    """Check whether `ts` is strictly before `as_of - age`."""
    return column(ts) < timestamp_literal(as_of - age)


def same_period(ts: ColumnOrName, grain: str, reference_time: datetime) -> Column:
    """Check whether `ts` is in the same day, hour, minute or second as `reference_time`."""
    start = truncate(timestamp_literal(reference_time), grain)
    return (column(ts) >= start) & (
        column(ts) < start + timedelta(seconds=GRAIN_SECONDS[grain])
    )


def between(
    ts: ColumnOrName,
    start: datetime | None,
    end: datetime | None,
    inclusive: bool = True,
) -> Column:
    """Check whether `ts` is within a range. `inclusive` applies to both bounds, and `None` means unbounded."""
    ts, in_range = column(ts), lit(True)
    if start is not None:
        in_range &= (
            ts >= timestamp_literal(start)
            if inclusive
            else ts > timestamp_literal(start)
        )
    if end is not None:
        in_range &= (
            ts <= timestamp_literal(end) if inclusive else ts < timestamp_literal(end)
        )
    return in_range
