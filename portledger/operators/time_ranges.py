"""Time range filters with partition pruning.

Spark cannot infer that the `day` partition column is derived from `timestamp`. These filters add an explicit
partition predicate, so a report on the last hour scans one day's files rather than the whole log.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from portledger.functions.periods import between, same_period, within_lookback
from portledger.functions.times import timestamp_literal

DAY_COLUMN = "day"


def filter_by_lookback(
    log_df: DataFrame, lookback: timedelta, as_of: datetime, time_col: str = "timestamp"
) -> DataFrame:
    """Return the rows strictly after `as_of - lookback`."""
    return _prune_day_partitions(log_df, as_of - lookback, None).where(
        within_lookback(time_col, lookback, as_of)
    )


def filter_by_period(log_df: DataFrame, grain: str, timestamp: datetime) -> DataFrame:
    """Return the rows in the same day, hour, minute or second as `timestamp`."""
    return _prune_day_partitions(log_df, timestamp, timestamp).where(
        same_period("timestamp", grain, timestamp)
    )


def filter_by_time_range(
    log_df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    inclusive: bool = True,
) -> DataFrame:
    """Return the rows between `start` and `end`. Either may be `None` for an open-ended range."""
    return _prune_day_partitions(log_df, start, end).where(
        between("timestamp", start, end, inclusive)
    )


def _prune_day_partitions(
    log_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if (DAY_COLUMN, "date") not in log_df.dtypes:
        return log_df
    if start is not None:
        log_df = log_df.where(col(DAY_COLUMN) >= timestamp_literal(start).cast("date"))
    if end is not None:
        log_df = log_df.where(col(DAY_COLUMN) <= timestamp_literal(end).cast("date"))
    return log_df
