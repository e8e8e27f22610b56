"""Node health jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from portledger.clock import DEFAULT_AS_OF
from portledger.operators.time_ranges import filter_by_lookback
from portledger.plans.health import load
from portledger.sources.tables import read_table


def system_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily CPU and memory utilization per node."""
    return load.aggregate_daily_utilization(
        read_table(spark, data_dir, "system_summary")
    )


def system_last_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Report recent CPU, memory and disk samples, formatted for display."""
    return load.get_recent_samples(
        read_table(spark, data_dir, "system_summary"), as_of, lookback
    )


def node_metrics_last_day(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Report hourly request rate, latency and CPU load per node."""
    tables = ("radius_authentications", "radius_accounting", "system_summary")
    recent_dfs = [
        filter_by_lookback(read_table(spark, data_dir, name), lookback, as_of)
        for name in tables
    ]
    return load.aggregate_hourly_metrics(*recent_dfs).orderBy(
        "logged_time", "node_name"
    )
