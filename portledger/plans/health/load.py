"""CPU, memory, disk and request load per node. Samples are weighted equally and are not deduplicated."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from portledger.functions.numbers import format_decimal
from portledger.functions.times import GRAIN_SECONDS, format_time, truncate
from portledger.operators.shaping import union_by_name
from portledger.operators.time_ranges import filter_by_lookback

_DISK_COLUMNS = {
    "root_disk": "diskspace_root",
    "boot_disk": "diskspace_boot",
    "opt_disk": "diskspace_opt",
    "config_disk": "diskspace_storedconfig",
    "tmp_disk": "diskspace_tmp",
}


def compute_exact_mean(column: str) -> Column:
    """Compute the mean of a decimal column from its exact sum, since `avg` would round it to six decimal places."""
    return try_divide(F.sum(column).cast("double"), count(column))


def aggregate_daily_utilization(samples: DataFrame) -> DataFrame:
    """Compute mean and peak CPU and memory utilization per day and node, oldest first."""
    return (
        samples.groupBy(
            truncate("timestamp", "day").alias("datetime"),
            col("node_name").alias("node"),
        )
        .agg(
            compute_exact_mean("cpu_utilization").alias("cpu_avg"),
            F.max("cpu_utilization").cast("double").alias("cpu_max"),
            F.max("cpu_count").alias("cpus"),
            compute_exact_mean("memory_utilization").alias("mem_avg"),
            F.max("memory_utilization").cast("double").alias("mem_max"),
        )
        .orderBy("datetime", "node")
    )


def get_recent_samples(
    samples: DataFrame, as_of: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return samples in the lookback window as formatted percentages, oldest first. `memory_disk` is memory usage."""
    return (
        filter_by_lookback(samples, lookback, as_of)
        .orderBy("timestamp", "node_name")
        .select(
            format_time("timestamp").alias("timestamp"),
            "node_name",
            col("cpu_count").alias("cpus"),
            format_decimal("cpu_utilization", "%", places=2).alias("cpu_util"),
            format_decimal("memory_utilization", "%", places=2, width=7).alias(
                "memory_disk"
            ),
            *[
                format_decimal(column, "%").alias(alias)
                for alias, column in _DISK_COLUMNS.items()
            ],
        )
    )


def aggregate_hourly_metrics(
    authentications: DataFrame, accounting: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute requests, latency and CPU load per node and hour, in one aggregation over the union of the tables."""
    request_dfs = [
        log_df.select(
            "node_name", "timestamp", "response_time", lit(1).alias("request")
        )
        for log_df in (authentications, accounting)
    ]
    return (
        union_by_name(
            [*request_dfs, samples.select("node_name", "timestamp", "cpu_utilization")]
        )
        .where(col("node_name").isNotNull())
        .groupBy("node_name", truncate("timestamp", "hour").alias("logged_time"))
        .agg(
            count("request").alias("radius_requests_hr"),
            (count("request") / GRAIN_SECONDS["hour"]).alias("avg_tps"),
            avg("response_time").alias("avg_latency_per_req"),
            compute_exact_mean("cpu_utilization").alias("avg_load"),
            F.max("cpu_utilization").cast("double").alias("max_load"),
        )
    )
