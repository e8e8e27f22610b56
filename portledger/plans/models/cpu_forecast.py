"""Hourly CPU forecasts based on daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    hour,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from portledger.functions.times import timestamp_literal, truncate

# Standard deviation, in hours, of the Gaussian kernel used to smooth across neighbouring hours.
SMOOTHING_HOURS = 1.0
# Sample count at which a node's own readings in an hour slot have the same weight as the shared seasonal estimate.
PRIOR_SAMPLES = 20
_SATURDAY = 5


def forecast_hourly_cpu(samples: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the `actual` mean, node `baseline` and `predicted` CPU use per node and sampled hour from `cutoff` on.

    The forecast is the node's mean before the cutoff, multiplied by a seasonal factor shared by all nodes for that
    weekday or weekend hour. It is blended with the node's own readings for that hour, weighted by sample count.
    """
    readings = samples.where(col("cpu_utilization").isNotNull())
    is_training = col("timestamp") < timestamp_literal(cutoff)
    node_window = Window.partitionBy("node_name")
    # At most 48 rows per node.
    slot_stats = (
        readings.where(is_training)
        .groupBy("node_name", _hour_slot("timestamp").alias("slot"))
        .agg(F.sum("cpu_utilization").alias("load"), count("*").alias("samples"))
        .withColumn(
            "baseline",
            F.sum("load").over(node_window).cast("double")
            / F.sum("samples").over(node_window),
        )
    )
    node_stats = slot_stats.groupBy("node_name", "baseline").agg(
        map_from_entries(collect_list(struct("slot", struct("load", "samples")))).alias(
            "own"
        )
    )
    hourly_actuals = (
        readings.where(~is_training)
        .groupBy("node_name", truncate("timestamp", "hour").alias("hour"))
        .agg((F.sum("cpu_utilization").cast("double") / count("*")).alias("actual"))
    )

    prior = col("baseline") * coalesce(
        try_element_at(_seasonal_factors(slot_stats), _hour_slot("hour")), lit(1.0)
    )
    observed = try_element_at("own", _hour_slot("hour"))
    blended = coalesce(
        (observed["load"] + PRIOR_SAMPLES * prior)
        / (observed["samples"] + PRIOR_SAMPLES),
        prior,
    )
    predicted = F.round(least(greatest(blended, lit(0.0)), lit(100.0)), 6)
    return hourly_actuals.join(node_stats, "node_name").select(
        "node_name", "hour", "actual", "baseline", predicted.alias("predicted")
    )


def _hour_slot(timestamp_col: str) -> Column:
    """Return the hour slot: 0 to 23 on weekdays, 24 to 47 at weekends."""
    return hour(timestamp_col) + when(
        weekday(col(timestamp_col).cast("date")) >= _SATURDAY, 24
    ).otherwise(0)


def _seasonal_factors(slot_stats: DataFrame) -> Column:
    """Return a scalar subquery that maps each slot to its smoothed ratio of load to baseline load."""
    slot_totals = slot_stats.groupBy("slot").agg(
        F.sum("load").cast("double").alias("load"),
        F.sum(col("baseline") * col("samples")).alias("usual"),
    )
    weight = exp(-((col("shift") / SMOOTHING_HOURS) ** 2) / 2)
    neighbour_slot = (
        col("slot") - col("slot") % 24 + pmod(col("slot") + col("shift"), lit(24))
    )
    return (
        slot_totals.withColumn("shift", explode(sequence(lit(-2), lit(2))))
        .groupBy(neighbour_slot.alias("slot"))
        .agg(
            try_divide(F.sum(weight * col("load")), F.sum(weight * col("usual"))).alias(
                "factor"
            )
        )
        .agg(map_from_entries(collect_list(struct("slot", "factor"))))
        .scalar()
    )
