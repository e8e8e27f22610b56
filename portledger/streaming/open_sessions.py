"""Running totals for open sessions, held in keyed state that is evicted by event-time timeouts.

Each task pre-aggregates its messages, so a flapping session shuffles a few rows instead of millions. The state key is
a hash bucket of sessions that are updated together, because a Python call costs far more than one session's update.

Timeouts require a watermark, and Spark drops rows that fall behind it. The watermark is therefore advanced by heartbeat
rows (`tick`) that carry only the latest timestamp, while the partial totals have no event time and are never late.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    pmod,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from portledger.functions.times import epoch_micros, from_epoch_micros
from portledger.plans.accounting.codes import (
    EXPIRE_AFTER,
    INTERIM,
    START,
    STOP,
    filter_session_messages,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A session's progress is the highest index in this tuple among its message codes.
PROGRESS_CODES = (START, INTERIM, STOP)
PROGRESS_NAMES = ("started", "interim", "stopped")
STOPPED = PROGRESS_CODES.index(STOP)

_TOTALS_SCHEMA = "first_seen bigint, last_seen bigint, events bigint, progress bigint"
# Aggregations that merge a session's rows. The row from state comes first, so its episode id is preserved.
_AGGREGATIONS = {
    "episode": "first",
    "first_seen": "min",
    "last_seen": "max",
    "events": "sum",
    "progress": "max",
}
_EPISODES_SCHEMA = pa.schema(
    {"acct_session_id": pa.string(), **dict.fromkeys(_AGGREGATIONS, pa.int64())}
)


def compute_running_totals(accounting_df: DataFrame, num_buckets: int) -> DataFrame:
    """Emit `first_seen`, `last_seen`, `events` and `progress` for the current `episode` of each session in a batch.

    A session is evicted from state when it stops or expires. Any message that arrives afterwards, however late, starts
    a new episode, so the totals of a session's episodes add up to the totals of all its messages.

    The state has one row per bucket that contains an open session. `num_buckets` must not change when a stream resumes.
    """
    progress = array_position(lit(list(PROGRESS_CODES)), col("syslog_message_code")) - 1
    messages_df = filter_session_messages(accounting_df).select(
        "acct_session_id",
        epoch_micros("timestamp").alias("time"),
        progress.alias("progress"),
    )
    heartbeat_time = when(
        col("acct_session_id").isNull(), timestamp_micros("last_seen")
    )
    output_schema = StructType.fromDDL(
        f"acct_session_id string, episode bigint, {_TOTALS_SCHEMA}"
    )
    state_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in output_schema]
    )
    return (
        messages_df.mapInArrow(
            _compute_partial_totals, f"acct_session_id string, {_TOTALS_SCHEMA}"
        )
        .withColumn("tick", heartbeat_time)
        .withWatermark("tick", "0 seconds")
        .where(col("tick").isNull())
        .withColumn("bucket", pmod(xxhash64("acct_session_id"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumns(
            {name: from_epoch_micros(name) for name in ("first_seen", "last_seen")}
        )
    )


def _compute_partial_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-session totals for each Arrow batch, followed by a heartbeat row with a null session id."""
    aggregations = {
        "first_seen": ("time", "min"),
        "last_seen": ("time", "max"),
        "events": ("time", "count"),
        "progress": ("progress", "max"),
    }
    for batch in filter(len, batches):
        aggregated = (
            pa.table(batch)
            .group_by("acct_session_id", use_threads=False)
            .aggregate(list(aggregations.values()))
        )
        columns = {
            name: aggregated["_".join(aggregation)]
            for name, aggregation in aggregations.items()
        }
        totals = pa.table({"acct_session_id": aggregated["acct_session_id"], **columns})
        yield from totals.to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"last_seen": pc.max(batch["time"]).as_py()}], totals.schema
        )


def _update_bucket_state(
    bucket: tuple[int], partials: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a bucket's updated sessions, and keep its open sessions in state with a timeout at the earliest expiry."""
    totals = (
        pa.table(list(state.get), schema=_EPISODES_SCHEMA)
        if state.exists
        else _EPISODES_SCHEMA.empty_table()
    )
    # The batch's processing time is the episode id. It is checkpointed, so a replayed batch produces the same id.
    partial_tables = [
        _to_episode_table(pdf, state.getCurrentProcessingTimeMs())
        for pdf in partials
        if len(pdf)
    ]
    if partial_tables:
        updates = pa.concat_tables(partial_tables)
        totals = _aggregate_by_session(pa.concat_tables([totals, updates]))
        yield totals.filter(
            pc.is_in(totals["acct_session_id"], updates["acct_session_id"])
        ).to_pandas(use_threads=False)

    expiry_ms = totals["last_seen"].to_numpy() // 1000 + EXPIRE_AFTER // timedelta(
        milliseconds=1
    )
    is_open = (totals["progress"].to_numpy() != STOPPED) & (
        expiry_ms > state.getCurrentWatermarkMs()
    )
    if is_open.any():
        state.update(tuple(totals.filter(is_open).to_pydict().values()))
        state.setTimeoutTimestamp(int(expiry_ms[is_open].min()))
    else:
        state.remove()


def _to_episode_table(partials: pd.DataFrame, episode_id: int) -> pa.Table:
    columns = {
        name: partials[name].to_numpy()
        for name in _EPISODES_SCHEMA.names
        if name != "episode"
    }
    return pa.table(
        {**columns, "episode": pa.repeat(episode_id, len(partials))},
        schema=_EPISODES_SCHEMA,
    )


def _aggregate_by_session(episodes: pa.Table) -> pa.Table:
    aggregated = episodes.group_by("acct_session_id", use_threads=False).aggregate(
        list(_AGGREGATIONS.items())
    )
    return aggregated.select(
        ["acct_session_id", *map("_".join, _AGGREGATIONS.items())]
    ).rename_columns(_EPISODES_SCHEMA.names)
