"""Helpers for reading a table as a stream and running streaming queries that resume from a checkpoint."""

import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from portledger.session import override_sql_conf, get_parallelism
from portledger.sources.arrivals import iter_new_extracts
from portledger.sources.stored_table import StoredTable
from portledger.sources.tables import apply_table_filter, plain_table_path, read_table
from portledger.streaming.progress import run_recorded
from portledger.workspace import (
    get_file_version,
    find_paths,
    is_file,
    list_folder,
    staging_scope,
    publish_folder,
)

MIN_PERIOD = timedelta(seconds=5)
# Caps the batch size under a large backlog, which limits the work lost if the query is interrupted.
MAX_FILES_PER_TASK = 8

# RocksDB keeps state on local disk and checkpoints a changelog, so neither heap nor checkpoint time limits state size.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark ignores files over a week older than the newest one, which is common for copied or restored files.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class TriggerConfig:
    """Process the available data in about `batches` micro-batches and stop, or, with `follow`, poll every `period`."""

    follow: bool = False
    period: timedelta = timedelta(seconds=60)
    batches: int = 3

    def __post_init__(self):
        if self.period < MIN_PERIOD:
            raise ValueError(
                f"The period must be at least {MIN_PERIOD.seconds} seconds."
            )
        if self.batches < 1:
            raise ValueError("At least one batch is needed.")


class StreamProcessor(Protocol):
    """Incrementally updates the tables under `folder` from a stream."""

    folder: str

    def start(
        self, stream_df: DataFrame, trigger_config: TriggerConfig, /
    ) -> StreamingQuery: ...


def run(
    processor: StreamProcessor, stream_df: DataFrame, trigger_config: TriggerConfig
) -> None:
    """Run `processor` on a stream until the query terminates, recording the progress of each batch."""
    run_recorded(
        stream_df.sparkSession,
        processor.folder,
        lambda: processor.start(stream_df, trigger_config),
    )


def run_in_id_order(
    spark: SparkSession,
    processor: StreamProcessor,
    data_dir: str,
    name: str,
    trigger_config: TriggerConfig,
    columns: Sequence[str] = ("*",),
) -> None:
    """Stream a log table to `processor` so that each batch has higher ids than the previous one.

    Spark orders a file stream by modification time, which is a poor proxy for id order. New data is therefore split
    into id ranges, and each range is published to the stream only after the previous one has been processed.
    """
    deliveries_dir = f"{processor.folder}/input/deliveries"
    is_single_file = is_file(spark, plain_table_path(spark, data_dir, name))
    while True:
        for extract in iter_new_extracts(
            spark,
            data_dir,
            name,
            f"{processor.folder}/input/arrivals",
            trigger_config.batches,
        ):
            df = extract.rows.select(*columns)
            if extract.label not in list_folder(spark, deliveries_dir):
                if is_single_file and extract.arrival:
                    df = df.exceptAll(
                        spark.read.schema(df.schema).parquet(
                            *find_paths(spark, f"{deliveries_dir}/*")
                        )
                    )
                temp_dir = f"{processor.folder}/input/drafts/{uuid.uuid4().hex}"
                df.write.parquet(temp_dir)
                publish_folder(spark, temp_dir, f"{deliveries_dir}/{extract.label}")
            reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE).schema(
                df.schema
            )
            run(
                processor,
                reader.parquet(f"{deliveries_dir}/*"),
                replace(trigger_config, follow=False),
            )
        if not trigger_config.follow:
            return
        time.sleep(trigger_config.period.total_seconds())


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    trigger_config: TriggerConfig,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read `columns` of a table as a file stream in modification-time order, with no limit on file age.

    A directory is read in place, and files added later are picked up. A single-file table is split into smaller
    files under `folder`. When a run finds that the file was replaced, it appends only the new rows, so `columns`
    must uniquely identify a record.
    """
    table_df = read_table(spark, data_dir, name)
    path = plain_table_path(spark, data_dir, name)
    if not is_file(spark, path):
        return apply_table_filter(
            _read_file_stream(table_df, path, trigger_config), data_dir, name
        ).select(*columns)
    if trigger_config.follow:
        raise ValueError(
            f"{path} is a single file and cannot be followed. Run the job whenever it is replaced."
        )
    selected_df = table_df.select(*columns)
    return _read_file_stream(
        selected_df,
        _split_into_files(
            selected_df,
            get_file_version(spark, path),
            f"{folder}/input",
            trigger_config.batches,
        ),
        trigger_config,
    )


def _read_file_stream(
    table_df: DataFrame, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    spark = table_df.sparkSession
    files_per_trigger = MAX_FILES_PER_TASK * get_parallelism(spark)
    if not trigger_config.follow:
        file_count = len(spark.read.schema(table_df.schema).parquet(path).inputFiles())
        files_per_trigger = min(
            files_per_trigger, max(1, math.ceil(file_count / trigger_config.batches))
        )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(table_df.schema).parquet(path)


def _split_into_files(
    table_df: DataFrame, version: str, folder: str, num_files: int
) -> str:
    spark = table_df.sparkSession
    versions_glob = f"{folder}/versions/*"
    seen_versions = list_folder(spark, f"{folder}/versions")
    if version not in seen_versions:
        new_df = (
            table_df.exceptAll(
                spark.read.schema(table_df.schema).parquet(versions_glob)
            )
            if seen_versions
            else table_df
        )
        temp_dir = f"{folder}/drafts/{uuid.uuid4().hex}"
        new_df.write.option(
            "maxRecordsPerFile", math.ceil(table_df.count() / num_files)
        ).parquet(temp_dir)
        publish_folder(spark, temp_dir, f"{folder}/versions/{version}")
    return versions_glob


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query named after `folder` and checkpointed there. Session settings override the state store defaults."""
    trigger_options = (
        {"processingTime": f"{trigger_config.period.total_seconds()} seconds"}
        if trigger_config.follow
        else {"availableNow": True}
    )
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    with override_sql_conf(
        spark, {name: spark.conf.get(name, value) for name, value in defaults.items()}
    ):
        return (
            writer.queryName(folder)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[str, DataFrame], None],
    folder: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call `process_batch(label, batch_df)` with each micro-batch's updated rows. Labels are stable across replays."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(batch_df.sparkSession):
            process_batch(str(batch_id), batch_df)

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(on_batch),
        folder,
        trigger_config,
    )


def skip_if_stored(table: StoredTable, label: str, batch_df: DataFrame) -> bool:
    """Return whether this batch is already committed to `table`, as can happen after a restart.

    If so, the batch is still written to a no-op sink, because stateful operators commit state only once fully consumed.
    """
    if label not in table.labels():
        return False
    batch_df.write.format("noop").mode("append").save()
    return True


def commit_once(table: StoredTable, label: str, batch_df: DataFrame) -> None:
    """Commit a micro-batch to `table` unless it is already committed."""
    if not skip_if_stored(table, label, batch_df):
        table.commit(label, batch_df)


def get_previous_clock(table: StoredTable, label: str) -> datetime | None:
    """Return the `clock` value stored with the previous batch, or `None` if there is no previous batch."""
    previous_labels = [
        stored_label for stored_label in table.labels() if stored_label != label
    ]
    return (
        table.read_batch(previous_labels[-1]).select("clock").first()[0]
        if previous_labels
        else None
    )
