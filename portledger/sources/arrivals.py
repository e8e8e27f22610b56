"""Incremental log ingestion, with checkpoints so that each file is processed only once."""

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from portledger.sources.parquet_files import DataFile, list_data_files, read_files
from portledger.sources.retained_log import RetainedLog
from portledger.sources.schemas import SCHEMAS, conform_to_schema
from portledger.sources.stored_table import METADATA_COLUMNS
from portledger.sources.tables import (
    get_table_filter,
    split_id_ranges,
    apply_table_filter,
    table_path,
)
from portledger.workspace import (
    create_marker,
    list_folder,
    publish_folder,
    read_text,
    write_text,
)


class Extract(NamedTuple):
    """The `rows` in one ID range of an `arrival` (a batch of new files). `label` is stable across restarts."""

    arrival: int
    label: str
    rows: DataFrame


def iter_new_extracts(
    spark: SparkSession, data_dir: str, name: str, checkpoint_dir: str, count: int
) -> Iterator[Extract]:
    """Yield the rows of the log's new or replaced files, split into up to `count` consecutive `id` ranges.

    The declared schema's columns come first, followed by any extra columns in the files. For a retained log, both
    tiers are read. Rewriting one of its daily partitions redelivers that day's records, so deduplicate on `id`.

    `checkpoint_dir` stores the files and ID ranges of each arrival. An arrival is marked done once the caller iterates
    past its last extract. An interrupted arrival is replayed first, with the same files and ranges.
    """
    checkpoint_files = list_folder(spark, checkpoint_dir)
    arrivals = [
        json.loads(read_text(spark, f"{checkpoint_dir}/{file}"))
        for file in checkpoint_files
        if file.endswith(".json")
    ]
    # Track the filter with each file: a file processed under one filter may have more rows that match another.
    table_filter = get_table_filter(data_dir, name)
    current_files = {
        file.path: (*file, table_filter)
        for file in _list_current_files(spark, table_path(data_dir, name))
    }

    def read_rows(files: list) -> DataFrame:
        paths = [path for path, *_ in files if path in current_files]
        df = (
            read_files(spark, paths).drop(*METADATA_COLUMNS)
            if paths
            else spark.createDataFrame([], SCHEMAS[name])
        )
        return apply_table_filter(conform_to_schema(df, SCHEMAS[name]), data_dir, name)

    def iter_pending_extracts(arrival_id: int, arrival: dict) -> Iterator[Extract]:
        if f"{arrival_id:08d}.done" not in checkpoint_files:
            df = read_rows(arrival["files"])
            for range_index, id_range in enumerate(arrival["ranges"]):
                yield Extract(
                    arrival_id,
                    f"{arrival_id}-{range_index}",
                    df.where(col("id").between(*id_range)),
                )
            create_marker(spark, f"{checkpoint_dir}/{arrival_id:08d}.done")

    if arrivals:
        yield from iter_pending_extracts(len(arrivals) - 1, arrivals[-1])
    new_files = sorted(
        set(current_files.values())
        - {tuple(file) for arrival in arrivals for file in arrival["files"]}
    )
    if new_files:
        arrival = {
            "files": new_files,
            "ranges": split_id_ranges(read_rows(new_files), count),
        }
        staging_path = f"{checkpoint_dir}/{uuid.uuid4().hex}.draft"
        write_text(spark, staging_path, json.dumps(arrival))
        publish_folder(
            spark, staging_path, f"{checkpoint_dir}/{len(arrivals):08d}.json"
        )
        yield from iter_pending_extracts(len(arrivals), arrival)


def _list_current_files(spark: SparkSession, path: str) -> list[DataFile]:
    tiers = RetainedLog(spark, path).tiers().values()
    folders = (
        [folder for tier in tiers for folder in tier.current_folders()]
        if tiers
        else [path]
    )
    return list_data_files(spark, *folders) if folders else []
