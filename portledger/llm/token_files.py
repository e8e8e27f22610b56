"""Store a corpus as flat files of token IDs that a trainer can memory-map.

A folder contains parts, each covering a range of `doc_id` and stored as headerless little-endian arrays:

- `part-N.tokens`: the concatenated token IDs of its documents, as uint16, or uint32 if needed;
- `part-N.offsets`: the start offset of each document and the end offset of the last one, as uint64;
- `part-N.ids`: each `doc_id` as int64, with the minimum int64 value as the null sentinel.

The Parquet table `manifest` is written last. It lists each `part` with its `name`, `dtype`, `documents`, `tokens`
and `base`, the total number of tokens in all preceding parts.
"""

import math
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from portledger.llm.encoding import Encoder
from portledger.llm.sequences import RaggedArray, slice_by_bytes
from portledger.operators.ordered import build_ordered_groups
from portledger.workspace import list_folder, materialize, staging_scope, qualify_path

_NULL_ID = np.iinfo(np.int64).min
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 32
_PART_SCHEMA = "part bigint, name string, dtype string, documents bigint, tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    part_bytes: int = 64 * 2**20,
) -> None:
    """Tokenize `docs` into a new `folder` in ascending `doc_id` order, appending `end_id` to each document.

    Each part covers about `part_bytes` of text. Null text is treated as empty, null IDs sort first, and rows that
    share a `doc_id` are all written, ordered by text hash. Long texts are not truncated, other columns are ignored,
    and empty input yields a folder with no documents. The tokenizer file is read on the driver; `folder` must be
    accessible to all executors and on a filesystem that PyArrow supports.
    """
    spark = docs.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must fit an unsigned 32-bit integer.")
    folder_uri = qualify_path(spark, folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    dtype = (
        "<u2"
        if max(end_id, Encoder(tokenizer_json.value).greatest_id) < 2**16
        else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            [_write_part(batches, folder_uri, tokenizer_json.value, end_id, dtype)]
        )

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)).first()[0]
        or 0
    )
    num_partitions = max(
        math.ceil(total_bytes / part_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", xxhash64("text")]
    with staging_scope(spark):
        parts = materialize(
            texts.repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _PART_SCHEMA)
        )
        running_totals = (
            build_ordered_groups(parts, [], ["part"])
            .running_sum("end", col("tokens"))
            .result()
        )
        running_totals.withColumn("base", col("end") - col("tokens")).drop(
            "end"
        ).write.parquet(f"{folder}/manifest")


def describe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files and return each document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids_crc32`.

    The checksum is computed over the token IDs as little-endian uint32, so it is independent of the storage dtype.
    """
    folder_uri = qualify_path(spark, folder)

    def describe_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            doc_ids, tokens = open_part(folder_uri, part["name"], part["dtype"])
            checksums = (
                zlib.crc32(tokens[i].astype("<u4")) for i in range(len(doc_ids))
            )
            columns = {
                "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID),
                "start": part["base"] + tokens.bounds[:-1],
                "n_tokens": tokens.lengths,
                "ids_crc32": np.fromiter(checksums, np.int64, len(doc_ids)),
            }
            yield pa.record_batch(columns)

    parts = (
        spark.read.schema(f"{_PART_SCHEMA}, base bigint")
        .parquet(f"{folder}/manifest")
        .where(col("documents") > 0)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return parts.repartition(spark.sparkContext.defaultParallelism, "part").mapInArrow(
        describe_parts, schema
    )


def open_part(folder: str, name: str, dtype: str) -> tuple[np.ndarray, RaggedArray]:
    """Return a part's document IDs and tokens. Local files are memory-mapped; remote files are read into memory."""
    filesystem, root = FileSystem.from_uri(folder)

    def read_array(suffix: str, array_dtype: str) -> np.ndarray:
        path = f"{root}/{name}.{suffix}"
        with (
            pa.memory_map(path)
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            return np.frombuffer(file.read_buffer(), array_dtype)

    return read_array("ids", "<i8"), RaggedArray(
        read_array("tokens", dtype), read_array("offsets", "<u8").astype(np.int64)
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer_json: str,
    end_id: int,
    dtype: str,
) -> dict:
    partition_id = TaskContext.get().partitionId()
    encoder = Encoder(tokenizer_json)
    part = {
        "part": partition_id,
        "name": f"part-{partition_id:07d}",
        "dtype": dtype,
        "documents": 0,
        "tokens": 0,
    }
    with (
        _atomic_write(folder, f"{part['name']}.tokens") as token_file,
        _atomic_write(folder, f"{part['name']}.offsets") as offset_file,
        _atomic_write(folder, f"{part['name']}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES)
        ):
            encoded = encoder.encode(docs["text"])
            tokens = np.insert(encoded.values.astype(dtype), encoded.bounds[1:], end_id)
            token_file.write(tokens)
            offset_file.write(
                (part["tokens"] + np.cumsum(encoded.lengths + 1)).astype("<u8")
            )
            id_file.write(docs["doc_id"].fill_null(_NULL_ID).to_numpy().astype("<i8"))
            part["documents"] += len(docs)
            part["tokens"] += len(tokens)
    return part


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Task retries are safe because they write identical bytes."""
    filesystem, root = FileSystem.from_uri(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, f"{root}/{name}")
