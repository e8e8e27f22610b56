"""Look up the corpus-wide document frequency of each document's hashes, without exploding to one row per hash.

Documents are hash-partitioned into chunks by id. Each chunk counts its hashes locally and sends them, packed, to the
buckets that own them. Each bucket sums the counts and responds to every chunk, preserving the order of the hashes
in the request. A bucket receives each hash only once per chunk, however many documents contain it.

Each hash costs about five bytes, provided that a chunk has many more hashes than there are chunks. For corpora over a
terabyte, increase the session's `spark.portledger.chunkBytes`; a Python worker needs about 25 times that much memory.
"""

import math
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from portledger.llm.sequences import RaggedArray, unique_with_inverse
from portledger.session import get_parallelism

Details = TypeVar("Details")

DEFAULT_CHUNK_BYTES = 8 * 2**20
STEPS_PER_DOUBLING = 4
_ROW_BYTES = 128
_HALF_BITS = np.uint64(32)


def map_with_frequencies(
    docs: DataFrame,
    extract_hashes: Callable[[pa.Array], tuple[RaggedArray, Details]],
    build_output: Callable[[np.ndarray, Details, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `build_output(ids, details, log_frequencies)` on each chunk of documents.

    `extract_hashes` converts a chunk's texts into hashes and details. `log_frequencies` has one entry per hash: 0 if
    no other document contains it, increasing by `STEPS_PER_DOUBLING` each time the document frequency doubles. A given
    hash has the same value in every document. Buckets compare only 32 bits, so collisions overestimate the frequency
    of a few hashes in ten thousand; frequencies are never underestimated.

    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the lexicographically
    greatest text.
    """
    valid_docs = docs.select(col("doc_id").cast("bigint"), "text").where(
        col("doc_id").isNotNull()
    )
    parallelism = get_parallelism(docs.sparkSession)
    chunk_count = estimate_chunk_count(
        valid_docs, coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    )
    chunks = (
        valid_docs.withColumn(
            "chunk", pmod(xxhash64("doc_id"), lit(chunk_count)).cast("int")
        )
        .repartitionById(parallelism, "chunk")
        .groupBy("chunk", "doc_id")
        .agg(F.max("text").alias("text"))
        .groupBy("chunk")
    )

    def request_frequencies(chunk: pa.Table) -> pa.Table:
        hashes, _ = extract_hashes(chunk["text"].combine_chunks())
        return _build_requests(chunk["chunk"][0], hashes, chunk_count)

    def apply_frequencies(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, details = extract_hashes(chunk["text"].combine_chunks())
        log_frequencies = RaggedArray.unpack(
            responses.sort_by("bucket")["commonness"], np.uint8
        ).values
        _, inverse = unique_with_inverse(hashes.values)
        return build_output(
            chunk["doc_id"].to_numpy(), details, log_frequencies[inverse]
        )

    requests = chunks.applyInArrow(
        request_frequencies, "asker int, bucket int, hashes binary, counts binary"
    )
    buckets = requests.repartitionById(parallelism, "bucket").groupBy("bucket")
    responses = buckets.applyInArrow(
        _build_responses, "asker int, bucket int, commonness binary"
    )
    return chunks.cogroup(
        responses.repartitionById(parallelism, "asker").groupBy("asker")
    ).applyInArrow(apply_frequencies, schema)


def estimate_chunk_count(df: DataFrame, row_bytes: Column) -> int:
    """Return the number of chunks needed to stay within the target chunk size and divide evenly among tasks."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    chunk_bytes = int(
        df.sparkSession.conf.get(
            "spark.portledger.chunkBytes", str(DEFAULT_CHUNK_BYTES)
        )
    )
    parallelism = get_parallelism(df.sparkSession)
    return parallelism * max(math.ceil(total_bytes / chunk_bytes / parallelism), 1)


def route_to_buckets(
    chunk_id: pa.Scalar,
    sorted_hashes: np.ndarray,
    bucket_count: int,
    **payloads: np.ndarray
) -> pa.Table:
    """Build one message per bucket that owns any of a chunk's `sorted_hashes`, with the matching `payloads` entries."""
    buckets, lengths = np.unique(
        (sorted_hashes >> _HALF_BITS) * np.uint64(bucket_count) >> _HALF_BITS,
        return_counts=True,
    )
    packed = {
        name: RaggedArray.of_lengths(values, lengths).pack()
        for name, values in payloads.items()
    }
    return pa.table(
        {
            "asker": pa.repeat(chunk_id, len(buckets)),
            "bucket": buckets.astype(np.int32),
            **packed,
        }
    )


def _build_requests(
    chunk_id: pa.Scalar, hashes: RaggedArray, bucket_count: int
) -> pa.Table:
    unique_hashes, counts = np.unique(hashes.distinct().values, return_counts=True)
    return route_to_buckets(
        chunk_id,
        unique_hashes,
        bucket_count,
        hashes=unique_hashes.astype(np.uint32),
        counts=counts.astype(np.uint32),
    )


def _build_responses(questions: pa.Table) -> pa.Table:
    hashes = RaggedArray.unpack(questions["hashes"], np.uint32)
    _, inverse = unique_with_inverse(hashes.values.astype(np.uint64) << _HALF_BITS)
    doc_frequencies = np.bincount(
        inverse, RaggedArray.unpack(questions["counts"], np.uint32).values
    )
    log_frequencies = np.ceil(STEPS_PER_DOUBLING * np.log2(doc_frequencies)).astype(
        np.uint8
    )
    packed = RaggedArray(log_frequencies[inverse], hashes.bounds).pack()
    return questions.select(["asker", "bucket"]).append_column("commonness", packed)
