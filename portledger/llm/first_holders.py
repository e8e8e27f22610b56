"""Join each text segment to the first occurrences of its signatures, without exploding to one row per signature.

As in `frequencies`, segments are grouped into chunks, which send their packed signatures to hash-partitioned buckets.
Each signature is sent with its first occurrence within the chunk, so a bucket receives it only once per chunk,
however many segments contain it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, size, xxhash64

from portledger.llm.frequencies import route_to_buckets, estimate_chunk_count
from portledger.llm.sequences import RaggedArray, unique_with_inverse
from portledger.session import get_parallelism

LOCATION_SCHEMA = "struct<doc_id: bigint, start: bigint>"
_LOCATION_FIELDS = ["doc_id", "start"]
_SIGNATURE_BYTES = 8


def join_first_occurrences(segments: DataFrame) -> DataFrame:
    """Pair each segment (`piece`) with each `source` in an earlier document where any of its `signatures` first occur."""
    parallelism = get_parallelism(segments.sparkSession)
    chunk_count = estimate_chunk_count(segments, size("signatures") * _SIGNATURE_BYTES)
    chunks = (
        segments.select(
            "piece.*",
            "signatures",
            pmod(xxhash64("piece"), lit(chunk_count)).cast("int").alias("chunk"),
        )
        .repartitionById(parallelism, "chunk")
        .groupBy("chunk")
    )
    message_schema = "asker int, bucket int, doc_ids binary, starts binary"
    requests = chunks.applyInArrow(
        lambda chunk: _build_requests(chunk, chunk_count),
        f"{message_schema}, hashes binary",
    )
    responses = (
        requests.repartitionById(parallelism, "bucket")
        .groupBy("bucket")
        .applyInArrow(_build_responses, message_schema)
    )
    cogrouped = chunks.cogroup(
        responses.repartitionById(parallelism, "asker").groupBy("asker")
    )
    return cogrouped.applyInArrow(
        _build_candidate_pairs,
        f"piece {LOCATION_SCHEMA}, source {LOCATION_SCHEMA}, signatures array<bigint>",
    )


def _build_requests(chunk: pa.Table, bucket_count: int) -> pa.Table:
    signatures, *locations = _flatten_signatures(chunk)
    unique_signatures, inverse = unique_with_inverse(signatures)
    doc_ids, starts = _earliest_locations(inverse, *locations)
    return route_to_buckets(
        chunk["chunk"][0],
        unique_signatures,
        bucket_count,
        doc_ids=doc_ids,
        starts=starts,
        hashes=unique_signatures,
    )


def _build_responses(questions: pa.Table) -> pa.Table:
    hashes = RaggedArray.unpack(questions["hashes"], np.uint64)
    _, inverse = unique_with_inverse(hashes.values)
    first_locations = [
        RaggedArray(values[inverse], hashes.bounds).pack()
        for values in _earliest_locations(inverse, *_unpack_locations(questions))
    ]
    return pa.table(
        [questions["asker"], questions["bucket"], *first_locations],
        ["asker", "bucket", "doc_ids", "starts"],
    )


def _build_candidate_pairs(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    signatures, doc_ids, starts = _flatten_signatures(chunk)
    _, inverse = unique_with_inverse(signatures)
    source_ids, source_starts = (
        values[inverse] for values in _unpack_locations(answers.sort_by("bucket"))
    )
    has_earlier_source = source_ids < doc_ids
    pairs = np.stack([doc_ids, starts, source_ids, source_starts]).compress(
        has_earlier_source, axis=1
    )
    order = np.lexsort(pairs[::-1])
    # Start offsets are never negative, so the first pair always differs from the prepended -1 sentinel.
    group_starts = np.flatnonzero(
        np.diff(pairs.take(order, axis=1), prepend=-1).any(axis=0)
    )
    sides = np.split(pairs.take(order[group_starts], axis=1), 2)
    segment, source = (
        pa.StructArray.from_arrays(list(side), _LOCATION_FIELDS) for side in sides
    )
    shared_signatures = RaggedArray(
        signatures[has_earlier_source][order], np.append(group_starts, len(order))
    )
    return pa.table(
        {
            "piece": segment,
            "source": source,
            "signatures": shared_signatures.as_lists(np.int64),
        }
    )


def _flatten_signatures(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every signature in a chunk, with the document id and start offset of its segment."""
    signature_lists = chunk["signatures"].combine_chunks()
    parent_indices = pc.list_parent_indices(signature_lists).to_numpy()
    return signature_lists.flatten().to_numpy().view(np.uint64), *(
        chunk[name].to_numpy()[parent_indices] for name in _LOCATION_FIELDS
    )


def _unpack_locations(messages: pa.Table) -> list[np.ndarray]:
    return [
        RaggedArray.unpack(messages[name], np.int64).values
        for name in ("doc_ids", "starts")
    ]


def _earliest_locations(
    group_ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's minimum document id and its minimum start offset within that document."""
    first_ids, first_starts = np.full(
        (2, group_ids.max(initial=-1) + 1), np.iinfo(np.int64).max
    )
    np.minimum.at(first_ids, group_ids, doc_ids)
    in_first_doc = doc_ids == first_ids[group_ids]
    np.minimum.at(first_starts, group_ids[in_first_doc], starts[in_first_doc])
    return first_ids, first_starts
