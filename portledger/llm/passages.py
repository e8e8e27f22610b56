"""Find passages that are exact or near duplicates of text in an earlier document.

1. Count shingles across the corpus to find those shared between documents. Keep only the spans with enough shared
   shingles to reach the threshold, and split them into bounded segments (`pieces`, identified by the `piece` column).
   Deduplicate identical segments, keeping the earliest.
2. Compute the MinHash signatures of all their passages using compact windows. Pair each segment with the segments
   where enough of its signatures first occur, so a passage in a million documents produces only a million pairs.
3. Within each pair, run an interval join over all windows to find passages with enough matching hashes, then verify
   those candidates by exact similarity.
4. A first occurrence that contains only part of a passage can prevent two full copies from being paired. Passages
   that remain unmatched, although enough of their signatures occur in earlier documents, are therefore paired with
   the sources that contain their probe keys. The search starts with the earliest sources and widens until the
   passages match or the sources are exhausted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    lag,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from portledger.llm.compact_windows import (
    find_candidate_passages,
    build_compact_windows,
    find_equal_passages,
    jaccard_similarities,
)
from portledger.llm.first_holders import LOCATION_SCHEMA, join_first_occurrences
from portledger.llm.frequencies import map_with_frequencies
from portledger.llm.probes import REPETITIVE_KEY, EPSILON, Passages, bitmap_word_count
from portledger.llm.sequences import (
    RaggedArray,
    coverage_counts,
    slice_by_bytes,
    concat_ranges,
    shingle_hashes,
    word_hashes,
)
from portledger.llm.sieve import Sieve, prefilter_by_hash
from portledger.llm.spans import merged, split_keeping_whitespace, remove_spans
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import paginate
from portledger.session import get_parallelism
from portledger.workspace import materialize, with_staging

_PASSAGES_PER_SEGMENT = 1024
_BATCH_BYTES = 2**19
_COMPARE_BATCH_SIZE = 2048
_PROBE_BATCH_SIZE = 16384
_FIRST_REACH = 16
_SEARCH_GROWTH_FACTOR = 32
_MATCH_SCHEMA = (
    "doc_id bigint, source_doc_id bigint, start bigint, stop bigint, similarity double"
)
_CONTENT_COLUMNS = ("tokens", "upper_halves", "commonness")


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passages of `min_words` words match if the Jaccard similarity of their shingles is at least `threshold`.

    Two passages are compared if at least `min_agreeing` of their `hashes` MinHash values are equal. With the defaults,
    identical passages are always compared, and passages at the threshold are compared with 99% probability.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 8
    min_agreeing: int = 4

    def __post_init__(self):
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.min_agreeing <= self.hashes
        ):
            raise ValueError(
                "A passage must be longer than a shingle, and between one and all hashes must agree."
            )

    @property
    def width(self) -> int:
        """Number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


@with_staging
def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per span of a document that duplicates text in a document with a smaller id.

    Columns: `doc_id`, `source_doc_id`, the half-open word range from `start` to `stop`, and the minimum `similarity`
    of the span's passages. Overlapping matches with the same source are merged and their ends trimmed to shared
    words, so a span can be a few words shorter than the passage that matched. Spans nested in another span are
    dropped. Repeats within a single document are ignored.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Null and short texts have no passages, and long
    texts are searched in full. Rows with a null `doc_id` are dropped. If several rows share a `doc_id`, the
    lexicographically greatest text is used. Other columns are ignored, and empty input produces empty output.
    """
    segments = _deduplicate_segments(docs, search)
    exact_matches = segments.where(col("tokens").isNull()).select(
        "piece.*", "source_doc_id", "stop", lit(1.0).alias("similarity")
    )
    originals = segments.where(col("tokens").isNotNull())
    first_occurrences = materialize(join_first_occurrences(originals))
    candidates = first_occurrences.where(size("signatures") >= search.min_agreeing)
    matches = materialize(
        _merge_matches(
            exact_matches.unionByName(_verified(candidates, originals, search))
        )
    )

    earlier_signatures = first_occurrences.groupBy("piece").agg(
        flatten(collect_list("signatures")).alias("signatures")
    )
    return _drop_nested_matches(
        _add_missed_matches(matches, earlier_signatures, originals, search), "doc_id"
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in `passages`, and their trailing whitespace, from `text`. Everything else is preserved.

    If different texts share a `doc_id`, only the greatest is modified, since that is the one that was searched.
    """
    duplicate_ids = docs.groupBy("doc_id").count().where(col("count") > 1)
    duplicate_docs = lookup_join(
        docs.select("doc_id", "text"), materialize(duplicate_ids), "doc_id", "left_semi"
    )
    searched_versions = duplicate_docs.groupBy("doc_id").agg(
        xxhash64(F.max("text")).alias("version")
    )
    spans_to_remove = materialize(
        _spans_by_document(passages).join(searched_versions, "doc_id", "left")
    )

    joined = lookup_join(
        docs.select("doc_id", struct("*").alias("row")), spans_to_remove, "doc_id"
    )
    is_unchanged = col("spans").isNull() | (col("version") != xxhash64("row.text"))
    remaining_text = array_join(
        remove_spans(split_keeping_whitespace("row.text"), col("spans")), ""
    )
    text = when(is_unchanged, col("row.text")).otherwise(remaining_text)
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _spans_by_document(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        merged(collect_list(struct("start", "stop"))).alias("spans")
    )


@with_staging
def _deduplicate_segments(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Tag each segment with the earliest document that has an identical one. Content is null in later documents."""
    segments = materialize(_find_candidate_segments(docs, search))
    earliest = segments.groupBy("digest").agg(
        F.min("piece.doc_id").alias("source_doc_id")
    )
    is_original = col("piece.doc_id") == col("source_doc_id")
    content = [
        when(is_original, col(name)).alias(name)
        for name in (*_CONTENT_COLUMNS, "signatures", "repetitive")
    ]
    return lookup_join(segments, earliest, "digest", "inner").select(
        "piece", "stop", "source_doc_id", *content
    )


def _find_candidate_segments(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    def tokenize(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        tokens = shingle_hashes(
            word_hashes(pc.ascii_lower(texts)), search.shingle_words
        )
        return tokens, tokens

    def build_segments(
        doc_ids: np.ndarray, tokens: RaggedArray, frequencies: np.ndarray
    ) -> pa.Table:
        passages = Passages(
            tokens.viewed_as(np.int64), frequencies, search.width, search.threshold
        )
        starts, lengths = _split_into_segments(passages.suspects, search.width)
        positions = concat_ranges(starts, lengths)
        doc_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
        segments = RaggedArray.of_lengths(tokens.values[positions], lengths)
        offsets = starts - tokens.bounds[doc_indices]
        windows = build_compact_windows(segments, search.width, search.hashes)
        return pa.table(
            {
                "piece": pa.StructArray.from_arrays(
                    [doc_ids[doc_indices], offsets], ["doc_id", "start"]
                ),
                "stop": offsets + lengths + search.shingle_words - 1,
                "digest": pa.array(
                    [xxh3_128_digest(segments[i]) for i in range(len(segments))],
                    pa.binary(),
                ),
                # The lower 32 bits of each hash are enough to distinguish the tokens of two passages.
                "tokens": RaggedArray(
                    segments.values.astype(np.uint32), segments.bounds
                ).pack(),
                "upper_halves": RaggedArray(
                    (segments.values >> 32).astype(np.uint32), segments.bounds
                ).pack(),
                "commonness": RaggedArray(
                    frequencies[positions], segments.bounds
                ).pack(),
                "signatures": RaggedArray(windows.values["signature"], windows.bounds)
                .distinct()
                .as_lists(np.int64),
                "repetitive": segments.where(passages.in_repetitive()[positions])
                .distinct()
                .as_lists(np.int64),
            }
        )

    schema = f"""piece {LOCATION_SCHEMA}, stop bigint, digest binary,
        tokens binary, upper_halves binary, commonness binary, signatures array<bigint>, repetitive array<bigint>"""
    return map_with_frequencies(docs, tokenize, build_segments, schema)


def _find_runs(positions: np.ndarray, max_step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of positions that are at most `max_step` apart."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = np.diff(positions) > max_step
    return np.flatnonzero(is_boundary[:-1]), np.flatnonzero(is_boundary[1:])


def _split_into_segments(
    passage_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of token segments such that each passage is fully contained in one segment."""
    first, last = (
        passage_starts[indices]
        for indices in _find_runs(passage_starts, max_step=width - 1)
    )
    counts = (last - first) // _PASSAGES_PER_SEGMENT + 1
    starts = (
        first.repeat(counts)
        + concat_ranges(np.zeros_like(counts), counts) * _PASSAGES_PER_SEGMENT
    )
    return (
        starts,
        np.minimum(last.repeat(counts) - starts, _PASSAGES_PER_SEGMENT - 1) + width,
    )


def _prefilter_segments(
    pieces: DataFrame, rows: DataFrame, name: str = "piece"
) -> DataFrame:
    """Keep the segments referenced by column `name` of `rows`. The result may include a few false positives."""
    return prefilter_by_hash(
        pieces, xxhash64("piece"), rows.select(xxhash64(name).alias("hash"))
    )


def _verified(
    pairs: DataFrame,
    pieces: DataFrame,
    search: PassageSearchConfig,
    uneven: bool = False,
) -> DataFrame:
    """Return verified matches between each `piece` and its `source`.

    Set `uneven` to repartition skewed input, where one segment may have a very large number of sources.
    """
    queries, sources = (
        _prefilter_segments(pieces, pairs, side).select("piece", "tokens")
        for side in ("piece", "source")
    )
    paired = lookup_join(
        pairs.select("piece", "source"),
        sources.toDF("source", "source_tokens"),
        "source",
        "inner",
    )
    paired = paired.join(queries.hint("shuffle_hash"), "piece")
    if uneven:
        paired = paired.repartition(
            get_parallelism(pairs.sparkSession), "piece", "source"
        )
    return paired.mapInArrow(
        lambda rows: _verify_candidates(rows, search), _MATCH_SCHEMA
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for pairs in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["source_tokens"], _BATCH_BYTES)
    ):
        query_tokens, source_tokens = (
            RaggedArray.unpack(pairs[side], np.uint32)
            for side in ("tokens", "source_tokens")
        )
        query_windows, source_windows = (
            build_compact_windows(side, search.width, search.hashes)
            for side in (query_tokens, source_tokens)
        )
        candidates = [
            np.add(
                find_candidate_passages(
                    query_windows[i], source_windows[i], search.min_agreeing
                ),
                [[start], [source_start]],
            )
            for i, (start, source_start) in enumerate(
                zip(query_tokens.bounds[:-1], source_tokens.bounds)
            )
        ]
        starts, stops, similarity = _find_matching_runs(
            query_tokens, source_tokens, np.hstack(candidates), search
        )
        pair_indices = np.searchsorted(query_tokens.bounds, starts, "right") - 1
        segment = pairs["piece"].take(pair_indices)
        source = pairs["source"].take(pair_indices)
        offsets = segment.field("start").to_numpy() - query_tokens.bounds[pair_indices]
        columns = [
            segment.field("doc_id"),
            source.field("doc_id"),
            offsets + starts,
            offsets + stops,
            similarity,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "source_doc_id", "start", "stop", "similarity"]
        )


def _find_matching_runs(
    query_tokens: RaggedArray,
    source_tokens: RaggedArray,
    candidates: np.ndarray,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word range and minimum similarity of each run of consecutive passages that meet the threshold."""
    passages, source_passages = (
        sliding_window_view(side.values, search.width)
        for side in (query_tokens, source_tokens)
    )
    similarity = np.zeros(len(passages))
    matched_source = np.zeros(len(passages), np.int64)
    exact_starts, exact_source_starts = find_equal_passages(
        query_tokens, source_tokens, search.width
    )
    similarity[exact_starts], matched_source[exact_starts] = 1, exact_source_starts
    candidates = candidates[:, similarity[candidates[0]] < 1]
    for offset in range(0, candidates.shape[1], _COMPARE_BATCH_SIZE):
        query_starts, source_starts = candidates[
            :, offset : offset + _COMPARE_BATCH_SIZE
        ]
        similarity[query_starts], matched_source[query_starts] = (
            jaccard_similarities(
                passages[query_starts], source_passages[source_starts]
            ),
            source_starts,
        )
    starts = np.flatnonzero(similarity >= search.threshold)
    first, last = _find_runs(starts, max_step=1)

    def shared_token_mask(indices: np.ndarray) -> np.ndarray:
        return (
            passages[starts[indices], :, None]
            == source_passages[matched_source[starts[indices]], None, :]
        ).any(axis=2)

    left_trim = shared_token_mask(first).argmax(axis=1)
    right_trim = shared_token_mask(last)[:, ::-1].argmax(axis=1)
    min_similarity = np.minimum.reduceat(similarity[starts], first)
    return (
        starts[first] + left_trim,
        starts[last] + search.min_words - right_trim,
        min_similarity,
    )


def _add_missed_matches(
    matches: DataFrame,
    pending: DataFrame,
    pieces: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Extend `matches` with any further matches between `pending` segments and earlier segments.

    `pending` lists the `signatures` that each segment shares with earlier ones. Each pass checks only the earliest
    `source_limit` sources per probe key, so a frequent passage is resolved long before all its sources are compared.
    A segment stays pending until no match could extend its spans or a pass has covered all its earlier sources.
    """
    repetitive = Sieve.of(pieces.select(explode("repetitive").alias("token")))
    pieces = pieces.select("piece", *_CONTENT_COLUMNS)
    source_limit = _FIRST_REACH
    while not (pending := materialize(_join_spans(pending, matches))).isEmpty():
        probes = materialize(_build_probes(pieces, pending, repetitive, search))
        if probes.isEmpty():
            break
        source_index = _build_source_index(
            pieces, Sieve.of(probes.select("key")), search
        )
        candidates = materialize(
            _join_probes_to_sources(probes, source_index, source_limit, search)
        )
        if not (pairs := candidates.where("is_plausible")).isEmpty():
            matches = materialize(
                _merge_matches(
                    matches.unionByName(_verified(pairs, pieces, search, uneven=True))
                )
            )
        pending = pending.join(candidates.where("is_last"), "piece", "left_semi")
        source_limit = source_limit * _SEARCH_GROWTH_FACTOR
    return matches


def _join_spans(pending: DataFrame, matches: DataFrame) -> DataFrame:
    spans = _spans_by_document(matches).hint("shuffle_hash")
    return pending.select("piece", "signatures", "piece.doc_id").join(
        spans, "doc_id", "left"
    )


def _unpack_full_tokens(pieces: pa.RecordBatch) -> RaggedArray:
    """Reassemble the full 64-bit token hashes, which are needed to avoid collisions across the corpus."""
    lower, upper = (
        RaggedArray.unpack(pieces[half], np.uint32)
        for half in ("tokens", "upper_halves")
    )
    return RaggedArray(upper.values.astype(np.int64) << 32 | lower.values, lower.bounds)


def _build_passages(pieces: pa.RecordBatch, search: PassageSearchConfig) -> Passages:
    frequencies = RaggedArray.unpack(pieces["commonness"], np.uint8).values
    return Passages(
        _unpack_full_tokens(pieces), frequencies, search.width, search.threshold
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["tokens"], _BATCH_BYTES)
    )


def _bitmap_columns(prefix: str, search: PassageSearchConfig) -> list[str]:
    """Return a bitmap's column names. Bitmaps use plain integer columns so joins compare them in generated code."""
    return [f"{prefix}_{word}" for word in range(bitmap_word_count(search.width))]


def _build_probes(
    pieces: DataFrame,
    pending: DataFrame,
    repetitive: Sieve,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return one row per passage that could still extend its document's `spans` and per `key` to find its copies by."""
    bigint_columns = ["key", "size", "known", *_bitmap_columns("ours", search)]

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split_batches(batches):
            passages = _build_passages(rows, search)
            span_numbers = _covering_span_numbers(rows, passages.tokens, search)
            unresolved = passages.unsettled(span_numbers)
            unresolved = unresolved[
                _count_earlier_signatures(rows, passages.tokens, search)[unresolved]
                >= search.min_agreeing
            ]
            for offset, key_mask in product(
                range(0, len(unresolved), _PROBE_BATCH_SIZE), (0, REPETITIVE_KEY)
            ):
                starts, keys = passages.probes(
                    unresolved[offset : offset + _PROBE_BATCH_SIZE],
                    span_numbers,
                    key_mask,
                )
                if key_mask == REPETITIVE_KEY:
                    starts, keys = np.stack([starts, keys])[
                        :, repetitive.passes(keys ^ key_mask)
                    ].copy()
                segment = rows["piece"].take(
                    np.searchsorted(passages.tokens.bounds, starts, "right") - 1
                )
                bitmaps = passages.bitmaps(starts, starts + search.width)
                columns = [
                    segment,
                    keys,
                    passages.sizes[starts],
                    passages.known[starts],
                    *bitmaps,
                ]
                yield pa.record_batch(columns, ["piece", *bigint_columns])

    schema = ", ".join(
        [f"piece {LOCATION_SCHEMA}", *[f"{name} bigint" for name in bigint_columns]]
    )
    return (
        _prefilter_segments(pieces, pending)
        .join(pending.hint("shuffle_hash"), "piece")
        .mapInArrow(generate_probes, schema)
    )


def _covering_span_numbers(
    pieces: pa.RecordBatch, tokens: RaggedArray, search: PassageSearchConfig
) -> np.ndarray:
    """Return, for each token, the 1-based number of the span in `spans` that covers all its words, or 0 if none."""
    spans = pieces["spans"].flatten()
    segment_indices = pc.list_parent_indices(pieces["spans"]).to_numpy()
    offsets = pieces["piece"].field("start").to_numpy()[segment_indices]
    starts, stops = (
        spans.field(bound).to_numpy() - offsets for bound in ("start", "stop")
    )
    lo, hi = (
        np.clip(position, 0, tokens.lengths[segment_indices])
        for position in (starts, stops - search.shingle_words + 1)
    )
    span_numbers = np.zeros_like(tokens.values)
    span_numbers[concat_ranges(tokens.bounds[segment_indices] + lo, hi - lo)] = (
        np.arange(1, len(lo) + 1).repeat(hi - lo)
    )
    return span_numbers


def _count_earlier_signatures(
    pieces: pa.RecordBatch, tokens: RaggedArray, search: PassageSearchConfig
) -> np.ndarray:
    """Count, for each passage, how many of its MinHash values appear in its segment's `signatures`."""
    windows = build_compact_windows(
        tokens.viewed_as(np.uint64), search.width, search.hashes
    )
    signature_keys = (
        pieces["signatures"].flatten().to_numpy()
        ^ pc.list_parent_indices(pieces["signatures"]).to_numpy()
    )
    shared = windows.where(
        np.isin(
            windows.values["signature"].astype(np.int64) ^ windows.owners,
            signature_keys,
        )
    )
    offsets = tokens.bounds[shared.owners]
    return coverage_counts(
        offsets + shared.values["first"],
        offsets + shared.values["last"] + 1,
        len(tokens.values),
    )


def _build_source_index(
    pieces: DataFrame, key_filter: Sieve, search: PassageSearchConfig
) -> DataFrame:
    """Build an inverted index with one row per `key` that passes `key_filter` and per surrounding `context`.

    Each row has the earliest `source`, plus the minimum token count (`fewest`) and the bitmap of its passages.
    """
    bigint_columns = ["key", "context", "fewest", *_bitmap_columns("theirs", search)]

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _split_batches(batches):
            tokens = _unpack_full_tokens(rows)
            is_hit = key_filter.passes(
                np.stack([tokens.values, tokens.values ^ REPETITIVE_KEY])
            )
            has_hits = tokens.sums(is_hit.any(axis=0)) > 0
            if has_hits.any():
                rows, (plain_hits, repetitive_hits) = (
                    rows.filter(has_hits),
                    is_hit[:, has_hits[tokens.owners]],
                )
                passages = _build_passages(rows, search)
                positions = np.concatenate(
                    [
                        np.flatnonzero(plain_hits),
                        np.flatnonzero(repetitive_hits & passages.in_repetitive()),
                    ]
                )
                keys = passages.tokens.values[positions] ^ REPETITIVE_KEY * (
                    np.arange(len(positions)) >= plain_hits.sum()
                )
                contexts, min_sizes, bitmaps = passages.around(positions)
                source = rows["piece"].take(passages.tokens.owners[positions])
                yield pa.record_batch(
                    [source, keys, contexts, min_sizes, *bitmaps],
                    ["source", *bigint_columns],
                )

    schema = ", ".join(
        [f"source {LOCATION_SCHEMA}", *[f"{name} bigint" for name in bigint_columns]]
    )
    return (
        pieces.mapInArrow(generate_postings, schema)
        .groupBy(*bigint_columns)
        .agg(F.min("source").alias("source"))
    )


def _join_probes_to_sources(
    probes: DataFrame,
    source_index: DataFrame,
    source_limit: int,
    search: PassageSearchConfig,
) -> DataFrame:
    """Pair each `piece` with earlier sources, considering only the first `source_limit` per key.

    A pair is kept if its bitmaps do not rule out a match (`is_plausible`) or the source is at the limit (`is_last`).
    Each key has at most `source_limit` sources and both sides are materialized, so Spark's skew join can split its
    probes.
    """
    earliest_sources = materialize(
        paginate(source_index, ["source", "context"], source_limit, keys=["key"])
    )
    bitmap_pairs = zip(
        _bitmap_columns("ours", search), _bitmap_columns("theirs", search)
    )
    max_overlap = col("known") - sum(
        bit_count(col(query_col).bitwiseAND(bitwise_not(source_col)))
        for query_col, source_col in bitmap_pairs
    )
    min_union = col("size") + greatest(col("fewest") - max_overlap, lit(0))
    flags = {
        "is_plausible": max_overlap + EPSILON >= search.threshold * min_union,
        "is_last": col("position") == source_limit,
    }
    return (
        probes.join(earliest_sources, "key")
        .withColumns(flags)
        .where(
            (col("source.doc_id") < col("piece.doc_id"))
            & (col("is_plausible") | col("is_last"))
        )
        .groupBy("piece", "source")
        .agg(*[bool_or(name).alias(name) for name in flags])
    )


def _drop_nested_matches(matches: DataFrame, *keys: str) -> DataFrame:
    """Drop matches nested in another with the same `keys`. For equal spans, keep the most similar, then earliest."""
    window = Window.partitionBy(*keys).orderBy(
        "start", desc("stop"), desc("similarity"), "source_doc_id"
    )
    max_prev_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("reached", max_prev_stop)
        .where(col("stop") > coalesce("reached", lit(0)))
        .drop("reached")
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id", "source_doc_id").orderBy("start")
    return (
        _drop_nested_matches(matches, "doc_id", "source_doc_id")
        .withColumn("after_gap", col("start") > lag("stop").over(window))
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy("doc_id", "source_doc_id", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("similarity").alias("similarity"),
        )
        .drop("stretch")
    )
