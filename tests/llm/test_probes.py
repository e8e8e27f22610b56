import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh3_64_intdigest

from portledger.llm.probes import REPETITIVE_KEY, Passages
from portledger.llm.sequences import RaggedArray
from portledger.llm.sieve import Sieve, prefilter_by_hash

WIDTH = 6
HASHES = [xxh3_64_intdigest(bytes([number])) - 2**63 for number in range(256)]
HASH_RUNS = st.lists(st.sampled_from(HASHES[:9]), min_size=WIDTH, max_size=14)


def sliding_window_sets(tokens: list[int]) -> list[set]:
    return [
        set(tokens[start : start + WIDTH]) for start in range(len(tokens) - WIDTH + 1)
    ]


def build_passages(
    tokens: list[int], other_docs: list[list[int]], threshold: float
) -> Passages:
    doc_frequencies = np.array(
        [sum(token in doc for doc in other_docs) for token in tokens]
    )
    return Passages(
        RaggedArray.of_lengths(np.array(tokens), np.array([len(tokens)])),
        doc_frequencies,
        WIDTH,
        threshold,
    )


@given(
    HASH_RUNS,
    st.lists(HASH_RUNS, max_size=5),
    st.sampled_from([0.5, 0.6, 0.8, 1.0]),
    st.integers(0, 8),
)
def test_every_match_that_extends_a_span_contains_a_probe(
    query_tokens, earlier_docs, threshold, num_covered
):
    passages = build_passages(query_tokens, earlier_docs, threshold)
    span_labels = (np.arange(len(query_tokens)) < num_covered).astype(int)
    unresolved = passages.unsettled(span_labels)
    probes = {
        probe
        for salt in (0, REPETITIVE_KEY)
        for probe in zip(*passages.probes(unresolved, span_labels, salt))
    }
    for start, passage in enumerate(sliding_window_sets(query_tokens)):
        uncovered_tokens = set(query_tokens[max(start, num_covered) : start + WIDTH])
        for candidate in (
            window for doc in earlier_docs for window in sliding_window_sets(doc)
        ):
            if (
                len(passage & candidate) / len(passage | candidate) >= threshold
                and candidate & uncovered_tokens
            ):
                salt = REPETITIVE_KEY if len(candidate) < WIDTH else 0
                assert {(start, token ^ salt) for token in candidate} & probes


@given(HASH_RUNS, HASH_RUNS)
def test_bitmaps_never_underestimate_passage_overlap(query_tokens, source_tokens):
    query = build_passages(query_tokens, [source_tokens], 0.5)
    source = build_passages(source_tokens, [query_tokens], 0.5)
    starts = np.arange(len(query_tokens) - WIDTH + 1)
    query_bits, (_, min_distinct, source_bits) = query.bitmaps(
        starts, starts + WIDTH
    ), source.around(np.arange(len(source_tokens)))
    for start, passage in enumerate(sliding_window_sets(query_tokens)):
        for source_start, candidate in enumerate(sliding_window_sets(source_tokens)):
            for position in range(source_start, source_start + WIDTH):
                missing_bits = np.unpackbits(
                    (query_bits[:, start] & ~source_bits[:, position]).view(np.uint8)
                ).sum()
                assert query.known[start] - int(missing_bits) >= len(
                    passage & candidate
                ) and min_distinct[position] <= len(candidate)


def test_sources_differing_only_in_unshared_tokens_have_same_digest():
    def compute_digest(token_ids: list[int]) -> int:
        source = build_passages(
            [HASHES[token_id] for token_id in token_ids], [HASHES[101:104]], 0.5
        )
        return source.around(np.array([token_ids.index(102)]))[0][0]

    baseline = compute_digest([1, 2, 3, 4, 101, 102, 103, 5])
    assert baseline == compute_digest([9, 8, 7, 6, 15, 14, 101, 102, 103, 13])
    assert baseline not in (
        compute_digest([1, 2, 3, 3, 101, 102, 103, 5]),
        compute_digest([1, 2, 3, 4, 103, 102, 101, 5]),
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).withColumn("hash", xxhash64("id"))
    keys_df = df.where("id < 10000").select("hash")
    retained_ids = sorted(
        prefilter_by_hash(df, col("hash"), keys_df).toArrow()["id"].to_pylist()
    )
    assert retained_ids[:10_000] == list(range(10_000)) and len(retained_ids) < 10_020
    assert (
        np.flatnonzero(
            Sieve.of(keys_df).passes(df.toArrow()["hash"].to_numpy())
        ).tolist()
        == retained_ids
    )
