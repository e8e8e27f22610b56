import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from portledger.llm import jaccard
from portledger.llm.jaccard import cluster_near_duplicates, remove_near_duplicates
from tests import brute_force
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_rows,
    make_words,
    make_shingles,
    join_word_runs,
    split_words,
)
from tests.support import collect_rows, sort_rows


def brute_force_jaccard(rows: list[tuple], percent: int = 80) -> list[tuple]:
    shingles = {
        doc_id: make_shingles(split_words((text or "").encode().lower().decode()))
        for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a, shingles_a in shingles.items()
        for b, shingles_b in shingles.items()
        if a != b
        and shingles_a
        and 100 * len(shingles_a & shingles_b) >= percent * len(shingles_a | shingles_b)
    ]
    cluster_ids = {
        node: min(component)
        for component in brute_force.connected_components(edges)
        for node in component
    }
    return sorted(
        (a, len(shingles[a]), cluster_ids.get(a, a), sum(src == a for src, _ in edges))
        for a in shingles
    )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    base = make_words(1, 104)
    boilerplate = make_words(2, 90)
    chain_words = make_words(3, 400)
    texts = [
        # Pairs exactly at the similarity threshold, and one shingle below it.
        *[join_word_runs(base[:length]) for length in (104, 84, 67)],
        *[join_word_runs(make_words(4, length)) for length in (104, 83)],
        # Case folding is ASCII-only, and a short text forms a single shingle.
        *["Ab  cd", "aB\ncd ", "ab cd ef", "É", "é"],
        # A transitive chain whose endpoints share no shingles.
        *[
            join_word_runs(chain_words[start : start + 100])
            for start in range(0, 300, 10)
        ],
        # A large cluster of near-duplicates that spans many blocks and includes some exact duplicates.
        *[
            join_word_runs(
                replace_words(
                    make_words(5, 120), *rng.sample(range(120), rng.randint(0, 3))
                )
            )
            for _ in range(80)
        ],
        # Templated texts that differ at the same positions: they still match with two edits, but not with three.
        *[
            join_word_runs(replace_words(make_words(6, 104), 30, 60, mark=f"n{n}-"))
            for n in range(4)
        ],
        *[
            join_word_runs(replace_words(make_words(7, 104), 30, 60, 90, mark=f"n{n}-"))
            for n in range(4)
        ],
        # Mostly shared boilerplate, which is not always enough to reach the threshold.
        *[join_word_runs(boilerplate, make_words(100 + n, 5 + n)) for n in range(25)],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("percent", "block_rows"), [(80, 512), (80, 4), (65, 7)])
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, percent, block_rows
):
    monkeypatch.setattr(jaccard, "_PACKED_AT_ONCE", 8 * block_rows)
    monkeypatch.setattr(jaccard, "_BUNDLE_BLOCKS", block_rows)
    rows = make_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), percent / 100, block_rows=block_rows
    )
    assert sorted(collect_rows(clusters_df)) == brute_force_jaccard(rows, percent)


def test_counts_links_in_dense_cluster_without_tile_multiplication(
    spark, no_broadcast, monkeypatch
):
    rng, base = random.Random(2), make_words(1, 300)
    rows = [
        (n, join_word_runs(replace_words(base, *rng.sample(range(20, 300), 2))))
        for n in range(3000)
    ]
    monkeypatch.setattr(jaccard, "_multiply", None)
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_rows=100)
    assert sorted(collect_rows(clusters_df)) == [(n, 296, 0, 2999) for n in range(3000)]


def test_loosely_similar_documents_are_shuffled_to_tiles_as_small_deltas(
    spark, monkeypatch
):
    rng = random.Random(3)
    base = make_words(1, 300)
    original_parcels = jaccard._parcels
    payload_sizes = []
    rows = [
        (
            n,
            join_word_runs(
                replace_words(base, *rng.sample(range(300), 4), mark=f"n{n}-")
            ),
        )
        for n in range(300)
    ]

    def spy_parcels(matrix, members):
        payloads_df = original_parcels(matrix, members)
        sizes_df = payloads_df.select(inline("rows")).select(
            F.length("in_core") + F.length("extras")
        )
        payload_sizes.extend(size for (size,) in collect_rows(sizes_df))
        return payloads_df

    monkeypatch.setattr(jaccard, "_parcels", spy_parcels)
    assert sorted(
        collect_rows(cluster_near_duplicates(documents(spark, rows), block_rows=50))
    ) == brute_force_jaccard(rows)
    assert (
        len(payload_sizes) > 3 * len(rows)
        and sum(payload_sizes) / len(payload_sizes) < 8 * 296 / 20
    )


def test_skipping_connected_pairs_preserves_clusters(spark):
    rows = make_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), count_links=False, block_rows=3
    )
    assert sorted(collect_rows(clusters_df)) == [
        row[:3] for row in brute_force_jaccard(rows)
    ]


def test_handles_edge_case_rows_without_broadcast(spark, no_broadcast):
    long_id, long_text = edge_case_rows()[-1]
    rows = [*edge_case_rows(), (5, f"{long_text} and more")]
    text_by_id = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    actual = sorted(collect_rows(cluster_near_duplicates(documents(spark, rows))))
    assert actual == brute_force_jaccard(list(text_by_id.items())) and actual[-1] == (
        long_id,
        59996,
        5,
        1,
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    duplicate_text = join_word_runs(make_words(1, 50))
    docs = documents(
        spark,
        [
            (3, duplicate_text),
            (2, duplicate_text),
            (2, duplicate_text),
            (None, duplicate_text),
            (7, None),
            (8, None),
        ],
    )
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and sort_rows(
        collect_rows(deduped_df, "doc_id")
    ) == sort_rows([(2,), (None,), (7,), (8,)])


def test_handles_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()
