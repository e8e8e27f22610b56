import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest
from portledger.llm.mixing import (
    MixConfig,
    build_cyclic_weights,
    mix_sources,
    permute_index,
)
from tests.llm.samples import documents, edge_case_rows, split_words
from tests.support import collect_rows, table, sort_rows

RECIPE = MixConfig(block_words=16, shard_blocks=50)


def make_traceable_docs() -> list[tuple]:
    """Build rows in which each word encodes its document ID and position, so it can be traced through the mix."""
    rng = random.Random(5)
    sources = ["big"] * 120 + ["Zed"] * 10 + ["small"] * 25 + ["é"] * 30 + [None] * 40
    return [
        (
            n,
            "\n".join(
                f"{n}:{position}" for position in range(rng.choice([0, 3, 20, 90]))
            ),
            source,
        )
        for n, source in enumerate(sources)
    ]


def reference_rebalance(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, make_traceable_docs())


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, build_cyclic_weights(docs, [5, 2, 1]), RECIPE)


def test_each_source_meets_its_target_word_count(mix):
    usage = mix.usage().collect()
    sizes, sampled_counts = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_counts[row["source"]] += row["taken"]
    targets = reference_rebalance(
        sizes, {"Zed": 5, "big": 2, "small": 1, "é": 5, None: 2}
    )
    assert sorted(row[:2] for row in usage) == [
        (n, len(split_words(text))) for n, text, _ in make_traceable_docs()
    ]
    assert all(
        row["source_size"] == sizes[row["source"]] and row["taken"] <= 2 * row["size"]
        for row in usage
    )
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)


def test_blocks_and_excerpts_contain_exactly_the_sampled_words(mix, docs):
    blocks = mix.blocks(docs).collect()
    word_counts = Counter(word for block in blocks for word in block["words"])
    assert sorted((block["shard"], block["slot"]) for block in blocks) == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert (
        sum(len(block["words"]) != 16 for block in blocks) <= 2 * 5
        and max(word_counts.values()) == 2
    )
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == +Counter(dict(collect_rows(mix.usage(), "doc_id", "taken")))

    excerpts = collect_rows(mix.excerpts(docs), "doc_id", "text")
    assert (
        Counter(word for _, text in excerpts for word in split_words(text))
        == word_counts
    )
    assert all(
        text in make_traceable_docs()[doc_id][1] for doc_id, text in excerpts[:50]
    )


def spark_hash(*values: str | np.integer | None) -> np.int64:
    state = 42
    for value in (value for value in values if value is not None):
        state = xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.tobytes(), seed=state
        )
    return np.uint64(state).astype(np.int64)


def reference_shuffle_index(index: int, size: int, key: np.integer) -> int:
    for round_key in (spark_hash(key, np.int32(step)) for step in range(1, 25)):
        partner = (int(round_key) - index) % size
        index = (
            partner
            if spark_hash(round_key, np.int64(max(index, partner))) < 0
            else index
        )
    return index


def test_block_assignment_matches_reference_implementation(mix, docs):
    seed = np.int32(RECIPE.seed)
    block_size = RECIPE.block_words
    words = defaultdict(list)
    for _, text, source in make_traceable_docs():
        words[source] += split_words(text)
    weights = {None: 2, "Zed": 5, "big": 2, "small": 1, "é": 5}
    targets = reference_rebalance(
        {source: len(words[source]) for source in weights}, weights
    )
    queues = {}
    for source in weights:
        blocks = [
            words[source][start : start + block_size]
            for start in range(0, len(words[source]), block_size)
        ]
        remaining_words, num_full_blocks, queues[source] = (
            int(targets[source] + 0.5),
            len(words[source]) // block_size,
            [],
        )
        while remaining_words:
            epoch, position = divmod(len(queues[source]), len(blocks))
            block_index = (
                reference_shuffle_index(
                    position, num_full_blocks, spark_hash(seed, source, np.int64(epoch))
                )
                if position < num_full_blocks
                else position
            )
            queues[source].append(blocks[block_index][:remaining_words])
            remaining_words -= len(queues[source][-1])

    block_sources = [source for source in weights for _ in queues[source]]
    draw_counts = Counter()
    assignments = []
    for shuffled_index, source in sorted(
        (reference_shuffle_index(n, len(block_sources), seed), source)
        for n, source in enumerate(block_sources)
    ):
        draw_index, draw_counts[source] = draw_counts[source], draw_counts[source] + 1
        assignments.append(
            (
                shuffled_index // RECIPE.shard_blocks,
                spark_hash(seed, source, np.int64(draw_index)),
                queues[source][draw_index],
            )
        )
    expected = [
        (*divmod(n, RECIPE.shard_blocks), block)
        for n, (*_, block) in enumerate(sorted(assignments))
    ]
    assert sorted(collect_rows(mix.blocks(docs), "shard", "slot", "words")) == expected


def test_shards_are_shuffled_and_epochs_are_sequential(mix):
    spans = mix.spans.where("origin.source = 'big'").orderBy("shard", "slot").collect()
    slots_by_shard = defaultdict(set)
    shards_by_epoch = defaultdict(set)
    for span in spans:
        slots_by_shard[span["shard"]].add(span["slot"])
        shards_by_epoch[span["epoch"]].add(span["shard"])
    counts = [len(slots_by_shard[shard]) for shard in range(max(slots_by_shard))]
    assert len(set(counts)) > 1 and 10 < min(counts) and max(counts) < 35
    assert max(shards_by_epoch[0]) <= min(shards_by_epoch[1])
    assert (
        max(span["offset"] for span in spans[:20])
        > max(span["offset"] for span in spans) / 2
    )


def test_mix_is_independent_of_input_partitioning(mix, docs):
    repartitioned_mix = mix_sources(
        docs.repartition(3, "text"), build_cyclic_weights(docs, [5, 2, 1]), RECIPE
    )
    assert sort_rows(repartitioned_mix.spans.collect()) == sort_rows(
        mix.spans.collect()
    )


def test_permutation_is_valid_for_any_size_and_depends_on_key(spark):
    indexes_df = table(
        spark,
        "size int, index int",
        [(size, index) for size in (1, 2, 7, 100) for index in range(size)],
    )
    permuted_columns = [
        permute_index(col("index"), col("size"), lit(key)) for key in (1, 2)
    ]
    rows = collect_rows(indexes_df.select("size", "index", *permuted_columns))
    assert sorted((size, first) for size, _, first, _ in rows) == sorted(
        row[:2] for row in rows
    )
    assert (
        sum(len({index, first, second}) == 3 for _, index, first, second in rows) > 90
    )


def test_handles_edge_case_rows_and_unweighted_source(spark, no_broadcast):
    docs = documents(
        spark,
        [*edge_case_rows(), (1, "never drawn", "unweighted"), (2, None, "wordless")],
    )
    mix = mix_sources(
        docs,
        table(spark, "source string, weight int", [(None, 1), ("wordless", 1)]),
        MixConfig(volume=3),
    )
    expected = [
        (doc_id, 2 * len(split_words(text))) for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(collect_rows(mix.usage(), "doc_id", "taken")) == sort_rows(
        [*expected, (1, 0), (2, 0)]
    )
    assert sort_rows(collect_rows(mix.usage(mix.blocks(docs)))) == sort_rows(
        collect_rows(mix.usage())
    )
    expected_excerpts = [row for row in edge_case_rows() if split_words(row[1])] * 2
    assert sort_rows(collect_rows(mix.excerpts(docs), "doc_id", "text")) == sort_rows(
        expected_excerpts
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    mix = mix_sources(docs, build_cyclic_weights(docs, [1]))
    assert mix.usage().isEmpty() and mix.excerpts(docs).isEmpty()
