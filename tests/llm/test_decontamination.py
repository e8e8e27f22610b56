import random

from portledger.llm import decontamination
from portledger.llm.decontamination import (
    find_contamination,
    short_items,
    remove_contaminated,
)
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_rows,
    make_words,
    make_shingles,
    join_word_runs,
)
from tests.support import collect_rows, table, sort_rows


def make_benchmark_df(spark, rows: list[tuple]):
    return table(spark, "item_id bigint, text string", rows)


def test_finds_items_of_all_sizes_at_or_above_threshold(spark, no_broadcast):
    rng = random.Random(3)
    items = [
        make_words(n, size)
        for n, size in enumerate([5, 6, 9, 14, 29, 54, 104, 300, 1004])
    ]
    docs = []
    for n in range(200):
        item = rng.choice(items)
        excerpt = replace_words(
            item[: round(len(item) * rng.uniform(0.75, 1.1))],
            *rng.sample(range(len(item)), n % 2),
        )
        docs.append(
            make_words(1000 + n, rng.choice([0, 20, 2000]))
            + excerpt
            + rng.choice([[], items[3]])
        )
    docs += [items[6][:84], items[6][:83]]

    overlaps = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(map(make_shingles, docs))
        for item_id, item_shingles in enumerate(map(make_shingles, items))
    ]
    expected = [(*row, row[3] / row[2]) for row in overlaps if 5 * row[3] >= 4 * row[2]]
    matches_df = find_contamination(
        documents(spark, list(enumerate(map(join_word_runs, docs)))),
        make_benchmark_df(spark, list(enumerate(map(join_word_runs, items)))),
    )
    assert sorted(collect_rows(matches_df)) == expected and expected[-1] == (
        200,
        6,
        100,
        80,
        0.8,
    )


def test_handles_edge_case_rows_and_items(spark):
    question = "What is the capital of the made-up land?"
    items = make_benchmark_df(
        spark, [(1, question), (1, question), (2, None), (3, "?!"), (None, "Too short")]
    )
    contaminated_rows = [
        (1, f"Quiz:\n{question.upper()}"),
        *[(None, question.replace("-", " "))] * 2,
        (2, "too short."),
    ]
    contaminated_rows.append((3, "This is not too short to keep"))
    clean_rows = [
        *edge_case_rows(),
        (1, "Same id, another text"),
        (4, "This is short too, but not too shortened"),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)

    matches = collect_rows(find_contamination(docs, items), "doc_id", "item_id")
    assert sort_rows(matches) == sort_rows([(1, 1), (None, 1), (2, None), (3, None)])
    clean_df = remove_contaminated(docs, items, min_item_words=1)
    assert clean_df.dtypes == docs.dtypes and sort_rows(
        collect_rows(clean_df, "doc_id", "text")
    ) == sort_rows(clean_rows)


def test_finds_items_shorter_than_a_shingle_in_longer_documents(spark):
    items = {size: make_words(size, size) for size in range(1, 7)}
    prefix = make_words(100, 20)
    suffix = make_words(101, 20)
    rows = []
    for size, item in items.items():
        texts = [
            item + suffix,
            prefix + item + suffix,
            prefix + item,
            prefix + replace_words(item, size // 2) + suffix,
        ]
        rows += enumerate(map(join_word_runs, texts), 10 * size)
    matches_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(
            spark, [(n, join_word_runs(item)) for n, item in items.items()]
        ),
    )
    expected = [(10 * size + n, size, 1.0) for size in items for n in range(3)]
    assert (
        sorted(collect_rows(matches_df, "doc_id", "item_id", "containment")) == expected
    )


def test_short_items_are_reported_and_remove_no_documents(spark):
    question = make_words(1, 8)
    items = make_benchmark_df(
        spark,
        [
            (1, "A"),
            (2, join_word_runs(make_words(2, 7))),
            (3, join_word_runs(question)),
            (4, None),
        ],
    )
    docs = documents(
        spark,
        [
            (1, "A clean text."),
            (2, join_word_runs(make_words(2, 30))),
            (3, join_word_runs(make_words(3, 9), question)),
        ],
    )
    assert sorted(collect_rows(remove_contaminated(docs, items), "doc_id")) == [
        (1,),
        (2,),
    ]
    assert sorted(collect_rows(short_items(items), "item_id")) == [(1,), (2,)]


def test_prefilters_to_indexed_hashes_before_shuffle_join(
    spark, no_broadcast, monkeypatch
):
    items = [make_words(n, 20) for n in range(500)]
    original_join = decontamination.lookup_join
    row_counts = {}
    docs = [
        (n, join_word_runs(make_words(1000 + n, 400), items[n] if n < 5 else []))
        for n in range(100)
    ]

    def spy_lookup_join(rows, lookup, on, how):
        row_counts[on] = rows.count()
        return original_join(rows, lookup, on, how)

    monkeypatch.setattr(decontamination, "lookup_join", spy_lookup_join)
    matches_df = find_contamination(
        documents(spark, docs),
        make_benchmark_df(spark, list(enumerate(map(join_word_runs, items)))),
    )
    assert (
        sorted(collect_rows(matches_df, "doc_id", "item_id"))
        == [(n, n) for n in range(5)]
        and row_counts["hash"] < 60
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "some item")])
    ).isEmpty()
    assert (
        remove_contaminated(
            documents(spark, [(1, "some text")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
