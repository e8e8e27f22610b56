import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from portledger.llm import passages
from portledger.llm.compact_windows import build_compact_windows
from portledger.llm.passages import (
    PassageSearchConfig,
    find_repeated_passages,
    remove_passages,
)
from portledger.llm.sequences import RaggedArray
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_rows,
    make_words,
    make_shingles,
    join_word_runs,
    split_words,
)
from tests.support import read_table_rows, collect_rows, sort_rows

SPAN_COLUMNS = ("doc_id", "source_doc_id", "start", "stop")


@given(
    st.lists(st.lists(st.integers(1, 6), max_size=30), max_size=4), st.integers(2, 6)
)
def test_compact_windows_yield_minhash_of_each_passage_once(texts, width):
    tokens = [
        np.array([xxh3_64_intdigest(bytes([token])) >> 32 for token in text], np.uint64)
        for text in texts
    ]
    ragged_tokens = RaggedArray.of_lengths(
        np.concatenate([np.empty(0, np.uint64), *tokens]),
        np.array(list(map(len, texts)), int),
    )
    windows = build_compact_windows(ragged_tokens, width, hashes=1)
    for index, text in enumerate(tokens):
        hashed = text * np.uint64(xxh3_64_intdigest(b"") | 1)
        actual = [
            (start, minhash)
            for minhash, _, first, last in windows[index]
            for start in range(first, last + 1)
        ]
        assert actual == [
            (start, hashed[start : start + width].min())
            for start in range(len(text) - width + 1)
        ]


def test_finds_and_removes_exact_and_edited_passages(spark):
    passage = make_words(1, 150)
    long_passage = make_words(2, 3000)
    rows = [
        (
            1,
            join_word_runs(
                make_words(11, 30), passage, make_words(12, 30), long_passage
            ),
        ),
        (
            2,
            join_word_runs(make_words(21, 7), passage[:50], make_words(22, 40))
            .upper()
            .replace("É", "é"),
        ),
        # Passages that share 44 words stay below the similarity threshold; those that share 49 reach it.
        (3, join_word_runs(make_words(31, 7), passage[60:104], make_words(32, 40))),
        (10, join_word_runs(make_words(33, 7), passage[1:50], make_words(34, 40))),
        (
            4,
            join_word_runs(
                make_words(41, 10), replace_words(passage[50:], 49), make_words(42, 10)
            ),
        ),
        (5, join_word_runs(passage[70:110], ["inserted"], passage[110:])),
        (6, "Before\n\n" + join_word_runs(long_passage[100:2900]) + "\nafter "),
        (7, join_word_runs(make_words(71, 60) * 2)),
        *[(doc_id, join_word_runs(["again"] * 70)) for doc_id in (8, 9)],
        *[
            (doc_id, join_word_runs(make_words(81, 9) * repeats))
            for doc_id, repeats in ((11, 6), (12, 40))
        ],
    ]
    docs = documents(spark, rows)
    spans_df = find_repeated_passages(docs)
    assert sorted(
        collect_rows(spans_df.where("source_doc_id IN (1, 8, 11)"), *SPAN_COLUMNS)
    ) == [
        (2, 1, 7, 57),
        (4, 1, 10, 110),
        (5, 1, 0, 81),
        (6, 1, 1, 2801),
        (9, 8, 0, 70),
        (10, 1, 7, 56),
        (12, 11, 0, 360),
    ]
    cleaned_df = remove_passages(docs, spans_df)
    texts = dict(collect_rows(cleaned_df, "doc_id", "text"))
    assert (texts[4], texts[5], texts[6]) == (
        join_word_runs(make_words(41, 10), make_words(42, 10)),
        "",
        "Before\n\nafter ",
    )
    assert (
        all(texts[doc_id] == dict(rows)[doc_id] for doc_id in (1, 3, 7, 8))
        and cleaned_df.columns == docs.columns
    )


def test_frequent_passage_yields_one_row_per_duplicate(spark, no_broadcast):
    rows = [
        (
            n,
            join_word_runs(
                make_words(100 + n, n % 9), make_words(1, 60), make_words(900 + n, 20)
            ),
        )
        for n in range(300)
    ]
    spans = collect_rows(find_repeated_passages(documents(spark, rows)), *SPAN_COLUMNS)
    assert sorted(spans) == [(n, 0, n % 9, n % 9 + 60) for n in range(1, 300)]


def test_earlier_fragments_do_not_mask_exact_duplicate(spark):
    rows = []
    for n in range(40):
        passage = make_words(n, 52)
        variants = [passage[:44], passage[8:], passage, passage]
        rows += [
            (4 * n + k, join_word_runs(make_words(1000 + 4 * n + k, 60), variant))
            for k, variant in enumerate(variants)
        ]
    spans = collect_rows(find_repeated_passages(documents(spark, rows)), *SPAN_COLUMNS)
    assert sorted(spans) == [(4 * n + 3, 4 * n + 2, 60, 112) for n in range(40)]


def test_earlier_fragments_do_not_mask_near_duplicate(spark):
    rows = []
    for n in range(40):
        passage = make_words(n, 52)
        variants = [passage[:44], passage[8:], passage, replace_words(passage, 26)]
        rows += [
            (4 * n + k, join_word_runs(make_words(1000 + 4 * n + k, 60), variant))
            for k, variant in enumerate(variants)
        ]
    spans = collect_rows(find_repeated_passages(documents(spark, rows)), *SPAN_COLUMNS)
    spans_without_fragments = collect_rows(
        find_repeated_passages(
            documents(spark, [row for row in rows if row[0] % 4 > 1])
        ),
        *SPAN_COLUMNS,
    )
    # At the threshold, about 1% of pairs are missed because too few of their MinHash values match.
    assert sorted(spans) == sorted(spans_without_fragments) and len(spans) >= 38
    assert set(spans) <= {(4 * n + 3, 4 * n + 2, 60, 112) for n in range(40)}


def test_finds_near_duplicate_source_among_many_partial_matches(spark, no_broadcast):
    passage = make_words(1, 52)
    variants = [
        *[passage[:40], passage[12:]] * 150,
        passage,
        replace_words(passage, 26),
    ]
    rows = [
        (n, join_word_runs(make_words(1000 + n, 60), variant))
        for n, variant in enumerate(variants)
    ]
    assert collect_rows(
        find_repeated_passages(documents(spark, rows)), *SPAN_COLUMNS
    ) == [(301, 300, 60, 112)]


def test_search_expands_each_pass_until_source_is_found(spark, monkeypatch):
    monkeypatch.setattr(passages, "_FIRST_REACH", 1)
    passage = make_words(1, 52)
    variants = [passage[:44], passage[8:], passage, replace_words(passage, 26)]
    rows = [
        (n, join_word_runs(make_words(1000 + n, 60), variant))
        for n, variant in enumerate(variants)
    ]
    assert collect_rows(
        find_repeated_passages(documents(spark, rows)), *SPAN_COLUMNS
    ) == [(3, 2, 60, 112)]


def test_finds_duplicate_spanning_boundary_of_two_repeated_passages(spark):
    rows, expected = [], []
    for n in range(0, 400, 4):
        left = make_words(n, 80)
        right = make_words(n + 1, 80)
        rows += enumerate(
            map(join_word_runs, [left, right, left + right, left[-25:] + right[:25]]), n
        )
        expected += [(n + 2, n, 0, 80), (n + 2, n + 1, 80, 160), (n + 3, n + 2, 0, 50)]
    assert (
        sorted(
            collect_rows(find_repeated_passages(documents(spark, rows)), *SPAN_COLUMNS)
        )
        == expected
    )


def has_matching_passages(left_words: list[str], right_words: list[str]) -> bool:
    left, right = (
        [make_shingles(words[start : start + 50]) for start in range(len(words) - 49)]
        for words in (left_words, right_words)
    )
    return any(5 * len(a & b) >= 4 * len(a | b) for a in left for b in right)


def test_recall_against_brute_force_with_random_edits(spark, record_property):
    rng = random.Random(1)
    texts = []
    lengths = [50, 52, 60] * 300
    for n, length in enumerate(lengths):
        passage = make_words(n, length)
        edit_positions = rng.sample(range(length), rng.choice([1, 1, 2]))
        for variant in (passage, replace_words(passage, *edit_positions)):
            texts.append(
                make_words(10_000 + len(texts), 6)
                + variant
                + make_words(20_000 + len(texts), 6)
            )
    spans_df = find_repeated_passages(
        documents(spark, list(enumerate(map(join_word_runs, texts))))
    )
    matched = {
        doc_id // 2
        for doc_id, source in collect_rows(spans_df, "doc_id", "source_doc_id")
        if doc_id == source + 1
    }
    expected = {
        n
        for n in range(len(lengths))
        if has_matching_passages(texts[2 * n], texts[2 * n + 1])
    }
    assert (
        spans_df.count() == len(matched)
        and matched <= expected
        and len(expected) < len(lengths)
    )
    for length in set(lengths):
        expected_at_length = {n for n in expected if lengths[n] == length}
        record_property(
            f"recall at {length} words",
            f"{len(matched & expected_at_length)} of {len(expected_at_length)}",
        )
        assert len(matched & expected_at_length) >= 0.97 * len(expected_at_length)


def test_common_phrases_do_not_cause_quadratic_comparisons(
    spark, monkeypatch, record_property
):
    rng = random.Random(1)
    phrases = [make_words(n, 10) for n in range(40)]
    original_verified = passages._verified
    pair_counts = []
    texts = [join_word_runs(*rng.sample(phrases, 12)) for _ in range(1000)]

    def spy_verified(pairs, *args, **kwargs):
        pair_counts[-1] += pairs.count()
        return original_verified(pairs, *args, **kwargs)

    monkeypatch.setattr(passages, "_verified", spy_verified)
    for count in (250, 1000):
        pair_counts.append(0)
        near_duplicate = join_word_runs(
            make_words(100, 5),
            replace_words(split_words(texts[count - 1])[20:90], 33),
            make_words(101, 5),
        )
        spans_df = find_repeated_passages(
            documents(spark, list(enumerate([*texts[:count], near_duplicate])))
        )
        assert collect_rows(spans_df.where(f"doc_id = {count}"), *SPAN_COLUMNS) == [
            (count, count - 1, 5, 75)
        ]
    record_property("pairs compared", pair_counts)
    assert pair_counts[1] < 5 * pair_counts[0]


def test_duplicate_id_removes_passages_only_from_searched_text(spark):
    passage = join_word_runs(make_words(1, 60))
    unsearched_text = join_word_runs(["a"], make_words(2, 70))
    docs = documents(
        spark,
        [
            (1, passage),
            (2, f"z {passage}"),
            (2, f"z {passage}"),
            (2, unsearched_text),
            (2, None),
        ],
    )
    cleaned_rows = collect_rows(
        remove_passages(docs, find_repeated_passages(docs)), "doc_id", "text"
    )
    assert sort_rows(cleaned_rows) == sort_rows(
        [(1, passage), (2, "z "), (2, "z "), (2, unsearched_text), (2, None)]
    )


def test_covers_all_repeated_50_grams_in_sample_corpus(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    words = {
        row["doc_id"]: split_words(row["text"].encode().lower().decode())
        for row in rows
    }
    spans = collect_rows(
        find_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")),
        *SPAN_COLUMNS,
    )
    covered = {
        (doc_id, position)
        for doc_id, _, start, stop in spans
        for position in range(start, stop)
    }
    first_doc_by_hash, repeated = {}, set()
    for doc_id, text in sorted(words.items()):
        for start in range(len(text) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(text[start : start + 50])), doc_id
                )
                != doc_id
            ):
                repeated.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
    assert len(repeated) > 10_000 and repeated <= covered
    for doc_id, source, start, stop in spans:
        span_shingles = make_shingles(words[doc_id][start:stop])
        assert source < doc_id and len(
            span_shingles & make_shingles(words[source])
        ) >= 0.7 * len(span_shingles)


def test_handles_edge_case_rows(spark):
    long_id, long_text = edge_case_rows()[-1]
    docs = documents(spark, [*edge_case_rows(), (5, long_text)])
    spans_df = find_repeated_passages(docs)
    assert collect_rows(spans_df) == [(long_id, 5, 0, 60_000, 1.0)]
    assert remove_passages(docs, spans_df).where("text IS NULL").count() == 2


def test_handles_empty_input(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_rejects_invalid_search_config():
    with pytest.raises(ValueError):
        PassageSearchConfig(min_words=5)
