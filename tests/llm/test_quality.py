from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from portledger.llm import quality
from portledger.llm.chain_crf import ChainCrf
from portledger.llm.line_features import compute_line_stats
from tests.llm.samples import (
    documents,
    edge_case_rows,
    make_paragraphs,
    make_words,
    join_word_runs,
    split_words,
)
from tests.support import collect_rows, table, sort_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXT_FRAGMENTS = ["a a a a ", "A", "é🙂", "#", "\n", "\r", " ", "\xa0", "\0"]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated = {
        start + n
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@given(st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_line_stats_match_reference_counts(texts):
    stats = compute_line_stats(pa.array(texts, pa.string()))
    per_line = (
        stats.words,
        stats.word_chars,
        stats.symbols,
        stats.duplicate,
        stats.repeat_words,
    )
    assert list(zip(*map(stats.numbers.sums, per_line))) == list(
        map(reference_counts, texts)
    )


class TestChainCrf:
    @pytest.mark.parametrize("seed", range(10))
    def test_decode_and_expectations_match_brute_force(self, seed):
        rng = np.random.default_rng(seed)
        model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(6, 3))
        labellings = np.array(list(product([0, 1], repeat=6)))
        transitions = [
            np.bincount([2 * a + b for a, b in pairwise(labels)], minlength=4)
            for labels in labellings
        ]
        statistics = np.hstack([labellings @ features, transitions])
        potentials = np.exp(statistics @ np.append(model.weights, model.transitions))

        assert (
            model.decode(features, np.array([0, 0, 6])).tolist()
            == labellings[potentials.argmax()].tolist()
        )
        log_partition, expectations = model.expectations(features[None])
        assert log_partition == pytest.approx(np.log(potentials.sum()))
        assert expectations == pytest.approx(potentials @ statistics / potentials.sum())

    def test_fitted_model_beats_pointwise_baseline_on_label_runs(self):
        rng = np.random.default_rng(0)
        labels = (rng.random((200, 4)) < 0.5).repeat(5, axis=1)
        features = (2 * labels - 1 + rng.normal(size=labels.shape))[:, :, None]
        model = ChainCrf(np.zeros(1), np.zeros((2, 2))).refitted(
            features[:100], labels[:100]
        )
        decoded = model.decode(features[100:].reshape(-1, 1), np.arange(0, 2001, 20))
        assert (decoded == labels[100:].ravel()).mean() > 0.05 + (
            (features[100:, :, 0] > 0) == labels[100:]
        ).mean()


def test_filters_documents_by_base_rules_and_content_ratio(spark):
    menu = "\n".join(" | ".join(make_words(n, 9)) for n in range(2))
    rows = [
        (1, f"{menu}\n\n{make_paragraphs(1, 3)}\nCopyright 2024 Nobody"),
        (2, f"{menu}\n{make_paragraphs(2, 1)}"),
        (3, make_paragraphs(3, 1, words=19)),
        (4, make_paragraphs(4, 1, words=20)),
        (
            5,
            join_word_runs(make_words(5, 15), make_words(6, 70), make_words(5, 15))
            + " .",
        ),
        (
            6,
            join_word_runs(make_words(5, 15), make_words(6, 68), make_words(5, 15))
            + " .",
        ),
    ]
    assessed_df = quality.assess_quality(documents(spark, rows))
    assert sorted(
        collect_rows(assessed_df, "doc_id", "base_failed", "kept", "boilerplate_lines")
    ) == [
        (1, False, True, [0, 1, 6]),
        (2, False, False, [0, 1]),
        (3, True, False, []),
        (4, False, True, []),
        (5, False, True, []),
        (6, True, False, []),
    ]


def test_predictions_match_labels_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumnRenamed(
        "quality", "label"
    )
    model = quality.fit_line_model(docs, labels.where("doc_id % 2 = 0"))
    test_df = (
        quality.assess_quality(docs, model)
        .where("NOT base_failed")
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
    )
    confusion = Counter(collect_rows(test_df, "label", "kept"))
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 5 * confusion[0, True]
    )


def test_weight_shift_from_prior_grows_with_run_length(spark):
    docs = documents(spark, [(1, make_paragraphs(1, 40))])
    labels = table(spark, "doc_id bigint, label int", [(1, 0)])
    short_run_weight, long_run_weight = (
        quality.fit_line_model(docs, labels, run_lines=n).weights[0] for n in (3, 40)
    )
    assert long_run_weight < short_run_weight < quality.PRIOR_WEIGHTS["constant"]


def test_handles_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    labels = table(
        spark,
        "doc_id bigint, label int",
        [(900, 0), (901, 1), (903, 1), (903, None), (None, 1)],
    )
    model = quality.fit_line_model(docs, labels)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in edge_case_rows()]
    assert sort_rows(
        collect_rows(quality.assess_quality(docs, model), "doc_id", *COUNT_COLUMNS)
    ) == sort_rows(expected)
    filtered_df = quality.remove_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sort_rows(collect_rows(filtered_df, "doc_id", "text")) == sort_rows(
        row for row in edge_case_rows() if split_words(row[1])
    )


def test_empty_input_keeps_prior_weights(spark):
    model = quality.fit_line_model(
        documents(spark, []), table(spark, "doc_id bigint, label int", [])
    )
    assert model.weights.tolist() == quality.PRIOR_MODEL.weights.tolist()
    assert quality.assess_quality(documents(spark, []), model).isEmpty()
