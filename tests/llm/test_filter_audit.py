import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from portledger.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filter_orders,
    evaluate_standard_filters,
)
from tests.llm.samples import documents, edge_case_rows, make_words, join_word_runs
from tests.support import collect_rows, table, sort_rows


def reference_filter_audit(rows: list[tuple], names: str) -> list[tuple]:
    """Compute the expected audit by applying every filter order to `(part, failed_filters, is_marked)` rows."""
    steps, removal_totals = [], Counter()
    for part in {row[0] for row in rows}:
        part_rows = [row[1:] for row in rows if row[0] == part]
        for order in permutations(names):
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed = [marked for failed, marked in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[0]]
                failing = [failed for failed, _ in part_rows if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count(name),
                    removed.count(True),
                )
                steps.append((name, part, "".join(order), step, *counts))
                removal_totals[part, name] += len(removed)
    return [(*row, removal_totals[row[0], name], name) for name, *row in steps]


def failures(results_df) -> list[tuple]:
    return [
        (row["doc_id"], "".join(name for name in STANDARD_FILTERS if row[name]))
        for row in results_df.collect()
    ]


@pytest.mark.parametrize("names", ["ABCDE", "XY", "Z"])
def test_audit_matches_brute_force_over_all_filter_orders(spark, names):
    rng = random.Random(4)
    filter_results = [
        (
            part,
            rng.choice([True, False, None]),
            *rng.choices([True, False, False, None], k=len(names)),
        )
        for part in ["hot"] * 200 + ["", None] * 20 + ["alone"]
    ]
    schema = ", ".join(
        ["part string", "marked boolean", *(f"{name} boolean" for name in names)]
    )
    clashing_columns = dict.fromkeys(
        ["mask", "weights", "steps", "kept", "rows"], lit(7)
    )
    audit_df = audit_filter_orders(
        table(spark, schema, filter_results).withColumns(clashing_columns),
        names,
        {"lost": col("marked")},
    )
    rows = [
        (part, "".join(n for n, fails in zip(names, flags) if fails), marked)
        for part, marked, *flags in filter_results
    ]
    assert sort_rows(collect_rows(audit_df)) == sort_rows(
        reference_filter_audit(rows, names)
    )


def test_standard_filters_at_boundary_values(spark):
    words = [f"w{n:03}" for n in range(200)]
    base_text = join_word_runs(words) + "🙂"
    cases = [
        (base_text, ""),
        (join_word_runs(words[1:]) + " more", "A"),
        (join_word_runs(words[:100] * 2), ""),
        (join_word_runs(words[:99] * 2, words[:2]), "B"),
        (join_word_runs(words[:99] * 2, ["W000"] * 2), ""),
        (base_text.replace("w", "W", 30).replace("w", "É"), ""),
        (base_text.replace("w", "W", 31), "C"),
        *[(base_text + symbol, "D") for symbol in "#$%&*|"],
        (base_text + " ", ""),
        (base_text, "E"),
        ("NO NO NO NO NO #", "ABCD"),
        ("NO NO NO NO NO #", "ABCDE"),
    ]
    docs = documents(
        spark, [(n, text, f"part{n}") for n, (text, _) in enumerate(cases)]
    )
    assert sorted(failures(evaluate_standard_filters(docs, "source"))) == [
        (n, failed) for n, (_, failed) in enumerate(cases)
    ]


def test_handles_edge_case_rows_and_many_duplicates(spark, no_broadcast):
    duplicate_text = join_word_runs(make_words(1, 200))
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (None, duplicate_text),
            *[(n, duplicate_text) for n in range(300)],
        ],
    )
    results_df = evaluate_standard_filters(docs, "source")
    edge_case_failures = [
        (doc_id, {901: "AE", 2**62: ""}.get(doc_id, "A"))
        for doc_id, _ in edge_case_rows()
    ]
    assert sort_rows(failures(results_df)) == sort_rows(
        [*edge_case_failures, (None, ""), (0, ""), *[(n, "E") for n in range(1, 300)]]
    )
    assert set(
        collect_rows(
            audit_filter_orders(results_df, STANDARD_FILTERS).where("step = 5"),
            "part",
            "kept",
        )
    ) == {("", 3)}


def test_handles_empty_input(spark):
    assert audit_filter_orders(
        evaluate_standard_filters(documents(spark, []), "source"), STANDARD_FILTERS
    ).isEmpty()


@pytest.mark.parametrize("names", ["", "AA", "ABCDEFG"])
def test_rejects_invalid_filter_lists(spark, names):
    with pytest.raises(ValueError):
        audit_filter_orders(documents(spark, []), names)
