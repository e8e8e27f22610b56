import random

from portledger.llm.repeated_lines import remove_repeated_lines
from tests.llm.samples import documents, edge_case_rows
from tests.support import collect_rows, sort_rows


def reference_deduplicate_lines(rows: list[tuple]) -> list[tuple]:
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for (first, a), (_, b), (last, c) in zip(
            non_blank, non_blank[1:], non_blank[2:]
        ):
            removed.update(range(first, last + 1) if (a, b, c) in seen else ())
            seen.add((a, b, c))
        cleaned.append(
            (
                doc_id,
                "\n".join(
                    line for index, line in enumerate(lines) if index not in removed
                ),
            )
        )
    return cleaned


def test_merges_and_removes_duplicate_windows_after_first_occurrence(spark):
    rows = [
        (2, "x\na\n b\r\n\nc\nd\ny\nb\nc\nd\n"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "a\nb\nc"),
    ]
    assert sorted(collect_rows(remove_repeated_lines(documents(spark, rows)))) == [
        (1, "a\nb\nc\nd", 4, []),
        (2, "x\ny\n", 11, [(1, 6), (7, 10)]),
        (3, "a\nb\nz\nc\nd", 5, []),
        (4, "", 3, [(0, 3)]),
    ]


def test_matches_sequential_reference_on_random_input(spark, no_broadcast):
    rng = random.Random(2)
    lines = ["a", "a", "a", "b", " b", "ab", "c", "d", "e", "f", "", " "]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for n in rng.sample(range(999), 150)
    ]
    assert sorted(
        collect_rows(remove_repeated_lines(documents(spark, rows)), "doc_id", "text")
    ) == reference_deduplicate_lines(rows)


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (None, "a\nb\nc")]
    cleaned_df = remove_repeated_lines(
        documents(spark, [*rows, (0, "a\nb\nc"), (1, "z\n" * 50_000)])
    )
    assert sort_rows(collect_rows(cleaned_df, "doc_id", "text")) == sort_rows(
        [*rows, (0, ""), (1, "z\n")]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
