"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from portledger.llm import randomness
from portledger.llm.secret_scan import (
    SecretScanConfig,
    compute_fdr_cutoffs,
    find_secrets,
    redact_secrets,
)
from tests.llm.samples import documents, edge_case_rows, make_paragraphs
from tests.support import collect_rows, table, sort_rows

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NON_SECRET_TOKENS = """
    internationalizations Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
    MAXIMUM_NUMBER_OF_OPEN_FILES usr/local/share/applications/defaults a-well-known-and-long-page-title
    abcdefghijklmnopqrstuvwxyz0123456789 ABABABABABABABAB12121212 31415926535897932384 XXXXXXXXXXXXXXXXXXXXXXXX
    ------------------------ getElementsByTagNameAndClass
""".split()


def random_token(encoding: str, length: int, seed: int) -> str:
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding][1], k=length)
    )


def reference_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(collect_rows(find_secrets(documents(spark, list(enumerate(texts))))))
    return [list(map(tuple, spans)) for _, spans in rows]


def battery_on(spark, tokens: list[str]) -> list:
    df = table(spark, "token string", [(token,) for token in tokens])
    df = df.withColumn("encoding", randomness.detect_encoding(col("token")))
    df = df.withColumn(
        "tests", randomness.run_randomness_tests(col("token"), col("encoding"))
    )
    return df.withColumn("p", randomness.combine_p_values(col("tests"))).collect()


def test_pattern_spans_match_reference_regex_search(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "Paſsword",
        "API_KEY",
        "apikey",
        "secret",
        ":",
        " = ",
        "='",
        '"',
        " ",
        "\n",
        "🙂é",
        "AKIA",
    ]
    fragments += ["A1B2C3D4", "0123456789ab", "x.y"]
    texts = [
        "secret: token: abcdefg",
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == list(map(reference_secret_spans, texts)) and not actual[0]
    assert min(Counter(kind for spans in actual for kind, *_ in spans).values()) > 2


def test_detects_narrowest_encoding(spark):
    tokens = {
        name: alphabet for name, (_, alphabet) in randomness.ENCODINGS.items()
    } | {None: "a/b-c"}
    df = table(
        spark,
        "token string",
        [(token,) for token in [*tokens.values(), "facade", "2024"]],
    )
    assert collect_rows(df.select(randomness.detect_encoding(col("token")))) == [
        (n,) for n in [*tokens, "base62", "base62"]
    ]


def test_runs_and_serial_correlation_p_values_match_reference(spark):
    for row in battery_on(
        spark,
        [*NON_SECRET_TOKENS, *(random_token("base64", 20 + n, n) for n in range(20))],
    ):
        alphabet = randomness.ENCODINGS[row["encoding"]][1]
        products = [
            a * b
            for a, b in pairwise(
                alphabet.index(s) - (len(alphabet) - 1) / 2 for s in row["token"]
            )
        ]
        runs = max(
            abs(2 * sum(product < 0 for product in products) - len(products)) - 1, 0
        )
        serial = abs(sum(products)) * 12 / (len(alphabet) ** 2 - 1)
        expected = [
            math.erfc(score / math.sqrt(2 * len(products))) for score in (runs, serial)
        ]
        assert [row["tests"]["runs"], row["tests"]["serial"]] == pytest.approx(
            expected, rel=0.004
        )


@pytest.mark.parametrize(
    ("encoding", "length"), [("HEX", 32), ("base64", 24), ("BASE32", 200)]
)
def test_p_values_are_calibrated_on_random_tokens(spark, encoding, length):
    rows = battery_on(
        spark, [random_token(encoding, length, seed) for seed in range(3000)]
    )
    for name in ("symbols", "classes", "runs", "serial"):
        assert (
            0.02 < sum(row["tests"][name] <= 0.05 for row in rows) / len(rows) < 0.08
        ), name
    assert sum(row["p"] <= 0.01 for row in rows) / len(rows) < 0.016


def test_fdr_cutoffs_match_benjamini_hochberg_per_family(spark):
    rng = random.Random(1)
    families = {
        "mixed": [round(rng.random() ** (1 + n % 2 * 9), 4) for n in range(3000)],
        "clear": [0.009] * 3,
    }
    rows = [
        (family, p, n)
        for family, values in (families | {"random": [0.5]}).items()
        for n, p in enumerate(values)
    ]
    duplicates = [("mixed", 0.0, -1)] * 5000
    families["mixed"].append(0.0)
    expected = {
        family: max(
            p
            for rank, p in enumerate(sorted(values), 1)
            if p * len(values) <= 0.01 * rank
        )
        for family, values in families.items()
    }
    assert (
        compute_fdr_cutoffs(
            table(spark, "family string, p double, token bigint", rows + duplicates),
            SecretScanConfig(),
        )
        == expected
    )


def test_detects_standalone_keys_and_ignores_non_secret_tokens(spark):
    encodings = [name for name in randomness.ENCODINGS if name != "hex"]
    keys = [
        random_token(encodings[seed % 8], 24 + seed % 41, seed) for seed in range(400)
    ]
    actual = collect_secret_spans(
        spark, [f"Né 🙂 {token}." for token in NON_SECRET_TOKENS + keys]
    )
    assert not any(actual[: len(NON_SECRET_TOKENS)])
    assert (
        sum(
            spans == [("random", 5, 5 + len(key))]
            for key, spans in zip(keys, actual[len(NON_SECRET_TOKENS) :])
        )
        >= 392
    )


def test_detects_prefixed_key_and_does_not_report_pattern_match_as_random(spark):
    key = random_token("base62", 32, 1)
    digest = random_token("hex", 40, 1)
    assert collect_secret_spans(
        spark, [f"services/incoming-hooks/{key}", f'token = "{digest}"']
    ) == [
        [("random", 24, 56)],
        [("assign", 9, 49), ("hex", 9, 49)],
    ]


def test_redaction_replaces_only_secrets(spark):
    text = f'🙂 token = "{random_token("hex", 40, 1)}"\n{random_token("base64", 44, 2)}'
    docs = documents(spark, [*edge_case_rows(), (1, text)])
    redacted_df = redact_secrets(docs)
    expected = [*edge_case_rows(), (1, '🙂 token = "<secret>"\n<secret>')]
    assert (
        sort_rows(collect_rows(redacted_df, "doc_id", "text")) == sort_rows(expected)
        and redacted_df.dtypes == docs.dtypes
    )


def test_handles_edge_case_rows_and_long_text_with_many_secrets(spark):
    long_text = make_paragraphs(1, 100) + "".join(
        f"\npasswd={n:06}" for n in range(30_000)
    )
    rows = [*edge_case_rows(), (1, long_text), *[(None, "secret=abcdef")] * 2]
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in collect_rows(find_secrets(documents(spark, rows)))
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )


def test_handles_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
