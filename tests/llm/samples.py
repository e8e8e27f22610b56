"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import table

# Column names that the operators use for intermediate or output columns.
CLASHING_NAMES = """
    key row chunk label score kept size offset spans start stop hash pattern shard slot rank arc count words _slice
""".split()


def make_words(seed: int, count: int) -> list[str]:
    """Generate random words that share no shingle with those generated from any other seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefgklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def join_word_runs(*runs: list[str]) -> str:
    return " ".join(word for run in runs for word in run)


def make_paragraphs(seed: int, count: int, words: int = 25) -> str:
    return "\n".join(
        join_word_runs(make_words(1000 * seed + line, words)).capitalize() + "."
        for line in range(count)
    )


def replace_words(words: list[str], *positions: int, mark: str = "x") -> list[str]:
    return [
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: list[str], width: int = 5) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows, adding all `CLASHING_NAMES` columns."""
    docs = table(
        spark,
        "doc_id bigint, text string, source string",
        [(*row, None)[:3] for row in rows],
    )
    return docs.withColumns(
        dict.fromkeys(CLASHING_NAMES, create_map(lit("extra"), lit(1)))
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and blank texts, null IDs, a duplicate row, a duplicate ID and a very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (None, make_paragraphs(90, 2)),
        (None, None),
        *[(903, make_paragraphs(91, 3))] * 2,
        (904, make_paragraphs(92, 2)),
        (904, make_paragraphs(93, 2)),
        (2**62, make_paragraphs(94, 1000, words=60)),
    ]
