"""Corpus-wide deduplication of consecutive lines, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from portledger.llm.corpus import document_key, map_sliding_windows
from portledger.llm.spans import merged, remove_spans
from portledger.operators.joins import lookup_join
from portledger.workspace import materialize, with_staging

_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and `removed` line spans.

    A window is `window_lines` consecutive lines, compared after trimming whitespace and skipping blank lines. Its
    first occurrence, ordered by `doc_id` and then position, causes no removal. Every line covered by a later
    occurrence is removed, even within the same document, along with the blank lines inside that occurrence.

    A null text stays null and has no lines. A null `doc_id` sorts first. Rows with the same ID and text count as one
    document and get the same result; rows that share only an ID are ordered by a hash. Long texts are not
    truncated, other columns are ignored, and empty input gives empty output.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    texts = docs.select(document_key().alias("key"), "text")
    lines = split("text", "\n")
    deduplicated_text = array_join(remove_spans(lines, col("removed")), "\n")
    return texts.join(
        _find_duplicate_spans(texts, window_lines).hint("shuffle_hash"), "key", "left"
    ).select(
        "key.doc_id",
        when(col("removed").isNull(), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
        coalesce("removed", array()).alias("removed"),
    )


@with_staging
def _find_duplicate_spans(texts: DataFrame, window_lines: int) -> DataFrame:
    exploded_df = texts.select(
        "key", inline(_hash_line_windows(col("text"), window_lines))
    )
    windows_df = materialize(exploded_df.where(col("stop").isNotNull()))
    location = struct("key", "start")
    duplicates_df = (
        windows_df.groupBy("hash", "check")
        .agg(F.min(location).alias("first"), count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )
    return (
        lookup_join(windows_df, duplicates_df, ["hash", "check"], "inner")
        .where(location != col("first"))
        .groupBy("key")
        .agg(merged(collect_set(struct("start", "stop"))).alias("removed"))
    )


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each window's span and two hashes, since a 64-bit hash alone would collide across 10^11 windows."""

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(_TRIM_CHARS)).alias("text")
        )

    def hash_window(*lines: Column) -> Column:
        texts = [line["text"] for line in lines]
        return struct(
            lines[0]["number"].alias("start"),
            (lines[-1]["number"] + 1).alias("stop"),
            xxhash64(*texts).alias("hash"),
            F.hash(*texts).alias("check"),
        )

    non_blank_lines = F.filter(
        transform(split(text, "\n"), trim_and_number), lambda line: line["text"] != ""
    )
    return map_sliding_windows(non_blank_lines, window_lines, hash_window)
