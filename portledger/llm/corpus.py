"""Shared helpers for corpus operators: document keys, deduplication, and word and array expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Build a row key that sorts by `doc_id` and tolerates null or duplicate IDs. Identical rows get the same key."""
    return struct("doc_id", xxhash64("text").alias("version"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the lexicographically greatest text for each ID."""
    max_text_row = max_by(struct("*"), coalesce("text", lit("")))
    return (
        docs.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a hash-based sample of up to `max_examples` IDs from `labels`."""
    deduplicated_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return deduplicate_by_id(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inlined in a lambda, it would be evaluated per element."""
    return transform(F.array(value), func)[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n) steps, versus O(n^2) for appending."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return bind_once(values, scan)


def map_sliding_windows(
    items: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply `func(a, b, ...)` to each sliding window of `width` items. A shorter array is one null-padded window."""

    def map_windows(array: Column) -> Column:
        first_items = F.slice(array, 1, greatest(size(array) - (width - 1), lit(1)))
        return transform(
            first_items,
            lambda item, i: func(item, *(get(array, i + n) for n in range(1, width))),
        )

    return bind_once(items, map_windows)


def normalized_words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null text yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
