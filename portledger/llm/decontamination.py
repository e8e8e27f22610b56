"""Detect benchmark items in documents by MinHash containment, using only DataFrame functions.

Fixed-length signatures estimate Jaccard similarity, which is near zero for a sentence in a book even when the book
contains it verbatim. Items and documents are therefore partitioned by shingle count, and sketches are sized per
partition. An item's sketch keeps its k smallest hashes, where k is the number of shingles that the largest item in
its partition may be missing, plus a small margin. A document's sketch is the subset of its hashes that pass a bitset
filter built from all item sketches, and it is compared only with items that a document in its partition is large
enough to contain. A document that contains an item must share a known minimum number of hashes with the item's
sketch, so the search has no false negatives.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    least,
    lit,
    log2,
    sort_array,
    struct,
    xxhash64,
)

from portledger.llm.corpus import (
    document_key,
    with_document_key,
    normalized_words,
    map_sliding_windows,
)
from portledger.llm.sieve import prefilter_by_hash
from portledger.operators.joins import lookup_join
from portledger.workspace import materialize, with_staging

# Test sets include answers such as "A" or "none of the above", which clean documents contain by chance.
MIN_ITEM_WORDS = 8

_PARTITIONS_PER_DOUBLING = 2
# Minimum number of hashes a candidate must share with an item. Requiring several filters out coincidental matches.
_MIN_SHARED_HASHES = 3


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return one row per document and item (`item_id`, `text`) whose containment is at least `threshold`.

    Containment is the fraction of the item's distinct shingles that occur in the document. The output columns are
    `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and `containment`.

    Case and punctuation are ignored. An item shorter than a shingle is treated as a single shingle, and matches every
    document that contains all its words consecutively. Null texts and texts without words match nothing, and long
    texts are not truncated. Rows are deduplicated by id and text, null ids are preserved, and other columns are
    ignored. If either input is empty, the result is empty.
    """
    matches = _find_matches(docs, items, threshold, shingle_words)
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    return matches.select(
        "key.doc_id", "item.item_id", "item_shingles", "shared_shingles", containment
    )


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that contain no item with at least `min_item_words` words.

    Shorter items are ignored. `short_items` lists them, and `find_contamination` still reports where they occur.
    """
    eligible_items = items.where(F.size(normalized_words("text")) >= min_item_words)
    contaminated_keys = _find_matches(
        docs, eligible_items, threshold, shingle_words
    ).select("key")
    return (
        with_document_key(docs)
        .join(contaminated_keys.hint("shuffle_hash"), "key", "left_anti")
        .select("row.*")
    )


def short_items(items: DataFrame, min_item_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """Return the items that have at least one word but are too short for a match to indicate leakage."""
    return items.where(F.size(normalized_words("text")).between(1, min_item_words - 1))


@with_staging
def _find_matches(
    docs: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_containment = Fraction(threshold).limit_denominator(10**6)
    item_sets = materialize(
        items.select("item_id", "text")
        .distinct()
        .select(
            struct("item_id", xxhash64("text").alias("version")).alias("item"),
            least(F.size(normalized_words("text")), lit(shingle_words)).alias("width"),
            array_distinct(_map_ngrams([shingle_words], _join_words)).alias("shingles"),
            sort_array(array_distinct(_map_ngrams([shingle_words], xxhash64))).alias(
                "hashes"
            ),
        )
    )
    widths = sorted(
        width for (width,) in item_sets.select("width").distinct().collect() if width
    ) or [shingle_words]
    shingles = _map_ngrams(widths, _join_words)
    hashes = _map_ngrams(widths, xxhash64)
    keyed_docs = docs.select(document_key().alias("key"), "text")
    candidates = materialize(
        _find_candidates(
            keyed_docs,
            hashes,
            materialize(_build_sketch_index(item_sets, min_containment)),
        )
    )

    candidate_shingles = lookup_join(
        candidates, item_sets.drop("hashes"), "item", "inner"
    ).select(
        "key",
        "item",
        F.size("shingles").cast("bigint").alias("item_shingles"),
        explode("shingles").alias("shingle"),
    )
    # Aggregate per document so that its text is shuffled and shingled only once, however many items it contains.
    shingles_by_doc = (
        candidate_shingles.groupBy("key")
        .agg(collect_set("shingle").alias("wanted"))
        .hint("shuffle_hash")
    )
    candidate_docs = prefilter_by_hash(
        keyed_docs, xxhash64("key"), candidates.select(xxhash64("key").alias("hash"))
    ).join(shingles_by_doc, "key")
    matched_shingles = candidate_docs.select(
        "key", explode(array_intersect(shingles, "wanted")).alias("shingle")
    )
    return (
        candidate_shingles.join(matched_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "item_shingles")
        .agg(count("*").alias("shared_shingles"))
        .where(
            col("shared_shingles")
            >= _min_required_shingles(col("item_shingles"), min_containment)
        )
    )


def _map_ngrams(widths: list[int], ngram_fn: Callable[..., Column]) -> Column:
    """Apply `ngram_fn(a, b, ...)` to every word n-gram of `text`, for each n in `widths`."""
    ngram_arrays = [
        map_sliding_windows(normalized_words("text"), width, ngram_fn)
        for width in widths
    ]
    return concat(*ngram_arrays) if len(ngram_arrays) > 1 else ngram_arrays[0]


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _min_required_shingles(size: Column, min_containment: Fraction) -> Column:
    """Return how many of an item's `size` shingles must match to reach `min_containment`."""
    return ceil(
        size.cast("bigint") * min_containment.numerator / min_containment.denominator
    )


def _size_partition(size: Column) -> Column:
    """Return the partition for a set of `size` elements, identified by its upper size bound."""
    return ceil(
        F.pow(2, ceil(log2(size) * _PARTITIONS_PER_DOUBLING) / _PARTITIONS_PER_DOUBLING)
    )


def _build_sketch_index(item_sets: DataFrame, min_containment: Fraction) -> DataFrame:
    """Build an inverted index with one row per `hash` in each item's sketch.

    To contain the item, a document needs at least `votes` of the sketch's hashes and at least `room` shingles.
    """
    size = F.size("hashes")
    max_size = _size_partition(size)
    min_doc_size = _min_required_shingles(size, min_containment)
    sketch = F.slice(
        "hashes",
        1,
        max_size
        - _min_required_shingles(max_size, min_containment)
        + _MIN_SHARED_HASHES,
    )
    min_matches = (F.size(sketch) - (size - min_doc_size)).alias("votes")
    return item_sets.where(size > 0).select(
        "item", min_matches, min_doc_size.alias("room"), explode(sketch).alias("hash")
    )


def _find_candidates(
    keyed_docs: DataFrame, hashes: Column, index: DataFrame
) -> DataFrame:
    doc_hashes = (
        keyed_docs.select("key", hashes.alias("hashes"))
        .withColumn("partition", _size_partition(F.size("hashes")))
        .select("key", "partition", explode_outer("hashes").alias("hash"))
    )
    sketches = materialize(
        prefilter_by_hash(doc_hashes, col("hash"), index.select("hash"))
    )
    return (
        lookup_join(sketches, index, "hash", "inner")
        .where(col("partition") >= col("room"))
        .groupBy("key", "item", "votes")
        .agg(count_distinct("hash").alias("shared"))
        .where(col("shared") >= col("votes"))
        .select("key", "item")
    )
