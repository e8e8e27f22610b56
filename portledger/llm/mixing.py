"""Mix sources to target weights in fixed-length blocks, using only DataFrame functions.

Each source's words are packed into blocks. Every output shard samples how many of its slots go to each source.
A source's slots, in shard order, read its blocks through a new pseudorandom permutation in every epoch, so no block
repeats until all have been used. Planning uses only word counts; the text is shuffled only in the final step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from portledger.llm.corpus import WORD_PATTERN, bind_once
from portledger.llm.spans import merged, split_keeping_whitespace
from portledger.operators.joins import lookup_join
from portledger.operators.ordered import build_ordered_groups
from portledger.session import get_parallelism
from portledger.workspace import materialize, with_staging

_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The mix has `volume` times the corpus word count, with each source capped at `max_epochs` epochs."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if min(self.volume, self.max_epochs, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(
                "The volume, the epochs and the sizes of blocks and shards must be positive."
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `origin` wraps the source in a struct to make it a null-safe join key."""

    # One row per document: `key`, `origin`, `size`, and its word `offset` within its source.
    documents: DataFrame
    # One row per source: `origin`, `source_size` and `target`.
    sources: DataFrame
    # The spans in each `shard` and `slot`: words `start` to `stop` of a document, in a `block` and `epoch` of its source.
    spans: DataFrame

    def usage(self, blocks: DataFrame | None = None) -> DataFrame:
        """Return each document's `doc_id`, `size`, its source's `source_size` and `target`, words `taken`, and `source`.

        `taken` is computed from `blocks` if provided, and from the plan otherwise.
        """
        planned = self.spans.withColumn("length", col("stop") - col("start"))
        parts = planned if blocks is None else blocks.select(inline("parts"))
        words_taken = parts.groupBy("key", "offset").agg(F.sum("length").alias("taken"))
        joined = lookup_join(self.documents, self.sources, "origin").join(
            words_taken, ["key", "offset"], "left"
        )
        columns = [
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
        ]
        return joined.fillna({"taken": 0}).select(*columns)

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the mix from `docs`: one block per `shard` and `slot`, with its `source`, `doc_ids` and `words`.

        `parts` lists, in order, each document's `key` and `offset` and the `length` of its span. Text is shuffled
        twice, once to join its spans and once to group them into blocks, regardless of how many slots read a block.
        """
        span_cols = ["block", "key", "offset", "start", "stop"]
        distinct_spans = self.spans.groupBy(*span_cols).agg(
            collect_list(struct("shard", "slot")).alias("readers")
        )
        doc_spans = distinct_spans.groupBy("key").agg(
            collect_list(struct(*span_cols, "readers")).alias("spans")
        )
        extracted = _extract_spans(
            docs, doc_spans, regexp_extract_all("row.text", lit(WORD_PATTERN), 0)
        )
        # Join each span's words into one string, which is far smaller to shuffle than an array.
        segment = struct(
            "span.offset", "span.key", array_join("words", " ").alias("text")
        )
        block_segments = (
            extracted.select(
                "row.source", "span.block", "span.readers", segment.alias("piece")
            )
            .repartition("source", "block")
            .select("source", "block", "piece", inline_outer("readers"))
            .groupBy("shard", "slot", "source", "block")
            .agg(sort_array(collect_list("piece")).alias("pieces"))
        )
        parts = zip_with(
            "pieces",
            "runs",
            lambda part, words: part.withField("length", F.size(words)).dropFields(
                "text"
            ),
        )
        return (
            block_segments.withColumn(
                "runs", transform("pieces.text", lambda text: split(text, " "))
            )
            .withColumns(
                {
                    "doc_ids": col("pieces.key.doc_id"),
                    "words": flatten("runs"),
                    "parts": parts,
                }
            )
            .drop("block", "pieces", "runs")
        )

    def excerpts(self, docs: DataFrame) -> DataFrame:
        """Return the mix in the schema of `docs`: one row per epoch and contiguous span, with that span as `text`."""
        merged_spans = merged(collect_list(struct("start", "stop")))
        doc_spans = (
            self.spans.groupBy("key", "offset", "epoch")
            .agg(merged_spans.alias("spans"))
            .select("key", "spans")
        )
        extracted = _extract_spans(
            docs, doc_spans, split_keeping_whitespace("row.text")
        )
        return extracted.select(
            col("row").withField("text", array_join("words", "")).alias("row")
        ).select("row.*")


def mix_sources(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `docs` that samples each source in proportion to `weights` (`source`, `weight`).

    A source is capped at its epoch limit, and the excess is redistributed to the others by weight. Every source
    meets its target to the nearest word: only the last block of an epoch, or of the target, can be partial.

    Text is split on ASCII whitespace; null and blank texts have no words and are never sampled. A null source is
    treated like any other, and sources without a weight are excluded. Every row counts, including duplicates and rows
    with a null `doc_id`. Long texts span multiple blocks, other columns are ignored, and empty input gives an empty
    mix. The plan is deterministic for the same rows and seed, regardless of partitioning.
    """
    documents = _compute_offsets(docs)
    sources = materialize(_compute_source_targets(documents, weights, recipe))
    return MixPlan(documents, sources, _compute_spans(documents, sources, recipe))


def build_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights by repeating `cycle` over the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[source_index % len(cycle)])
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of `size` indexes, seeded by `key` (the swap-or-not shuffle).

    Each round pairs the indexes by reflection and uses a hash to decide whether each pair swaps (Hoang, Morris and
    Rogaway, 2012). It works for any size and needs no lookup table.
    """

    def swap_or_not(current: Column, round_key: Column) -> Column:
        partner = pmod(pmod(round_key, size) - current, size)
        return when(
            xxhash64(round_key, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    round_keys = transform(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), lambda step: xxhash64(key, step)
    )
    return aggregate(round_keys, index.cast("bigint"), swap_or_not)


def _document_key() -> Column:
    return struct(
        "doc_id", xxhash64("source", isnull("source"), "text").alias("version")
    ).alias("key")


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


@with_staging
def _compute_offsets(docs: DataFrame) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(
            _document_key(), struct("source").alias("origin"), word_count.alias("size")
        )
    )
    cumulative = (
        build_ordered_groups(doc_sizes, ["origin"], ["key"])
        .running_sum("end", col("size"))
        .result()
    )
    return cumulative.select(
        "key", "origin", "size", (col("end") - col("size")).alias("offset")
    )


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling, on one row per source.

    Sources saturate in order of their limit-to-weight ratio. For each source, assuming that all earlier ones are
    saturated gives a candidate level (words per unit weight) for the rest. The true level is the maximum of these.
    """
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = documents.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(
        source_weights.where(col("weight") > 0), "origin", "left"
    )
    limit = col("source_size") * recipe.max_epochs
    weight = col("weight")
    running_window = Window.orderBy((limit / weight).asc_nulls_last(), "origin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = F.sum("source_size").over(full_window) * recipe.volume - (
        F.sum(limit).over(running_window) - limit
    )
    weight_left = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    target = least(limit, coalesce(F.max("level").over(full_window) * weight, lit(0.0)))
    return sources.withColumn("level", words_left / weight_left).select(
        "origin", "source_size", target.alias("target")
    )


@with_staging
def _compute_spans(
    documents: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    block_words = recipe.block_words
    offset = col("offset")
    size = col("size")
    block_ids = sequence(
        _int_divide(offset, block_words), _int_divide(offset + size - 1, block_words)
    )
    doc_blocks = documents.where(size > 0).withColumn("block", explode(block_ids))
    block_start = col("block") * block_words - offset
    return (
        doc_blocks.join(
            _assign_slots(sources, recipe).hint("shuffle_hash"), ["origin", "block"]
        )
        .withColumns(
            {
                "start": greatest(block_start, lit(0)),
                "stop": least(block_start + col("room"), size),
            }
        )
        .where(col("start") < col("stop"))
        .select(
            "shard",
            "slot",
            "origin",
            "epoch",
            "block",
            "key",
            "offset",
            "start",
            "stop",
        )
    )


def _assign_slots(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Assign each `shard` and `slot` the `origin`, `epoch` and `block` to read, and its word capacity (`room`)."""
    block_words = recipe.block_words
    size = col("source_size")
    quota = col("quota")
    blocks_per_epoch = _int_divide(size + block_words - 1, block_words)
    full_blocks = _int_divide(size, block_words)
    demands = (
        sources.withColumn("quota", F.round("target").cast("bigint"))
        .where(quota > 0)
        .withColumn(
            "demand",
            _int_divide(quota, size) * blocks_per_epoch
            + _int_divide(quota % size + block_words - 1, block_words),
        )
    )
    counts = materialize(_sample_source_counts(demands, recipe))
    cumulative = (
        build_ordered_groups(counts, ["origin"], ["shard"])
        .running_sum("drawn", col("count"))
        .result()
    )
    draws = cumulative.withColumn(
        "draw", explode(sequence(col("drawn") - col("count"), col("drawn") - 1))
    )

    epoch = _int_divide(col("draw"), blocks_per_epoch)
    position = col("draw") % blocks_per_epoch
    slot_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(recipe.seed), "origin", "draw"), "origin", "draw"
    )
    block = permute_index(
        position, full_blocks, xxhash64(lit(recipe.seed), "origin", epoch)
    )
    return draws.select(
        "shard",
        (row_number().over(slot_window) - 1).alias("slot"),
        "origin",
        epoch.alias("epoch"),
        when(position < full_blocks, block).otherwise(position).alias("block"),
        least(lit(block_words), quota - epoch * size - position * block_words).alias(
            "room"
        ),
    )


def _sample_source_counts(demands: DataFrame, recipe: MixConfig) -> DataFrame:
    """Sample each shard's slot count per source: multinomial counts, conditioned on the totals matching the demands.

    There is one sample index (`ticket`) per block required from a source. Shards draw these without replacement.
    """
    demand = col("demand")
    running_window = Window.orderBy("origin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index_ranges = demands.withColumns(
        {
            "end": F.sum(demand).over(running_window),
            "tickets": F.sum(demand).over(full_window),
        }
    )
    chunks = index_ranges.withColumn(
        "first",
        explode(sequence(col("end") - demand, col("end") - 1, lit(_TICKETS_PER_ROW))),
    ).repartition(get_parallelism(demands.sparkSession), "first")
    sample_indices = sequence(
        "first", least(col("first") + _TICKETS_PER_ROW, "end") - 1
    )
    shard = _int_divide(
        permute_index(col("ticket"), col("tickets"), lit(recipe.seed)),
        recipe.shard_blocks,
    )
    assignments = chunks.withColumn("ticket", explode(sample_indices)).withColumn(
        "shard", shard
    )
    return assignments.groupBy("shard", "origin", "source_size", "quota").count()


def _extract_spans(docs: DataFrame, doc_spans: DataFrame, words: Column) -> DataFrame:
    """Return one record per `span` in `doc_spans`, with its document's `row` and the `words` in that span."""

    def slice_span(array: Column, span: Column) -> Column:
        span_words = F.slice(array, span["start"] + 1, span["stop"] - span["start"])
        return struct(span.alias("span"), span_words.alias("words"))

    # Flat keys let the deduplication and the join share one shuffle. Struct keys that differ in nullability would be
    # cast and shuffled again.
    join_keys = {"id": xxhash64("key.doc_id"), "version": col("key.version")}
    rows = (
        docs.select(_document_key(), struct("*").alias("row"))
        .withColumns(join_keys)
        .drop("key")
        .dropDuplicates(list(join_keys))
    )
    segments = bind_once(
        words, lambda array: transform("spans", lambda span: slice_span(array, span))
    )
    # Null out the text before exploding the segments, or every output row would carry a copy of it.
    row_without_text = col("row").withField("text", lit(None).cast("string"))
    joined = rows.join(doc_spans.withColumns(join_keys).hint("merge"), list(join_keys))
    return joined.select(
        row_without_text.alias("row"), segments.alias("pieces")
    ).select("row", inline_outer("pieces"))
