"""Pipeline stages that wrap the operators. Each takes a Spark session, the input documents and the data directory."""

import os
import warnings
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from portledger.llm import decontamination, jaccard, mixing, quality, token_files
from portledger.llm.chain_crf import ChainCrf
from portledger.session import repartition_if_small
from portledger.sources.tables import read_as_stored
from portledger.workspace import new_scratch_path, with_staging

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Apply `stages` in order to the documents in `data_dir`.

    Each stage's output is written as Parquet, read by the next stage, and deleted once that stage has written its own.
    """

    @with_staging
    def apply_stages(docs: DataFrame, num_stages: int) -> DataFrame:
        return stages[num_stages - 1](
            spark,
            apply_stages(docs, num_stages - 1) if num_stages > 1 else docs,
            data_dir,
        )

    return apply_stages(read_as_stored(spark, data_dir, "documents"), len(stages))


def train_line_model(
    spark: SparkSession, data_dir: str, **sample_options: int
) -> ChainCrf:
    """Train the line model on a sample of the documents and quality labels in `data_dir`."""
    labels = read_as_stored(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    return quality.fit_line_model(
        read_as_stored(spark, data_dir, "documents"), labels, **sample_options
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or mostly boilerplate, based on their full text.

    Other rows are kept with all their columns, including duplicates and null IDs. Empty input yields empty output.
    """
    return quality.remove_low_quality(
        repartition_if_small(docs, "doc_id"), train_line_model(spark, data_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, with all its columns, comparing full texts.

    Among rows that share a `doc_id`, one with the maximum `text` value is kept. Rows with a null ID or a null or empty
    text never match and are kept. Empty input yields empty output.
    """
    return jaccard.remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text contains an item from the benchmark in `data_dir`.

    Items too short to indicate contamination are skipped with a warning. Each row is checked independently, including
    duplicates and null IDs; null and empty texts are kept. All columns are preserved, and empty input yields empty output.
    """
    benchmark_items = read_as_stored(spark, data_dir, "benchmark")
    if num_short_items := decontamination.short_items(benchmark_items).count():
        warnings.warn(
            f"{num_short_items} benchmark items are too short to drop documents; see short_items.",
            stacklevel=2,
        )
    return decontamination.remove_contaminated(docs, benchmark_items)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight. A document appears once per epoch, truncated if partly sampled, or not at all.

    Rows keep their `doc_id` and other columns, so every token can be traced to its document. Duplicate rows and rows
    with a null ID or source are all included, and a long text spans multiple blocks. Null and empty texts are never
    sampled. Empty input yields empty output.
    """
    return refresh_char_counts(
        mixing.mix_sources(
            docs, mixing.build_cyclic_weights(docs, WEIGHT_CYCLE)
        ).excerpts(docs)
    )


def encode_tokens(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize every row into token files at `output` and return per-document metadata read back from them.

    Texts are not truncated, and a null or empty text encodes to just `end_id`. Duplicate rows and rows with a null ID
    are all written. Other columns are ignored, and empty input yields empty output.

    The default tokenizer is loaded from the directory set in the `TOKENIZER_DIR` environment variable.
    """
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_file or str(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    token_files.write_token_files(docs, output_dir, tokenizer_file, end_id)
    return token_files.describe_documents(spark, output_dir)


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column from `text`, if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
