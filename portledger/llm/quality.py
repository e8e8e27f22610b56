"""Document quality filtering with a conditional random field (CRF) that labels lines as content or boilerplate."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from portledger.llm.chain_crf import ChainCrf
from portledger.llm.corpus import sample_labelled_docs
from portledger.llm.line_features import LineStats, compute_line_stats
from portledger.llm.sequences import RaggedArray, slice_by_bytes, concat_ranges

# Feature weights before training, which adjusts them. Positive weights favour labelling a line as content.
PRIOR_WEIGHTS = {
    "constant": 2.5,
    "short": -1.0,
    "unpunctuated": -1.0,
    "symbols": -6.0,
    "exclamations": -3.0,
    "capitals": -4.0,
    "digits": -4.0,
    "stutter": -6.0,
    "repeats": -2.0,
    "duplicate": -5.0,
    "notice": -5.0,
}
PRIOR_MODEL = ChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.0, -0.5], [-0.5, 0.0]])
)

_CHAIN_LINES = 16
_BATCH_BYTES = 2**20
_ASSESSMENT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<bigint>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for a text's word count, percentage of repeated words, and fraction of words in content lines."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000, run_lines: int = 4
) -> ChainCrf:
    """Fit the line model on `run_lines` consecutive lines from each of at most `max_examples` labelled documents.

    A document's `label` is 1 (good) or 0 (bad). Its lines inherit the label, except that duplicate lines and legal
    notices are never content. Each run starts at a random line of the full text. Runs from different documents are
    concatenated into chains so that the model sees label transitions, and the last chain is padded with lines from
    the first. Null labels are skipped. Returns `PRIOR_MODEL` if there are no training examples.
    """
    sample_df = sample_labelled_docs(
        docs, labels.dropna(subset=["label"]), max_examples
    )
    training_df = sample_df.select(
        xxhash64("doc_id").alias("draw"), "text", (col("label") > 0).alias("good")
    )
    examples = training_df.mapInArrow(
        lambda batches: _sample_line_runs(batches, run_lines),
        "draw bigint, lines binary",
    ).toArrow()
    lines = RaggedArray.unpack(
        examples.sort_by("draw")["lines"], np.float64
    ).values.reshape(-1, len(PRIOR_WEIGHTS) + 1)
    chains = np.resize(
        lines, (math.ceil(len(lines) / _CHAIN_LINES), _CHAIN_LINES, lines.shape[1])
    )
    return PRIOR_MODEL.refitted(
        np.ascontiguousarray(chains[:, :, :-1]), chains[:, :, -1] > 0
    )


def assess_quality(
    docs: DataFrame, model: ChainCrf = PRIOR_MODEL, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `boilerplate_lines` (line numbers) and `kept` flag.

    `n_words` counts words delimited by ASCII whitespace, and `word_chars` counts their code points. `n_symbols`
    counts `#*$%&|<>`, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words`
    counts words in eight-word windows that occur more than once. `base_failed` flags too few words or too many
    repeats. Any other text is kept if `content_share`, the fraction of its words in content lines, meets the minimum.

    Null and empty texts have no words and fail. Long texts are not truncated. Rows are assessed independently,
    including duplicates and rows with a null ID. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", _assessment_column(model, rules).alias("assessment")
    ).select("doc_id", "assessment.*")


def remove_low_quality(
    docs: DataFrame, model: ChainCrf = PRIOR_MODEL, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, unchanged and without a shuffle."""
    return docs.where(_assessment_column(model, rules)["kept"])


def _assessment_column(model: ChainCrf, rules: QualityRules) -> Column:
    @arrow_udf(_ASSESSMENT_SCHEMA)
    def assess_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _assess_batch(texts[row_slice], model, rules)
                for row_slice in slice_by_bytes(texts, _BATCH_BYTES)
            ]
        )

    return assess_texts("text")


def _assess_batch(texts: pa.Array, model: ChainCrf, rules: QualityRules) -> pa.Array:
    line_stats = compute_line_stats(texts)
    is_content = model.decode(
        _build_feature_matrix(line_stats), line_stats.numbers.bounds
    )
    sum_per_text = line_stats.numbers.sums
    word_counts = sum_per_text(line_stats.words)
    repeat_counts = sum_per_text(line_stats.repeat_words)
    base_failed = (word_counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * word_counts
    )
    content_share = sum_per_text(line_stats.words * is_content) / np.maximum(
        word_counts, 1
    )
    fields = {
        "n_words": word_counts,
        "word_chars": sum_per_text(line_stats.word_chars),
        "n_symbols": sum_per_text(line_stats.symbols),
        "n_dup_lines": sum_per_text(line_stats.duplicate),
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": line_stats.numbers.where(~is_content).as_lists(np.int64),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_feature_matrix(line_stats: LineStats) -> np.ndarray:
    return np.column_stack([line_stats.features[name] for name in PRIOR_WEIGHTS])


def _sample_line_runs(
    batches: Iterator[pa.RecordBatch], run_lines: int
) -> Iterator[pa.RecordBatch]:
    """Yield the features and labels of up to `run_lines` consecutive lines from a random offset in each document."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES)
    ):
        line_stats = compute_line_stats(docs["text"])
        is_good = docs["good"].to_numpy(zero_copy_only=False)[line_stats.numbers.owners]
        examples = np.column_stack(
            [
                _build_feature_matrix(line_stats),
                is_good & ~line_stats.duplicate & ~line_stats.features["notice"],
            ]
        )
        lengths = np.minimum(line_stats.numbers.lengths, run_lines)
        starts = line_stats.numbers.bounds[:-1] + docs["draw"].to_numpy() % (
            line_stats.numbers.lengths - lengths + 1
        )
        runs = RaggedArray.of_lengths(
            examples[concat_ranges(starts, lengths)].ravel(),
            lengths * examples.shape[1],
        )
        yield pa.record_batch({"draw": docs["draw"], "lines": runs.pack()})
