"""Toxicity scoring with weak supervision (Ratner et al., 2017).

Labeling functions (LFs) based on lexicons and regexes vote on every document. A label model estimates each LF's
reliability from their agreement and converts the votes into probabilistic labels. A logistic regression on words and
stems is trained on those labels, so it generalizes to terms that no LF covers.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_min,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    map_from_arrays,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from portledger.llm.corpus import (
    sample_labelled_docs,
    normalized_words,
    map_sliding_windows,
    bind_once,
)
from portledger.llm.fitting import minimize, sigmoid
from portledger.llm.label_model import LabelModel, fit_label_model
from portledger.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunction,
    build_term_array,
)
from portledger.session import repartition_if_small
from portledger.workspace import staging_scope, with_staging

# Caps the number of distinct vote patterns used to fit the label model at about four million.
MAX_LABELING_FUNCTIONS = 22
STEM_LENGTH = 5

# Mined lexicon tiers: (name, minimum log-likelihood ratio, number of LFs the tier is split into).
_MINED_TIERS = (("firm", 12.0, 3), ("likely", 8.0, 2))
# A discriminative term must raise the toxicity rate at least this fraction of the way from the base rate to 1.
_MIN_LIFT = 2 / 3
# Among thousands of terms, some reach a ratio up to the significance threshold by chance, so terms between these
# two thresholds are strongly regularized.
_MIN_LOG_LIKELIHOOD_RATIO = 3.0
_SIGNIFICANT_LOG_LIKELIHOOD_RATIO = 8.0
_PRIOR_BIAS = -3.0
_PRIOR_STRENGTH = 0.1
_UNCERTAIN_PRIOR_STRENGTH = 3.0
# Weight of the label model's posterior, in documents, when averaged with labelled documents that have the same votes.
_LABEL_MODEL_PSEUDO_COUNT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier whose logit is `bias` plus the `weights` of a text's terms and matched patterns."""

    bias: float
    weights: Mapping[str, float]
    voters: Sequence[LabelingFunction]
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores like text with no known terms."""
        weights = build_term_array(map(repr, self.weights.values())).cast(
            "array<double>"
        )
        weight_map = map_from_arrays(build_term_array(self.weights), weights)
        terms = _extract_terms(
            text, like=[*self.weights, *_get_vocabulary(self.voters)]
        )
        features = _extract_features(terms, text, list(self.weights), self.voters)
        return 1 / (
            1
            + exp(
                -aggregate(
                    features,
                    lit(self.bias),
                    lambda acc, feature: acc + weight_map[feature],
                )
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs`. `labels` (`doc_id`, `label`: 1 for toxic, else 0) may be partial or empty.

    The label model is fitted on the votes for all documents. Lexicons are mined from at most `max_examples` labelled
    documents, and the classifier is fitted on those plus at most as many unlabelled ones, using every discriminative
    term as a feature. The prior for an LF's terms is the weight that the label model estimated for that LF's votes.
    Null labels are treated as unlabelled.
    """
    if len(lfs) + sum(num_lfs for *_, num_lfs in _MINED_TIERS) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"With the mined ones, there can be at most {MAX_LABELING_FUNCTIONS} voters."
        )
    with staging_scope(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_examples)
        labelled = examples.where(col("label").isNotNull())
        all_lfs = [
            *lfs,
            *_mine_labeling_functions(_find_discriminative_terms(labelled)),
        ]
        label_model, posteriors = _fit_label_model_on_votes(docs, labelled, all_lfs)
        weakly_labelled = (
            examples.select("*", _encode_votes(col("terms"), col("text"), all_lfs))
            .join(broadcast(posteriors), "ballot", "left")
            .withColumn("label", coalesce("label", "posterior"))
        )
        priors = _build_feature_priors(
            _find_discriminative_terms(weakly_labelled), lfs, label_model
        )
        return ToxicityModel(
            *_fit_classifier(weakly_labelled, priors, all_lfs), all_lfs, label_model
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `predicted` (1 if the score is at least 0.5) for each row.

    The score depends only on the text, which is not truncated. Null and empty texts, null IDs and duplicate rows are
    all scored. Other columns are ignored, and empty input yields empty output.
    """
    scored = repartition_if_small(docs, "doc_id").select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _extract_terms(text: Column, like: Sequence[str] | None = None) -> Column:
    """Return the distinct words of a text, plus the stems of longer words, marked with a trailing dash.

    If `like` is given, only words that share a stem-length prefix with one of its terms are kept. This prefilter
    never drops those terms and rejects nearly every other word with a single lookup.
    """

    def add_stems(words: Column) -> Column:
        long_words = F.filter(words, lambda word: length(word) > STEM_LENGTH)
        stems = transform(
            long_words, lambda word: concat(substring(word, 1, STEM_LENGTH), lit("-"))
        )
        return array_union(words, stems)

    words = normalized_words(text)
    if like is not None:
        prefixes = sorted({term[:STEM_LENGTH] for term in like})
        words = F.filter(
            words, lambda word: substring(word, 1, STEM_LENGTH).isin(*prefixes)
        )
    return bind_once(array_distinct(words), add_stems)


def _get_vocabulary(lfs: Sequence[LabelingFunction]) -> list[str]:
    return [term for lf in lfs for term in lf.terms]


def _filter_terms(terms: Column, vocabulary: Sequence[str]) -> Column:
    return F.filter(terms, lambda term: term.isin(*dict.fromkeys(vocabulary)))


def _encode_votes(
    terms: Column, text: Column, lfs: Sequence[LabelingFunction]
) -> Column:
    """Encode the votes on a text as a bitmask with one bit per LF."""

    def to_bitmask(matched_terms: Column) -> Column:
        return sum(
            (
                lf.votes(matched_terms, text).cast("int") * 2**i
                for i, lf in enumerate(lfs)
            ),
            lit(0),
        )

    return bind_once(_filter_terms(terms, _get_vocabulary(lfs)), to_bitmask).alias(
        "ballot"
    )


def _get_pattern_feature_name(lf: LabelingFunction) -> str:
    return f"<{lf.name}>"


def _extract_features(
    terms: Column,
    text: Column,
    feature_names: Sequence[str],
    lfs: Sequence[LabelingFunction],
) -> Column:
    """Return a text's active features: its terms that are in `feature_names` and the names of the patterns it matches."""
    pattern_lfs = [lf for lf in lfs if lf.pattern]

    def add_pattern_features(matched_terms: Column) -> Column:
        pattern_features = (
            when(lf.votes(matched_terms, text), _get_pattern_feature_name(lf))
            for lf in pattern_lfs
        )
        return concat(matched_terms, array(*pattern_features).cast("array<string>"))

    trigger_terms = [
        term for lf in pattern_lfs for term in lf.terms if term not in feature_names
    ]
    matches = array_compact(
        bind_once(
            _filter_terms(terms, [*feature_names, *trigger_terms]), add_pattern_features
        )
    )
    return sort_array(array_except(matches, build_term_array(trigger_terms)))


@with_staging
def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample `text`, `terms` and `label`, dropping near-duplicates, whose words would otherwise all look predictive."""
    known_labels = labels.select(
        "doc_id", (col("label") > 0).cast("double").alias("label")
    ).dropna()
    unlabelled = (
        docs.select("doc_id")
        .join(known_labels, "doc_id", "left_anti")
        .withColumn("label", lit(None).cast("double"))
    )
    sample = sample_labelled_docs(docs, known_labels, max_examples).union(
        sample_labelled_docs(docs, unlabelled, max_examples)
    )
    minhash = array_min(map_sliding_windows(normalized_words("text"), 5, xxhash64))
    deduplicated = (
        sample.withColumn("family", minhash)
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
    )
    return deduplicated.select(
        "text", _extract_terms(col("text")).alias("terms"), "label"
    )


def _find_discriminative_terms(examples: DataFrame) -> dict[str, float]:
    """Map each term that occurs mostly in toxic examples to its log-likelihood ratio against the base rate."""
    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return {}
    by_term = examples.select(explode("terms").alias("term"), "label").groupBy("term")
    toxic_rate = col("share")
    kl_divergence = toxic_rate * log(toxic_rate / base_rate) + coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    return dict(
        by_term.agg(count("*").alias("examples"), avg("label").alias("share"))
        .where(toxic_rate >= base_rate + _MIN_LIFT * (1 - base_rate))
        .select("term", F.round(col("examples") * kl_divergence, 6).alias("evidence"))
        .where(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(desc("evidence"), "term")
        .collect()
    )


def _mine_labeling_functions(
    term_ratios: Mapping[str, float],
) -> list[LabelingFunction]:
    lfs, max_ratio = [], math.inf
    for tier, min_ratio, num_lfs in _MINED_TIERS:
        terms = tuple(
            term
            for term, ratio in term_ratios.items()
            if min_ratio <= ratio < max_ratio
        )
        lfs += [
            LabelingFunction(f"{tier} terms {i + 1}", terms[i::num_lfs])
            for i in range(min(num_lfs, len(terms)))
        ]
        max_ratio = min_ratio
    return lfs


def _fit_label_model_on_votes(
    docs: DataFrame, labelled: DataFrame, lfs: Sequence[LabelingFunction]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all documents' votes and return it with the toxicity `posterior` per vote bitmask (`ballot`)."""
    text = col("text")
    null_label = lit(None).cast("double").alias("label")
    corpus_votes = repartition_if_small(docs, "doc_id").select(
        _encode_votes(_extract_terms(text, like=_get_vocabulary(lfs)), text, lfs),
        null_label,
    )
    all_votes = corpus_votes.union(
        labelled.select(_encode_votes(col("terms"), text, lfs), "label")
    )
    vote_counts = (
        all_votes.groupBy("ballot", "label")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(["ballot", "label"])
    )
    vote_matrix = vote_counts["ballot"].to_numpy()[:, None] >> np.arange(len(lfs)) & 1
    model = fit_label_model(
        vote_matrix, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )

    is_labelled = vote_counts["label"].notna()
    weights = vote_counts["count"].where(is_labelled, _LABEL_MODEL_PSEUDO_COUNT)
    weighted_labels = vote_counts.assign(
        weight=weights,
        toxic=weights
        * vote_counts["label"].where(is_labelled, model.posterior(vote_matrix)),
    )
    totals = weighted_labels.groupby("ballot", as_index=False).sum()
    posteriors = pa.table(
        {"ballot": totals["ballot"], "posterior": totals["toxic"] / totals["weight"]}
    )
    return model, docs.sparkSession.createDataFrame(posteriors)


def _build_feature_priors(
    term_ratios: Mapping[str, float], lfs: Sequence[LabelingFunction], model: LabelModel
) -> dict[str, tuple[float, float]]:
    """Map each classifier feature to its prior mean and regularization strength."""
    priors = {
        term: (
            0.0,
            (
                _PRIOR_STRENGTH
                if ratio >= _SIGNIFICANT_LOG_LIKELIHOOD_RATIO
                else _UNCERTAIN_PRIOR_STRENGTH
            ),
        )
        for term, ratio in term_ratios.items()
    }
    for lf, lf_weight in zip(lfs, model.evidence):
        feature_names = [_get_pattern_feature_name(lf)] if lf.pattern else lf.terms
        priors |= dict.fromkeys(feature_names, (lf_weight, _PRIOR_STRENGTH))
    return priors


def _fit_classifier(
    examples: DataFrame,
    priors: Mapping[str, tuple[float, float]],
    lfs: Sequence[LabelingFunction],
) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression on soft labels with a Gaussian prior, pre-aggregating examples with identical features."""
    feature_names = list(priors)
    featurized = examples.select(
        _extract_features(col("terms"), col("text"), feature_names, lfs).alias(
            "features"
        ),
        "label",
    )
    aggregated = featurized.groupBy("features").agg(
        count("*").alias("examples"), F.round(F.sum("label"), 6).alias("toxic")
    )
    table = (
        aggregated.withColumn("order", xxhash64("features")).toArrow().sort_by("order")
    )
    features = table["features"].combine_chunks()
    row_indices = pc.list_parent_indices(features).to_numpy()
    col_indices = pc.index_in(
        features.flatten(), pa.array(feature_names, pa.string())
    ).to_numpy()
    counts = table["examples"].to_numpy()
    toxic_counts = table["toxic"].to_numpy()
    prior_means, strengths = np.array(
        [*priors.values(), (_PRIOR_BIAS, _PRIOR_STRENGTH)]
    ).T

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = weights[-1] + np.bincount(
            row_indices, weights[col_indices], len(counts)
        )
        residuals = counts * sigmoid(logits) - toxic_counts
        delta = weights - prior_means
        loss = (
            counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + (strengths * delta) @ delta / 2
        )
        return (
            loss,
            np.append(
                np.bincount(col_indices, residuals[row_indices], len(feature_names)),
                residuals.sum(),
            )
            + strengths * delta,
        )

    *weights, bias = minimize(loss_and_gradient, prior_means).tolist()
    return bias, dict(zip(feature_names, weights))
