"""A generative label model of labeling function (LF) votes on clean and toxic texts, fitted on mostly unlabeled data.

The model is tree-augmented naive Bayes: given the class, each LF depends on at most one other (Friedman, Geiger and
Goldszmidt, 1997). Redundant LFs are therefore counted once, whereas a conditionally independent model would mistake
their agreement for accuracy.
"""

from dataclasses import dataclass

import numpy as np

from portledger.llm.fitting import sigmoid

# The minimum correlation for a dependency at each EM iteration. Until the classes are well separated, all accurate
# LFs appear to depend on each other, so early iterations only link near-duplicates.
_MIN_CORRELATIONS = [0.5] * 40 + [0.1] * 20
# The prior probability that an LF votes on a clean text and on a toxic text, respectively.
_PRIOR_RATES = np.array([0.01, 0.3])
_PRIOR_TOXIC_SHARE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. `rates[lf, class, parent_vote]` is the probability of a vote; a root LF is its own parent."""

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    # The fraction of each LF's votes that are correct, and the correlations between LFs conditional on the class.
    accuracies: np.ndarray
    correlations: np.ndarray
    # A conservative estimate of how much each LF's vote raises the log odds that a text is toxic.
    evidence: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic for each row of binary `votes`."""
        lf_indices = np.arange(len(self.parents))
        parent_votes = _parent_votes(votes, self.parents)
        ll_clean, ll_toxic = (
            np.log(np.abs(1 - votes - self.rates[lf_indices, label, parent_votes])).sum(
                axis=1
            )
            for label in (0, 1)
        )
        return sigmoid(
            ll_toxic - ll_clean + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit by expectation maximization (EM) on distinct rows of `votes`, with their `counts` and `labels` (NaN if unknown).

    Unlabeled rows are downweighted so that their total weight never exceeds that of the labeled rows, however few
    those are. This keeps the latent classes from drifting toward a topic.
    """
    is_labeled = ~np.isnan(labels)
    if is_labeled.any() and counts[~is_labeled].sum() > counts[is_labeled].sum():
        counts = np.where(
            is_labeled,
            counts,
            counts * counts[is_labeled].sum() / counts[~is_labeled].sum(),
        )
    p_toxic = np.where(is_labeled, labels, np.where(votes.any(axis=1), 0.9, 0.01))
    for min_correlation in _MIN_CORRELATIONS:
        model = _maximize_likelihood(
            votes, np.stack([counts * (1 - p_toxic), counts * p_toxic]), min_correlation
        )
        p_toxic = np.where(is_labeled, labels, model.posterior(votes))
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents != np.arange(len(parents)))


def _maximize_likelihood(
    votes: np.ndarray, weights: np.ndarray, min_correlation: float
) -> LabelModel:
    """Run the M-step, where `weights[class]` is the expected count of each row of `votes` in that class."""
    indicators = np.stack([1.0 - votes, votes])
    joint_counts = np.array(
        [
            [[(a.T * weight) @ b for b in indicators] for a in indicators]
            for weight in weights
        ]
    )
    class_totals = weights.sum(axis=1)
    vote_counts = weights @ votes
    covariance = (
        joint_counts[:, 1, 1].sum(axis=0)
        - (vote_counts.T / np.maximum(class_totals, 1e-12)) @ vote_counts
    )
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlations = covariance / np.outer(std, std)

    parents = _learn_dependency_forest(
        joint_counts, np.abs(correlations) >= min_correlation
    )
    parent_votes = _parent_votes(votes, parents)
    conditional_totals = np.stack(
        [weights @ (parent_votes == vote) for vote in (0, 1)], axis=-1
    )
    conditional_votes = np.stack(
        [weights @ (votes * (parent_votes == vote)) for vote in (0, 1)], axis=-1
    )
    rates = (conditional_votes + _PRIOR_RATES[:, None, None]) / (conditional_totals + 1)
    toxic_share = (class_totals[1] + _PRIOR_TOXIC_SHARE) / (class_totals.sum() + 1)
    return LabelModel(
        toxic_share=toxic_share,
        parents=parents,
        rates=rates.swapaxes(0, 1),
        accuracies=(vote_counts[1] + 0.5) / (vote_counts.sum(axis=0) + 1),
        correlations=correlations,
        evidence=_shrunk_log_odds(vote_counts, toxic_share),
    )


def _shrunk_log_odds(vote_counts: np.ndarray, toxic_share: float) -> np.ndarray:
    """Estimate the log odds added by each LF's vote, from vote counts indexed by (class, LF).

    An LF's high accuracy may come from only a few of its terms, so accuracy above the prior is shrunk halfway
    toward it. Accuracy below the prior is not shrunk.
    """
    prior_joint = _PRIOR_RATES * [1 - toxic_share, toxic_share]
    prior_accuracy = prior_joint[1] / prior_joint.sum()
    observed_accuracy = (vote_counts[1] + prior_accuracy) / (
        vote_counts.sum(axis=0) + 1
    )
    accuracy = np.minimum(observed_accuracy, (observed_accuracy + prior_accuracy) / 2)
    return np.log(accuracy / (1 - accuracy) * (1 - toxic_share) / toxic_share)


def _learn_dependency_forest(
    joint_counts: np.ndarray, allowed_edges: np.ndarray
) -> np.ndarray:
    """Return each LF's parent in the maximum-likelihood forest, from counts indexed by (class, vote, vote, LF, LF).

    An edge is added only if its gain exceeds the Bayesian information criterion (BIC) penalty for its two parameters.
    """
    counts = joint_counts + 1e-9
    totals = counts.sum(axis=(1, 2), keepdims=True)
    expected_counts = (
        counts.sum(axis=1, keepdims=True) * counts.sum(axis=2, keepdims=True) / totals
    )
    penalty = np.log(totals[..., 0, 0].sum() + 2)
    gains = (
        allowed_edges * (counts * np.log(counts / expected_counts)).sum(axis=(0, 1, 2))
        - penalty
    )
    parents = np.arange(len(gains))
    visited = parents == 0
    while not visited.all():
        candidate_gains = np.where(visited[:, None] & ~visited, gains, -np.inf)
        parent, child = np.unravel_index(
            candidate_gains.argmax(), candidate_gains.shape
        )
        parents[child], visited[child] = (
            parent if gains[parent, child] > 0 else child
        ), True
    return parents
