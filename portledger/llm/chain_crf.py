"""A linear-chain conditional random field that labels lines as boilerplate (0) or content (1)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from portledger.llm.fitting import minimize


@dataclass(frozen=True)
class ChainCrf:
    """Scores a label sequence as `weights` dotted with content-line features, plus `transitions` between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence of lines delimited by `bounds`, using Viterbi decoding."""
        scores = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        paths = (
            _viterbi(scores[start:stop], transitions)
            for start, stop in pairwise(bounds.tolist())
        )
        return np.array([label for path in paths for label in path], bool)

    def refitted(
        self, features: np.ndarray, labels: np.ndarray, prior_strength: float = 1.0
    ) -> ChainCrf:
        """Fit a MAP model to equal-length chains (chain, line, feature), with a Gaussian prior centered on this one."""
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate([features[labels].sum(axis=0), transition_counts])

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(parameters).expectations(features)
            delta = parameters - prior
            loss = (
                log_partition
                - observed @ parameters
                + prior_strength * delta @ delta / 2
            )
            return loss, expected - observed + prior_strength * delta

        return build_model(minimize(loss_and_gradient, prior))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the log partition function summed over chains, and its gradient, using forward-backward."""
        scores = (features @ self.weights).T
        scales = np.logaddexp(0, scores)
        emissions = np.exp(np.stack([-scales, scores - scales], axis=-1))
        potentials = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        normalizers = np.empty((*scores.shape, 1))
        for line in range(len(scores)):
            if line:
                forward[line] *= forward[line - 1] @ potentials
            normalizers[line] = forward[line].sum(axis=1, keepdims=True)
            forward[line] /= normalizers[line]
        expected_transitions = np.zeros((2, 2))
        for line in range(len(scores) - 1, 0, -1):
            message = emissions[line] * backward[line] / normalizers[line]
            backward[line - 1] = message @ potentials.T
            expected_transitions += potentials * (forward[line - 1].T @ message)
        content_marginals = (forward * backward)[:, :, 1].T
        gradient = np.concatenate(
            [np.tensordot(content_marginals, features, 2), expected_transitions.ravel()]
        )
        return scales.sum() + np.log(normalizers).sum(), gradient


def _viterbi(scores: list[float], transitions: list[list[float]]) -> list[bool]:
    if not scores:
        return []
    (t00, t01), (t10, t11) = transitions
    boilerplate = 0.0
    content = scores[0]
    backpointers = []
    for score in scores[1:]:
        backpointers.append(
            (content + t10 >= boilerplate + t00, content + t11 >= boilerplate + t01)
        )
        boilerplate, content = max(boilerplate + t00, content + t10), score + max(
            boilerplate + t01, content + t11
        )
    labels = [content >= boilerplate]
    for previous_labels in reversed(backpointers):
        labels.append(previous_labels[labels[-1]])
    return labels[::-1]
