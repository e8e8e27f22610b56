"""Candidate filtering and probe token selection for near-duplicate passage search, with no false negatives.

A near duplicate can miss at most k of a passage's tokens, so it must contain one of any k + 1, such as the rarest
(prefix filtering). A duplicate that extends an already matched span must also contain a token outside that span.
Either token set finds every relevant duplicate, so each passage probes with the one that has fewer postings.

Most candidates that contain a probe token share little else with the passage. Both sides therefore carry a small
token bitmap, and each bit set only for the passage proves that a token is missing (Sandes, Teodoro and Melo, 2020).
"""

import math
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from portledger.llm.frequencies import STEPS_PER_DOUBLING
from portledger.llm.sequences import (
    RaggedArray,
    coverage_counts,
    prefix_sums,
    previous_occurrences,
    concat_ranges,
)

# Tolerance that prevents floating-point error from rounding a bound up.
EPSILON = 1e-9
# A passage with repeated tokens has a smaller token set and needs less overlap to match. Its tokens are also indexed
# under a second key, with this bit flipped, so that a search for such duplicates skips all other passages.
REPETITIVE_KEY = 1
_BITS_PER_TOKEN = 5
# An odd base and its modular inverse, for a rolling hash modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def bitmap_word_count(width: int) -> int:
    """Return the number of 64-bit words in the bitmap for passages of `width` tokens."""
    return math.ceil(_BITS_PER_TOKEN * width / 64)


class Passages:
    """All sliding windows of `width` signed token hashes in a batch of sequences, identified by start offset.

    `commonness` is a token's log-scaled frequency, or 0 if no other document contains it. For each passage, `sizes`
    counts the distinct tokens and `known` counts those shared with other documents. `suspects` holds the candidate
    passages, which have enough shared tokens to reach the similarity threshold.
    """

    def __init__(
        self, tokens: RaggedArray, commonness: np.ndarray, width: int, threshold: float
    ):
        self.tokens = tokens
        self.commonness = commonness
        self.width = width
        self.threshold = threshold
        self._previous = previous_occurrences(tokens.values)
        self.sizes = self._distinct_among(np.arange(len(commonness)))
        self.known = self._distinct_among(np.flatnonzero(commonness))
        starts = concat_ranges(
            tokens.bounds[:-1], np.maximum(tokens.lengths - width + 1, 0)
        )
        self.suspects = starts[self._spare(starts, 0) >= 0]

    def probes(
        self, starts: np.ndarray, span_ids: np.ndarray, key_flag: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage start and lookup key of each probe for the candidates at `starts`.

        Set `key_flag` to `REPETITIVE_KEY` to search for duplicates with repeated tokens, or to 0 for all others.
        `span_ids` holds the ID of the matched span that contains each token, or 0 if there is none.
        """
        max_missing = self._spare(
            starts, 0 if key_flag == REPETITIVE_KEY else self.width
        )
        starts, max_missing = starts[max_missing >= 0], max_missing[max_missing >= 0]
        tokens, previous, commonness, span_ids = (
            sliding_window_view(values, self.width)[starts]
            for values in (
                self.tokens.values,
                self._previous,
                self.commonness,
                span_ids,
            )
        )
        is_shared = commonness > 0
        frequencies = np.exp2(commonness / np.float32(STEPS_PER_DOUBLING))
        is_first_shared = is_shared & (previous < starts[:, None])
        ranks = (
            np.where(is_first_shared, commonness, 255)
            .argsort(axis=1, kind="stable")
            .argsort(axis=1)
        )
        outside_masks = [
            is_shared & ((span_ids == 0) | (span_ids != span_ids[:, [anchor]]))
            for anchor in (0, self.width // 2, -1)
        ]
        probe_masks = np.stack([ranks <= max_missing[:, None], *outside_masks])
        best_mask = probe_masks[
            (probe_masks * frequencies).sum(axis=2).argmin(axis=0),
            np.arange(len(starts)),
        ]
        return starts.repeat(best_mask.sum(axis=1)), tokens[best_mask] ^ key_flag

    def unsettled(self, span_ids: np.ndarray) -> np.ndarray:
        """Return the candidates whose shared tokens are not all inside a single matched span."""
        shared_positions = np.flatnonzero(self.commonness)
        first_span = span_ids[
            shared_positions[np.searchsorted(shared_positions, self.suspects)]
        ]
        last_span = span_ids[
            shared_positions[
                np.searchsorted(shared_positions, self.suspects + self.width) - 1
            ]
        ]
        return self.suspects[(first_span == 0) | (first_span != last_span)]

    def in_repetitive(self) -> np.ndarray:
        """Return a mask of the shared tokens that fall inside a candidate passage with repeated tokens."""
        starts = self.suspects[self.sizes[self.suspects] < self.width]
        return (
            coverage_counts(starts, starts + self.width, len(self.commonness)) > 0
        ) & (self.commonness > 0)

    def around(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a digest, the minimum distinct token count and a bitmap for the passages covering each position.

        The digest ignores the values of tokens that occur in no other document. Contexts with the same digest are
        therefore equally similar to any passage in another document.
        """
        sequence_ids = np.searchsorted(self.tokens.bounds, positions, "right") - 1
        starts = np.maximum(
            positions - self.width + 1, self.tokens.bounds[sequence_ids]
        )
        stops = np.minimum(positions + self.width, self.tokens.bounds[sequence_ids + 1])
        indices = np.arange(len(self.commonness))
        placeholders = np.where(
            self._previous < 0,
            self.width,
            np.minimum(indices - self._previous, self.width),
        )
        powers, inverse_powers = (
            np.cumprod(np.full(len(indices), base, np.uint64)).view(np.int64)
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_hashes = prefix_sums(
            np.where(self.commonness > 0, self.tokens.values, placeholders) * powers
        )
        min_sizes = _reduce_ranges(
            np.minimum, self.sizes, starts, stops - self.width + 1
        )
        return (
            (prefix_hashes[stops] - prefix_hashes[starts]) * inverse_powers[positions],
            min_sizes,
            self.bitmaps(starts, stops),
        )

    def bitmaps(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a bitmap of the shared tokens in each range, as an array of shape (words, ranges)."""
        return _reduce_ranges(np.bitwise_or, self._bits, starts, stops)

    @cached_property
    def _bits(self) -> np.ndarray:
        shared_positions = np.flatnonzero(self.commonness)
        bits = np.zeros(
            (bitmap_word_count(self.width), len(self.commonness) + 1), np.int64
        )
        bits[
            (self.tokens.values[shared_positions] >> 40) % len(bits), shared_positions
        ] = 1 << (self.tokens.values[shared_positions] >> 32 & 63)
        return bits

    def _spare(self, starts: np.ndarray, min_match_size: int) -> np.ndarray:
        """Return, per passage, how many shared tokens a duplicate with at least `min_match_size` tokens may miss."""
        sizes = self.sizes[starts]
        threshold = self.threshold
        min_overlap = np.maximum(
            threshold * sizes, threshold / (1 + threshold) * (sizes + min_match_size)
        )
        return self.known[starts] - np.maximum(np.ceil(min_overlap - EPSILON), 1)

    def _distinct_among(self, positions: np.ndarray) -> np.ndarray:
        """Count the distinct tokens in each passage, considering only the tokens at `positions`."""
        first_starts = np.maximum(self._previous[positions], positions - self.width) + 1
        return coverage_counts(first_starts, positions + 1, len(self._previous))


def _reduce_ranges(
    ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Reduce each half-open range along the last axis. Ranges must be non-empty and exclude the last value."""
    boundaries = np.column_stack([starts, stops]).ravel()
    return np.ascontiguousarray(
        ufunc.reduceat(values[..., : stops.max(initial=0) + 1], boundaries, axis=-1)[
            ..., ::2
        ]
    )
