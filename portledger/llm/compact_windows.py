"""Compact windows (Feng and Deng, 2021): encode the MinHashes of all passages in a few rows per passage length.

The token with the minimum hash is the root of a text's Cartesian tree, and the tokens on either side of it form
its subtrees. Every passage that lies within a node's subtree and contains the node has that token as its MinHash.
Only subtrees at least as wide as a passage are needed, and a text of n tokens has about 2n / width of them.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from portledger.llm.sequences import (
    RaggedArray,
    coverage_counts,
    previous_occurrences,
    concat_ranges,
)

# All passages with a start offset in [`first`, `last`] share the MinHash `signature`, from the token at `pivot`.
WINDOW_DTYPE = np.dtype(
    [
        ("signature", np.uint64),
        ("pivot", np.int64),
        ("first", np.int64),
        ("last", np.int64),
    ]
)

_LOW_32_MASK = np.uint64(2**32 - 1)
# Break ties between equal tokens with an invertible hash of their positions, keeping trees shallow on repetitive text.
_HASH_MULTIPLIER = np.uint64(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(0x9E3779B1, -1, 2**32))


def build_compact_windows(texts: RaggedArray, width: int, hashes: int) -> RaggedArray:
    """Build the windows of each hashed token sequence, for passages of `width` tokens and `hashes` hash functions.

    Tokens are ranked by their lower 32 bits, so truncating them to 32 bits does not change the trees.
    """
    low_bits = texts.values & _LOW_32_MASK
    tie_breaks = (
        np.arange(len(texts.values), dtype=np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK
    )
    windows_per_hash = []
    for seed in range(hashes):
        multiplier = np.uint64(xxh3_64_intdigest(b"", seed=seed) | 1)
        low, pivot, high = _find_wide_subtrees(
            low_bits * multiplier & ~_LOW_32_MASK | tie_breaks, texts.bounds, width
        )
        windows = np.empty(len(pivot), WINDOW_DTYPE)
        windows["signature"], windows["pivot"] = texts.values[pivot] * multiplier, pivot
        windows["first"], windows["last"] = np.maximum(
            low, pivot - width + 1
        ), np.minimum(pivot, high - width)
        windows_per_hash.append(_merge_tied_windows(windows, width))

    windows = np.concatenate(windows_per_hash)
    windows = windows.take(np.argsort(windows["first"], kind="stable"))
    grouped = RaggedArray(windows, np.searchsorted(windows["first"], texts.bounds))
    text_offsets = np.repeat(texts.bounds[:-1], grouped.lengths)
    for field in ("pivot", "first", "last"):
        windows[field] -= text_offsets
    return grouped


def _find_wide_subtrees(
    ranks: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, root and stop of subtrees with at least `width` tokens, breadth-first across all texts."""
    ranks = np.append(ranks, np.uint64(0))
    spans = np.column_stack([bounds[:-1], bounds[1:]])
    levels = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_ranks = np.minimum.reduceat(ranks[: spans[-1, 1] + 1], spans.ravel())[::2]
        roots = (min_ranks * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).astype(np.int64)
        levels.append(np.column_stack([spans[:, 0], roots, spans[:, 1]]))
        spans = np.column_stack([spans[:, 0], roots, roots + 1, spans[:, 1]]).reshape(
            -1, 2
        )
    nodes = np.concatenate(levels)
    return nodes[np.argsort(nodes[:, 1])].T


def _merge_tied_windows(windows: np.ndarray, width: int) -> np.ndarray:
    """Merge adjacent windows with the same pivot token, moving the pivot to where that token enters the passage."""
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = (np.diff(windows["signature"]) != 0) | (
        windows["first"][1:] != windows["last"][:-1] + 1
    )
    merged = windows.compress(is_boundary[:-1])
    merged["last"] = windows["last"][is_boundary[1:]]
    merged["pivot"] = np.where(
        is_boundary[1:][is_boundary[:-1]], merged["pivot"], merged["first"] + width - 1
    )
    return merged


def find_candidate_passages(
    left: np.ndarray, right: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join two texts' windows and return the start offsets of passage pairs sharing at least `min_matches` MinHashes.

    Two windows with the same signature span a rectangle of (left start, right start), and their pivots give the
    local shift between the texts. Along each shift the rectangles become intervals, and their overlap count is the
    number of matching hashes. Each left passage takes the qualifying shift with the highest score: its matching
    hashes plus the number of those whose pivots align at that shift.
    """
    right = right.take(np.argsort(right["signature"]))
    low, high = (
        np.searchsorted(right["signature"], left["signature"], side)
        for side in ("left", "right")
    )
    left, right = left.repeat(high - low), right.take(concat_ranges(low, high - low))
    if len(left) < min_matches:
        return np.empty(0, np.int64), np.empty(0, np.int64)

    pivot_shifts = np.clip(
        right["pivot"] - left["pivot"],
        right["first"] - left["last"],
        right["last"] - left["first"],
    )
    shifts = np.unique(pivot_shifts)[:, None]
    size = left["last"].max() + 1
    row_offsets = np.arange(len(shifts))[:, None] * size
    starts = row_offsets + np.maximum(left["first"], right["first"] - shifts)
    stops = row_offsets + np.minimum(left["last"], right["last"] - shifts) + 1
    match_counts, aligned_counts = (
        coverage_counts(starts[mask], stops[mask], len(shifts) * size).reshape(-1, size)
        for mask in (starts < stops, (starts < stops) & (pivot_shifts == shifts))
    )
    best_shift_indices = np.argmax(
        (match_counts >= min_matches) * (match_counts + aligned_counts), axis=0
    )
    passage_starts = np.flatnonzero(match_counts.max(axis=0) >= min_matches)
    return (
        passage_starts,
        passage_starts + shifts[best_shift_indices[passage_starts], 0],
    )


def find_equal_passages(
    left: RaggedArray, right: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of texts with 32-bit tokens, return the start offsets of passage pairs with identical token sets.

    These passages match on every hash. In repetitive text they can occur at shifts that the pivots do not indicate.
    """
    (starts, digests), (right_starts, right_digests) = _token_set_digests(
        left, width
    ), _token_set_digests(right, width)
    order = np.argsort(right_digests)
    candidates = order[np.searchsorted(right_digests[order], digests) % len(order)]
    is_equal = right_digests[candidates] == digests
    return starts[is_equal], right_starts[candidates[is_equal]]


def _token_set_digests(texts: RaggedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's start and digest: its text index packed above a 44-bit sum of distinct token hashes."""
    mixed = texts.values * np.uint64(xxh3_64_intdigest(b"") | 1)
    token_hashes = (mixed ^ mixed >> np.uint64(32)).view(np.int64)
    deltas = np.append(0, -token_hashes)
    np.add.at(
        deltas,
        np.maximum(
            previous_occurrences(token_hashes), np.arange(len(token_hashes)) - width
        )
        + 1,
        token_hashes,
    )
    starts = concat_ranges(texts.bounds[:-1], texts.lengths - width + 1)
    return starts, texts.owners[starts] << 44 | np.cumsum(deltas)[starts] & 2**44 - 1


def jaccard_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity of `left` and `right`."""
    similarities = np.ones(len(left))
    is_different = (left != right).any(axis=1)
    left = left[is_different]
    right = right[is_different]
    # Tag each token with its side in the lowest bit. Sorted neighbors that differ only in that bit are a shared token.
    tagged_tokens = np.sort(np.hstack([left << 1, right << 1 | 1]), axis=1)
    bit_diffs = tagged_tokens[:, 1:] ^ tagged_tokens[:, :-1]
    similarities[is_different] = (bit_diffs == 1).sum(axis=1) / (
        1 + (bit_diffs > 1).sum(axis=1)
    )
    return similarities
