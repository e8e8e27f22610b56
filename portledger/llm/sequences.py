"""Vectorized word and shingle hashing over flat arrays, so that tasks avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The odd 64-bit golden ratio constant, a common multiplier for hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences stored in one flat array: sequence `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_lengths(values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return RaggedArray(values, prefix_sums(lengths))

    @staticmethod
    def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> RaggedArray:
        """Deserialize a binary column produced by `pack`."""
        values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
        return RaggedArray.of_lengths(
            values, pc.binary_length(column).to_numpy() // values.itemsize
        )

    def pack(self) -> pa.Array:
        """Serialize each sequence to one binary value, which Spark can move without per-element processing."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def as_lists(self, dtype: type) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values.view(dtype)
        )

    def viewed_as(self, dtype: type) -> RaggedArray:
        return RaggedArray(self.values.view(dtype), self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that contains each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """Sum `counts`, which holds one integer per value, within each sequence."""
        return np.diff(prefix_sums(counts)[self.bounds])

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Return the first `lengths[i]` values of each sequence `i`."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.bounds[:-1], lengths)], lengths
        )

    def repeats_previous(self) -> np.ndarray:
        """Return a mask of the values that equal the previous value in their sequence."""
        is_repeat = np.zeros(len(self.values) + 1, bool)
        is_repeat[1:-1] = self.values[1:] == self.values[:-1]
        is_repeat[self.bounds] = False
        return is_repeat[:-1]

    def distinct(self) -> RaggedArray:
        """Return a copy with each sequence sorted and deduplicated."""
        sorted_copy = RaggedArray(self.values.copy(), self.bounds)
        for start, stop in pairwise(self.bounds.tolist()):
            sorted_copy.values[start:stop].sort()
        return sorted_copy.where(~sorted_copy.repeats_previous())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the grand total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the ranges."""
    bounds = prefix_sums(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def coverage_counts(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open ranges that cover each of `size` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    )[:size]


def previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each signed hash's previous occurrence, or -1 if there is none.

    Packing the indices into the low bits of the hashes makes a plain sort stable.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    sorted_keys = np.sort(hashes & ~index_mask | np.arange(len(hashes)))
    repeat_indices = np.flatnonzero(
        (sorted_keys[1:] ^ sorted_keys[:-1]) & ~index_mask == 0
    )
    previous = np.full(len(hashes), -1)
    previous[sorted_keys[repeat_indices + 1] & index_mask] = (
        sorted_keys[repeat_indices] & index_mask
    )
    return previous


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct unsigned hashes and the index of each input hash among them.

    Sorting values is several times faster than an argsort, so the indices are packed into the low bits. A merge
    sort, which is fast on nearly sorted input, then reorders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    nearly_sorted = hashes[order]
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    sorted_hashes = nearly_sorted[fixup_order]
    is_first = np.ones(len(hashes), bool)
    inverse = np.empty(len(hashes), np.int64)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse[order[fixup_order]] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into row slices that exceed `max_bytes` by at most their last row."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    split_points = np.flatnonzero(np.diff(prefix_sums(sizes)[:-1] // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(column)])
    )


def utf8_bytes(strings: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each string's UTF-8 bytes. Null strings are treated as empty."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets or bytes(8), np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges of up to 16 bytes (nearly all words) are read as two integers."""
    padded = data.tobytes() + bytes(16)
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    hashes = _mix_bits(lengths.astype(np.uint64))
    for offset in (0, 8):
        hashes += (
            uint64_view[starts + offset]
            & _LOW_BYTE_MASKS[np.clip(lengths - offset, 0, 8)]
        )
        hashes = _mix_bits(_mix_bits(hashes))
    long_indices = np.flatnonzero(lengths > 16)
    spans = zip(
        starts[long_indices].tolist(),
        (starts[long_indices] + lengths[long_indices]).tolist(),
    )
    hashes[long_indices] = np.fromiter(
        (xxh3_64_intdigest(padded[start:stop]) for start, stop in spans), np.uint64
    )
    return hashes


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words. A null text has no words."""
    text_bytes = utf8_bytes(texts)
    delimited = np.insert(text_bytes.values, text_bytes.bounds, ord(" "))
    is_space = (delimited == ord(" ")) | (
        (delimited >= ord("\t")) & (delimited <= ord("\r"))
    )
    starts, stops = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T + 1
    word_bounds = np.searchsorted(
        starts, text_bytes.bounds + np.arange(len(text_bytes.bounds))
    )
    return RaggedArray(hash_ranges(delimited, starts, stops - starts), word_bounds)


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Return the hash of each shingle of `width` words, in order. A text with fewer words has no shingles."""
    num_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(len(words.values), np.uint64)
    for offset in range(width):
        hashes[:num_windows] += words.values[offset : offset + num_windows]
        hashes = _mix_bits(hashes)
    return RaggedArray(hashes, words.bounds).heads(
        np.maximum(words.lengths - width + 1, 0)
    )


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's distinct shingles. A non-empty text with fewer than `width` words is padded to one shingle."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
    return shingle_hashes(
        RaggedArray.of_lengths(padded, words.lengths + pad_lengths), width
    ).distinct()


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each value in place."""
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
