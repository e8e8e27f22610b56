"""Per-line statistics and features for a batch of texts."""

from collections.abc import Callable, Container
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portledger.llm.sequences import (
    RaggedArray,
    utf8_bytes,
    coverage_counts,
    hash_ranges,
    concat_ranges,
    shingle_hashes,
    word_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_NOTICE_PATTERN = r"(?i)©|copyright|all rights reserved|licen[sc]e|cookie|privacy policy|terms of (use|service)|subscribe"
_NOTICE_MAX_WORDS = 20
_SHORT_LINE_WORDS = 4


@dataclass(frozen=True)
class LineStats:
    """Statistics with one entry per non-blank line, in input order."""

    # Zero-based line numbers within each text.
    numbers: RaggedArray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    # Whether the line duplicates an earlier line of the same text.
    duplicate: np.ndarray
    # The number of words covered by n-grams that occur more than once in the text.
    repeat_words: np.ndarray
    # Feature values between 0 and 1, keyed by name.
    features: dict[str, np.ndarray]


def compute_line_stats(texts: pa.Array) -> LineStats:
    """Compute statistics per line. Lines split on line feeds and words on ASCII whitespace; null texts have no lines."""
    split = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    line_counts = np.diff(split.offsets.to_numpy())
    all_words = word_hashes(split.values)
    has_words = all_words.lengths > 0
    line_numbers = RaggedArray.of_lengths(
        concat_ranges(np.zeros_like(line_counts), line_counts), line_counts
    ).where(has_words)
    lines = split.values.filter(has_words)
    line_words = RaggedArray.of_lengths(all_words.values, all_words.lengths[has_words])
    n_words = line_words.lengths

    line_bytes = utf8_bytes(lines)
    count_bytes = _make_byte_counter(line_bytes)
    capitals = count_bytes(range(0x41, 0x5B))
    letters = count_bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)])
    word_chars = count_bytes(
        [*range(0x09), *range(0x0E, 0x20), *range(0x21, 0x80), *range(0xC0, 0x100)]
    )
    symbols = count_bytes(SYMBOLS)
    is_duplicate = _is_repeat(
        RaggedArray(
            hash_ranges(line_bytes.values, line_bytes.bounds[:-1], line_bytes.lengths),
            line_numbers.bounds,
        )
    )
    repeat_words = line_words.sums(
        _in_repeated_window(
            RaggedArray(line_words.values, line_words.bounds[line_numbers.bounds])
        )
    )
    is_notice = np.zeros(len(n_words), bool)
    is_notice[n_words <= _NOTICE_MAX_WORDS] = pc.match_substring_regex(
        lines.filter(n_words <= _NOTICE_MAX_WORDS), _NOTICE_PATTERN
    )
    features = {
        "constant": np.ones(len(n_words)),
        "short": n_words <= _SHORT_LINE_WORDS,
        "unpunctuated": count_bytes(b".,;:?") == 0,
        "symbols": np.minimum(symbols / n_words, 1),
        "exclamations": np.minimum(count_bytes(b"!") / n_words, 1),
        "capitals": capitals / (letters + _SHORT_LINE_WORDS),
        "digits": count_bytes(b"0123456789") / np.maximum(word_chars, 1),
        "stutter": line_words.sums(line_words.repeats_previous()) / n_words,
        "repeats": repeat_words / n_words,
        "duplicate": is_duplicate,
        "notice": is_notice,
    }
    return LineStats(
        line_numbers, n_words, word_chars, symbols, is_duplicate, repeat_words, features
    )


def _make_byte_counter(lines: RaggedArray) -> Callable[[Container[int]], np.ndarray]:
    """Return a function that counts the bytes in each line that belong to a given set."""
    raw_bytes = lines.values.tobytes()

    def count_bytes(byte_set: Container[int]) -> np.ndarray:
        mask = np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_set for byte in range(256))),
            np.uint8,
        )
        return np.add.reduceat(mask, lines.bounds[:-1], dtype=np.uint32).astype(
            np.int64
        )

    return count_bytes


def _salt_by_sequence(hashes: RaggedArray) -> np.ndarray:
    """Salt hashes with their sequence index, so that a single sort finds the duplicates within each sequence."""
    return hashes.values + hashes.owners.astype(np.uint64)


def _is_repeat(hashes: RaggedArray) -> np.ndarray:
    seen = np.ones(len(hashes.values), bool)
    seen[np.unique(_salt_by_sequence(hashes), return_index=True)[1]] = False
    return seen


def _in_repeated_window(words: RaggedArray) -> np.ndarray:
    windows = shingle_hashes(words, REPEAT_WINDOW_WORDS)
    _, inverse, counts = np.unique(
        _salt_by_sequence(windows), return_inverse=True, return_counts=True
    )
    starts = concat_ranges(words.bounds[:-1], windows.lengths)[counts[inverse] > 1]
    return coverage_counts(starts, starts + REPEAT_WINDOW_WORDS, len(words.values)) > 0
