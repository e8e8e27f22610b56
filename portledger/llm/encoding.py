"""Batches of text to token ids, with a tokenizer of the `tokenizers` library."""

import os
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from portledger.llm.sequences import (
    RaggedArray,
    utf8_bytes,
    slice_by_bytes,
    prefix_sums,
)

_MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_RUN = 64
_BYTES_PER_CALL = 2**14
# The bytes with which a white space character can begin in UTF-8.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_SPACES, _STOPS, _LETTERS = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (" \n", ".,", ascii_letters)
)


class Encoder:
    """Gives the same ids as the tokenizer with this JSON `definition`, without special tokens or truncation.

    A byte-level tokenizer never merges a word with the space or stop after it. So each distinct word is encoded
    once and remembered, which is many times faster. Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core, and the library's threads would only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added = self._tokenizer.get_added_tokens_decoder()
        self.greatest_id = max(vocabulary.values())
        self._by_word = _encodes_words_independently(
            self._tokenizer
        ) and vocabulary.keys() >= set(ByteLevel.alphabet())
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int32)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added else token
            )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text. A null text is an empty one."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._by_word:
            return self._encode_whole(texts)
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        raw = utf8_bytes(texts)
        cuts = _find_word_boundaries(raw)
        words = _to_string_array(raw.values, cuts).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, raw.bounds)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, encoding only those that are not remembered."""
        asked_as = pc.index_in(self._words, words)
        places = np.full(len(words), -1)
        places[asked_as.drop_null().to_numpy()] = np.flatnonzero(asked_as.is_valid())
        is_new = places < 0
        places[is_new] = len(self._words) + np.arange(is_new.sum())
        new = words.filter(is_new)
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_together(new).as_lists(np.uint32)]
        )
        return self._ids.take(places)

    def _encode_together(self, words: pa.Array) -> RaggedArray:
        """Encode runs of words as one text each, which is cheaper, and part their tokens again by counting bytes."""
        raw = utf8_bytes(words)
        joined = np.append(_is_word_boundary(raw.values, raw.bounds[:-1]), False)
        joined[::_WORDS_PER_RUN] = False
        ids = self._encode_whole(
            _to_string_array(raw.values, raw.bounds[~joined])
        ).values
        return RaggedArray(
            ids, np.searchsorted(prefix_sums(self._token_bytes[ids]), raw.bounds)
        )

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        calls = (
            texts[rows].to_pylist() for rows in slice_by_bytes(texts, _BYTES_PER_CALL)
        )
        ids = [
            np.array(encoding.ids, np.uint32)
            for call in calls
            for encoding in self._tokenizer.encode_batch_fast(
                call, add_special_tokens=False
            )
        ]
        return RaggedArray.of_lengths(
            np.concatenate([np.empty(0, np.uint32), *ids]),
            np.array([*map(len, ids)], int),
        )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added
        )
    )


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    candidates = np.flatnonzero((_SPACES | _STOPS)[texts.values])
    is_cut = np.zeros(len(texts.values) + 1, bool)
    is_cut[candidates] = _is_word_boundary(texts.values, candidates)
    is_cut[texts.bounds] = True
    return np.flatnonzero(is_cut)


def _is_word_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether each position has a space after what is surely no white space, or a stop after a letter."""
    before = np.maximum(positions - 1, 0)
    inside = np.arange(len(before))
    while len(
        inside := inside[(data[before[inside]] & 0xC0 == 0x80) & (before[inside] > 0)]
    ):
        before[inside] -= 1
    here, previous = data[positions], data[before]
    return (
        _SPACES[here] & ~_MAY_START_WHITESPACE[previous]
        | _STOPS[here] & _LETTERS[previous]
    )
