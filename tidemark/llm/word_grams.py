"""Executor-side helpers that tokenize a batch of texts into one array of token hashes and build n-grams from it.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each text's end
token also serves as the start token of the next. An n-gram is identified by a 64-bit key that combines
the keys of its *context* (all but the last token) and its *suffix* (all but the first).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are never empty, so the hash of the empty string is safe to use as the end token.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b"")

# Odd multipliers from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)


def ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    hashes = contexts.view(np.uint64) * _SPREAD
    hashes ^= hashes >> 32
    hashes += suffixes.view(np.uint64)
    hashes *= _STIR
    hashes ^= hashes >> 29
    return hashes.view(np.int64)


class NGrams:
    """The n-grams of a given `length` in a batch of non-null texts, starting with unigrams.

    For each token position, `keys` holds the key of the n-gram ending there and `rows` holds the index
    of its text. Only the positions listed in `places` are valid.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten().cast(pa.binary())
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        text_indices = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[is_word]

        self.sizes = np.bincount(text_indices, minlength=len(texts)) + 1
        self.rows = np.repeat(np.arange(-1, len(texts)), np.r_[1, self.sizes])
        tokens = np.full(len(self.rows), _END_TOKEN_HASH, np.uint64)
        tokens[np.arange(len(text_indices)) + text_indices + 1] = hashes[
            encoded.indices.to_numpy()[is_word]
        ]
        self.length = 1
        self.keys = tokens.view(np.int64)
        self.places = np.arange(1, len(tokens))
        self._is_end = tokens == _END_TOKEN_HASH

    def keep(self, mask: np.ndarray) -> None:
        """Filter the valid positions with a boolean mask over `places`."""
        self.places = self.places[mask]

    def keep_extensible(self) -> None:
        """Drop positions where extending the n-gram by one token would cross into the previous text."""
        if self.length > 1:
            self.keep(~self._is_end[self.places - self.length + 1])

    def extend(self) -> None:
        """Extend each n-gram by prepending the preceding token."""
        self.keep_extensible()
        self.keys = np.r_[0, ngram_keys(self.keys[:-1], self.keys[1:])]
        self.length += 1
