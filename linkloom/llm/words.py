"""Batched word splitting, and hashing of words and n-grams."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash

from linkloom.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    owners,
)

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII ``separators``, returning the words and each text's word bounds."""
    data, bounds = flatten_bytes(texts)
    in_word = (~np.isin(np.arange(256), list(separators)))[data]
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[bounds] = True
    is_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    word_bounds = np.searchsorted(np.flatnonzero(is_start), bounds)
    return words.view(pa.string()).dictionary_encode(), word_bounds


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hashes(earlier: np.ndarray, later: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return (earlier ^ (earlier >> 29)) * 0x9E3779B97F4A7C15 + later


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's word n-grams. A non-empty text shorter than ``n`` words yields one."""
    lengths = np.diff(bounds)
    ngram_bounds = lengths_to_bounds(np.maximum(lengths - n + 1, lengths > 0))
    padding = n - 1
    padded = np.zeros(len(hashes) + padding * len(bounds), np.uint64)
    padded[np.arange(len(hashes)) + padding * owners(bounds)] = hashes
    ngrams = padded
    for offset in range(1, n):
        ngrams = chain_hashes(ngrams[:-1], padded[offset:])
    shift = bounds + padding * np.arange(len(bounds)) - ngram_bounds
    starts = np.arange(ngram_bounds[-1]) + shift[owners(ngram_bounds)]
    return chain_hashes(ngrams[starts], 0), ngram_bounds
