"""Pre-tokenization and per-word caching of merge results for byte-level BPE."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.normalizers import Replace

from linkloom.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    row_sums,
)
from linkloom.llm.tasks import slice_by_bytes
from linkloom.llm.vocabulary import Vocabulary

# GPT-2-style pre-tokenization pattern. Each match is a word that is merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)

# Merging is quadratic in a word's length, so longer words are merged in pieces of this many bytes.
PIECE_BYTES = 64
SEAM_TOKENS = 4
MAX_REMEMBERED_BYTES = 1 << 24
TOKEN_IDS = pa.list_(pa.int32())

# Maps an array of non-empty words to the token ids of each word.
MergeFn = Callable[[pa.Array], pa.Array]


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to ``SPLIT_PATTERN`` character class.

    Java, Python and the tokenizer libraries use different Unicode versions, so the classes are
    taken from ``tokenizers``.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    characters = (
        np.arange(len(classes), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        classes[
            _code_points(Replace(Regex(negated_pattern), "").normalize_str(characters))
        ] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_pretokens(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the ``SPLIT_PATTERN`` matches of all texts as a flat array, with per-text bounds."""
    data, byte_bounds = flatten_bytes(texts)
    offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = _code_points(str(data, "utf-8") + "\0\0")
    char_classes = classes[code_points[:-1]]
    is_boundary = np.zeros(len(offsets), bool)
    is_boundary[np.searchsorted(offsets, byte_bounds)] = True

    # Words are runs of one character class, except that the last whitespace character before a
    # word is split off. If it is a plain space, it becomes that word's prefix.
    starts = is_boundary.copy()
    starts[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-2] != ord(" ")
    )
    starts[:-1] |= (
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_boundary[1:]
    )

    apostrophes = np.flatnonzero(starts & (code_points[:-1] == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + distance] == ord(letter))
                & ~is_boundary[matches + distance]
            ]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    word_offsets = offsets[starts]
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, byte_bounds
    )


class TextEncoder:
    """Encodes one task's texts, caching the ``merge`` result for each distinct word."""

    def __init__(self, vocabulary: Vocabulary, classes: np.ndarray, merge: MergeFn):
        self._vocabulary = vocabulary
        self._classes = classes
        self._merge = merge
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        cache_indices, word_bounds = self._look_up(texts)
        ids, id_bounds = flatten_lists(self._ids.take(cache_indices))
        return to_list_array(ids, id_bounds[word_bounds])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_indices, word_bounds = self._look_up(texts)
        return row_sums(self._ids.value_lengths().take(cache_indices), word_bounds)

    def _forget(self) -> None:
        whole_words = (
            self._vocabulary.tokens if self._vocabulary.takes_whole_words else []
        )
        self._words = pa.array(whole_words, pa.binary())
        self._ids = to_list_array(
            np.arange(len(whole_words), dtype=np.int32), np.arange(len(whole_words) + 1)
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, then return each word's cache index and the per-text bounds."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        words, word_bounds = split_pretokens(texts, self._classes)
        words = words.dictionary_encode()
        dictionary_indices = pc.index_in(self._words, words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dictionary_indices.drop_null()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        )
        is_long = pc.binary_length(words.dictionary).to_numpy() > PIECE_BYTES
        short_misses, long_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (~is_long, is_long)
        )
        misses = np.concatenate([short_misses, long_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        short_ids = self._merge_short(words.dictionary.take(short_misses))
        long_ids = self._merge_long(words.dictionary.take(long_misses).to_pylist())
        self._words = pa.concat_arrays([self._words, words.dictionary.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, short_ids, pa.array(long_ids, TOKEN_IDS)]
        )
        return cache_indices[words.indices], word_bounds

    def _merge_short(self, words: pa.Array) -> pa.Array:
        merged = [self._merge(words[rows]) for rows in slice_by_bytes(words)]
        return pa.chunked_array(merged, TOKEN_IDS).combine_chunks()

    def _merge_long(self, words: list[bytes]) -> list[list[int]]:
        """Merge long words piece by piece, producing the same tokens as merging them whole.

        The trailing tokens are re-merged with the next piece. If the first of them is unchanged,
        no merge can cross it, so all earlier tokens are final; otherwise the lookback is doubled.
        The likely overlaps between pieces are precomputed in one batch.
        """
        merge_cache: dict[bytes, list[int]] = {}

        def cache_merges(strings: list[bytes]) -> None:
            if misses := list(set(strings).difference(merge_cache)):
                merge_cache.update(
                    zip(
                        misses,
                        self._merge_short(pa.array(misses, pa.binary())).to_pylist(),
                    )
                )

        def build_overlap(tail: list[int], piece: bytes) -> bytes:
            return b"".join(self._vocabulary.tokens[token] for token in tail) + piece

        def merge_pieces(pieces: list[bytes]) -> list[int]:
            ids = list(merge_cache[pieces[0]])
            for piece in pieces[1:]:
                lookback = SEAM_TOKENS
                while True:
                    cache_merges([overlap := build_overlap(ids[-lookback:], piece)])
                    if (
                        lookback >= len(ids)
                        or merge_cache[overlap][0] == ids[-lookback]
                    ):
                        break
                    lookback *= 2
                ids[-lookback:] = merge_cache[overlap]
            return ids

        pieces_by_word = [
            [w[start : start + PIECE_BYTES] for start in range(0, len(w), PIECE_BYTES)]
            for w in words
        ]
        cache_merges([piece for pieces in pieces_by_word for piece in pieces])
        adjacent_pairs = (
            pair for pieces in pieces_by_word for pair in zip(pieces, pieces[1:])
        )
        cache_merges(
            [
                build_overlap(merge_cache[left][-SEAM_TOKENS:], right)
                for left, right in adjacent_pairs
            ]
        )
        return [merge_pieces(pieces) for pieces in pieces_by_word]
