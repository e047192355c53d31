"""Count tokens per document, to budget a training run or find texts exceeding a context window."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.pretokens import TextEncoder, character_classes
from linkloom.llm.ragged import (
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    row_sums,
)
from linkloom.llm.tasks import Texts, map_texts
from linkloom.llm.vocabulary import Vocabulary

NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of the full text, without a shuffle.

    Each special token in the text counts as one, and none are added. Null and empty texts have 0
    tokens; counts are exact for texts and words of any length. Rows are processed independently,
    so duplicates are preserved and empty input produces empty output.
    """
    char_classes = character_classes()
    special_pattern = "|".join(
        map(re.escape, sorted(vocabulary.special, key=len, reverse=True))
    )

    def count_partition(batches: Texts) -> Texts:
        encoder = TextEncoder(vocabulary, char_classes, ArrayMerger(vocabulary))
        for texts in batches:
            if special_pattern:
                segments = pc.split_pattern_regex(texts, special_pattern)
                counts_with_special = encoder.count(segments.flatten()) + 1
                yield pa.array(
                    row_sums(counts_with_special, segments.offsets.to_numpy()) - 1
                )
            else:
                yield pa.array(encoder.count(texts))

    return docs.withColumn("n_tokens", map_texts(text_col, count_partition, "BIGINT"))


class ArrayMerger:
    """Vectorised BPE over a batch of words. Each pass merges every word's lowest-ranked pair."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, rank, merged = vocabulary.merges.T
        self._byte_ids = vocabulary.byte_ids
        self._pairs = pd.Index(_pair_keys(left, right))
        # ``get_indexer`` returns -1 for unknown pairs, which selects the trailing NO_MERGE.
        self._ranks = np.append(rank, NO_MERGE).astype(np.int64)
        self._merged = np.zeros(rank.max(initial=0) + 1, np.int32)
        self._merged[rank] = merged

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Fully merged words are excluded from later passes."""
        data, bounds = flatten_bytes(words)
        symbols = self._byte_ids[data]
        word_ids = np.arange(len(words))
        ranks = self._pair_ranks(symbols, np.arange(len(symbols)))
        finished = []
        while len(word_ids):
            ranks[bounds[1:] - 1] = NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 != NO_MERGE
            lengths = np.diff(bounds)
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (word_ids[~can_merge], lengths[~can_merge], symbols[~keep_mask])
            )

            merge_positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            offsets_in_word = merge_positions - bounds[:-1][can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            word_ids = word_ids[can_merge]
            bounds = lengths_to_bounds(lengths[can_merge] - 1)
            for stale_positions in (
                bounds[:-1] + offsets_in_word,
                bounds[:-1] + offsets_in_word - 1,
            ):
                ranks[stale_positions] = self._pair_ranks(symbols, stale_positions)
        word_ids, lengths, symbols = map(np.concatenate, zip(*finished))
        return to_list_array(symbols, lengths_to_bounds(lengths)).take(
            np.argsort(word_ids)
        )

    def _pair_ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the symbol pair starting at each position."""
        pairs = _pair_keys(symbols[positions], symbols.take(positions + 1, mode="wrap"))
        return self._ranks[self._pairs.get_indexer(pairs)]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
