"""Text scoring with a linear model over hashed features."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from linkloom.llm.ragged import owners, run_starts
from linkloom.llm.tasks import Texts, map_texts

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS


class SparseRows(NamedTuple):
    """A sparse CSR matrix with one row per text: feature indices, values and row bounds."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(
        cls, hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> SparseRows:
        """Build a feature count matrix from feature hashes and their row indices."""
        keys = np.sort(
            row_indices << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        )
        starts = run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        keys = keys[starts]
        bounds = np.searchsorted(keys, np.arange(n_rows + 1) << FEATURE_BITS)
        return cls(keys & (NUM_FEATURES - 1), counts, bounds)

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Return the row sums of ``entry_values``, which has one value per stored entry."""
        return np.bincount(owners(self.bounds), entry_values, len(self.bounds) - 1)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.sums(self.values * weights[self.features])


class TextClassifier(NamedTuple):
    """A fitted linear classifier with ``NUM_FEATURES`` weights, regardless of the training data."""

    describe: Callable[[pa.Array], SparseRows]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text has label 1. Requires no shuffle.

        The score depends only on the text, so identical texts tie. Null is scored as empty text.
        """

        def score_batches(batches: Texts) -> Texts:
            for texts in batches:
                yield pa.array(
                    sigmoid(self.describe(texts).dot(self.weights) + self.bias)
                )

        return map_texts(text, score_batches, "DOUBLE")


def sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
