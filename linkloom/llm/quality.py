"""A quality classifier: logistic regression on hashed word n-grams, fitted by FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.examples import get_valid_labels, sample_texts
from linkloom.llm.linear_models import NUM_FEATURES, SparseRows, TextClassifier, sigmoid
from linkloom.llm.ragged import flatten_bytes, flatten_lists, to_list_array, owners
from linkloom.llm.tasks import Batches, rebatch_by_bytes, working_tables
from linkloom.llm.words import WHITESPACE, hash_ngrams, hash_strings, split_words

# Minimum score for a text to be classified as good. Dropping good text is the costlier error.
QUALITY_THRESHOLD = 0.3
# Small samples are trained for multiple epochs to reach this many weight updates.
MIN_UPDATES = 10_000
MAX_EPOCHS = 50
# Byte classes used in word shapes (a-z, A-Z, 0-9), in addition to each ASCII punctuation mark.
BYTE_CLASSES = (range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A))
# Sentinel shape for a word that repeats the previous word.
ECHO = 1 << 63
EXAMPLE_SCHEMA = "turn BIGINT, label INT, features ARRAY<INT>, values ARRAY<FLOAT>"


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
) -> TextClassifier:
    """Fit a classifier for the 0/1 ``label`` on the full text of up to ``max_examples`` documents.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id``; other columns are ignored.
    Null, conflicting and unmatched labels are dropped, and duplicate rows count once. With no
    examples, every text scores 0.5. Feature extraction runs in parallel. Updates are inherently
    sequential, so one task streams over the bounded sample in an order determined by the ids.
    """
    with working_tables(docs.sparkSession) as scratch:
        sample = sample_texts(docs, get_valid_labels(labels, label), max_examples)
        sample = sample.select(F.xxhash64("doc_id").alias("turn"), "label", "text")
        examples = scratch.save(sample.mapInArrow(_featurize_examples, EXAMPLE_SCHEMA))
        epochs = min(MAX_EPOCHS, math.ceil(MIN_UPDATES / max(1, examples.count())))
        training_rows = (
            examples.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
            .coalesce(1)
            .sortWithinPartitions("epoch", F.xxhash64("epoch", "turn"))
        )
        weights = np.frombuffer(
            training_rows.mapInArrow(_fit, "weights BINARY").first().weights
        )
    return TextClassifier(
        word_ngrams, weights[:NUM_FEATURES].astype(np.float32), weights[NUM_FEATURES]
    )


def word_ngrams(texts: pa.Array) -> SparseRows:
    """Return an L2-normalized vector of word and word-shape unigrams and bigrams for each text.

    Shape features generalize capitalization, symbol and repetition patterns to unseen words.
    """
    words, bounds = split_words(texts, WHITESPACE)
    word_ids = words.indices.to_numpy()
    shapes = _compute_word_shapes(words.dictionary)[word_ids]
    shapes[1:][(np.diff(word_ids) == 0) & (np.diff(owners(bounds)) == 0)] = ECHO
    word_hashes = hash_strings(pc.utf8_lower(words.dictionary))[word_ids]
    ngrams = [
        hash_ngrams(tokens, bounds, n)
        for tokens in (word_hashes, shapes)
        for n in (1, 2)
    ]
    hashes, ngram_bounds = zip(*ngrams)
    row_indices = np.concatenate(list(map(owners, ngram_bounds)))
    counts = SparseRows.counting(np.concatenate(hashes), row_indices, len(texts))
    totals = counts.sums(counts.values)[owners(counts.bounds)]
    return counts._replace(values=np.sqrt(counts.values / totals))


def _compute_word_shapes(words: pa.Array) -> np.ndarray:
    """Return a bitmask of the byte classes and punctuation marks in each word."""
    punctuation = [[value] for value in range(0x21, 0x7F) if not chr(value).isalnum()]
    bits = np.ones(256, np.uint64)
    for bit, values in enumerate([*BYTE_CLASSES, *punctuation], start=1):
        bits[list(values)] |= 1 << bit
    data, bounds = flatten_bytes(words)
    return np.bitwise_or.reduceat(bits[data], bounds[:-1])


def _featurize_examples(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        rows = word_ngrams(batch["text"])
        features = to_list_array(rows.features.astype(np.int32), rows.bounds)
        values = to_list_array(rows.values.astype(np.float32), rows.bounds)
        featurized = batch.drop_columns("text").append_column("features", features)
        yield featurized.append_column("values", values)


def _fit(batches: Batches) -> Batches:
    """Train on the batches and yield the weights. The bias is an extra constant feature."""
    optimizer = FtrlOptimizer(NUM_FEATURES + 1)
    for batch in batches:
        features, bounds = flatten_lists(batch["features"])
        values, _ = flatten_lists(batch["values"])
        for (start, end), label in zip(pairwise(bounds), batch["label"].to_pylist()):
            row = slice(start, end)
            optimizer.update(
                np.append(features[row], NUM_FEATURES), np.append(values[row], 1), label
            )
    yield pa.record_batch(
        {"weights": [optimizer.weights(np.arange(NUM_FEATURES + 1)).tobytes()]}
    )


class FtrlOptimizer:
    """Online logistic regression with per-feature learning rates and L1 and L2 regularization."""

    def __init__(self, size: int, alpha=2.0, beta=0.1, l1=0.01, l2=0.01):
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        self._pull = np.zeros(size)
        self._squares = np.zeros(size)

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the linearized past losses plus regularization."""
        z = self._pull[features]
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self._l1, 0)
        return -thresholded / (
            (self._beta + np.sqrt(self._squares[features])) / self._alpha + self._l2
        )

    def update(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one example. Its feature indices must be distinct."""
        weights = self.weights(features)
        grad_sq_sum = self._squares[features]
        gradient = (sigmoid(weights @ values) - label) * values
        sigma = (
            np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)
        ) / self._alpha
        self._pull[features] += gradient - sigma * weights
        self._squares[features] += gradient**2
