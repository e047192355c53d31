"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Reviewers confirm toxic texts, but the rest are unverified and some of them are also toxic. The
non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017) corrects the unlabelled
loss for that toxic fraction, the class prior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.examples import get_valid_labels
from linkloom.llm.linear_models import (
    FEATURE_BITS,
    NUM_FEATURES,
    SparseRows,
    TextClassifier,
    sigmoid,
)
from linkloom.llm.ragged import lengths_to_bounds, flatten_lists, to_list_array, owners
from linkloom.llm.tasks import (
    Batches,
    Texts,
    count_slots,
    map_texts,
    rebatch_by_bytes,
    sanitize_text,
    working_tables,
)
from linkloom.llm.words import WHITESPACE_AND_PUNCTUATION, hash_strings, split_words
from linkloom.runtime.scratch import Scratch

# Texts scoring at or above this threshold are classified as toxic.
TOXIC_FROM = 0.5
# Word prefixes of these lengths are also features, so that inflected forms match.
STEM_LENGTHS = (3, 4, 5, 6)
# Term frequency thresholds, each a separate feature: (minimum count, minimum fraction of words).
USAGES = ((1, 0.0), (1, 1 / 150), (2, 1 / 300))
# Feature selection threshold on the estimated toxic fraction of the texts containing a feature.
MIN_TOXIC_SHARE = 0.7
# Minimum log-likelihood ratio of toxicity versus chance for a feature to be selected.
MIN_EVIDENCE = 7.0
STEPS, LEARNING_RATE = 300, 0.5
# Samples with more non-zero entries than this aren't collected; Spark aggregates their gradients.
MANY_CUE_USES = 1 << 23


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    prior: float | None = None,
    max_positives: int = 10_000,
    max_unlabelled: int = 50_000,
) -> TextClassifier:
    """Train on full texts, using ``label`` 1 as the positives and all documents as unlabelled.

    ``docs`` needs ``doc_id`` and ``text``, and ``labels`` needs ``doc_id`` and the label column;
    other columns are ignored. Texts are deduplicated, and a text is positive if any duplicate is.
    No text is treated as a negative. Labels of 0 are only used to estimate ``prior``, the toxic
    fraction of distinct texts, if it isn't given. Features are selected by counts over all distinct
    texts, and weights are fitted on samples capped at ``max_positives`` and ``max_unlabelled``.

    Null, conflicting and unmatched labels are dropped, and a label applies to all texts with its
    id. If there are no positives or no discriminative features, every text scores the prior.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    with working_tables(docs.sparkSession) as scratch:
        texts = docs.select("doc_id", sanitize_text("text").alias("text"))
        labelled_df = scratch.save(
            _get_labelled_texts(texts, scratch.save(get_valid_labels(labels, label)))
        )
        positive_df = labelled_df.filter("text IS NOT NULL")
        prior = prior or (positive_df.count() + 0.5) / (labelled_df.count() + 2)
        sample_keys_df = scratch.save(_assign_sample_order(texts))
        base_rate = (positive_df.count() + 0.5) / (sample_keys_df.count() + 1)
        features = _select_features(
            positive_df, texts.select("text").distinct(), base_rate, prior
        )
        positives = _build_feature_rows(
            _sample(positive_df, _assign_sample_order(positive_df), max_positives),
            features,
            scratch,
        )
        unlabelled = _build_feature_rows(
            _sample(texts, sample_keys_df, max_unlabelled), features, scratch
        )
        feature_weights, bias = minimise_risk(
            positives, unlabelled, len(features), prior
        )
    weights = np.zeros(NUM_FEATURES, np.float32)
    weights[features] = feature_weights
    return TextClassifier(words_and_stems, weights, bias)


def words_and_stems(texts: pa.Array) -> SparseRows:
    """Extract binary word and prefix features for each frequency threshold in ``USAGES``.

    Binary values stop a long text from diluting an insult. The thresholds handle words that signal
    toxicity only when frequent, and that a long non-toxic text may contain a few times by chance.
    """
    words, bounds = split_words(texts, WHITESPACE_AND_PUNCTUATION)
    lowercased = pc.utf8_lower(words.dictionary)
    word_ids = words.indices.to_numpy()
    lengths = pc.utf8_length(lowercased).to_numpy()[word_ids]
    row_ids = owners(bounds)
    terms = [(hash_strings(lowercased)[word_ids], row_ids)]
    for length in STEM_LENGTHS:
        stem_hashes = hash_strings(pc.utf8_slice_codeunits(lowercased, 0, length))
        is_longer = lengths > length
        terms.append((stem_hashes[word_ids[is_longer]], row_ids[is_longer]))
    hashes, row_ids = map(np.concatenate, zip(*terms))
    return _binarize_counts(
        SparseRows.counting(hashes, row_ids, len(texts)), np.diff(bounds)
    )


def _binarize_counts(uses: SparseRows, n_words: np.ndarray) -> SparseRows:
    """Convert term counts to binary features, with a separate id per ``USAGES`` threshold met."""
    row_ids = owners(uses.bounds)
    frequencies = uses.values / n_words[row_ids]
    entries = []
    for threshold_index, (min_count, min_frequency) in enumerate(USAGES):
        meets_threshold = (uses.values >= min_count) & (frequencies >= min_frequency)
        feature_ids = uses.features[
            meets_threshold
        ] + threshold_index * NUM_FEATURES // len(USAGES)
        entries.append(
            (
                feature_ids.view(np.uint64) << (64 - FEATURE_BITS),
                row_ids[meets_threshold],
            )
        )
    counts = SparseRows.counting(*map(np.concatenate, zip(*entries)), len(n_words))
    return counts._replace(values=np.ones(len(counts.features)))


def _get_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per distinct labelled text, with ``text`` null unless it is labelled toxic."""
    grouped_by_text = texts.join(labels, "doc_id").groupBy(F.sha2("text", 256))
    return grouped_by_text.agg(F.expr("max(if(label = 1, text, NULL)) AS text")).select(
        "text"
    )


def _assign_sample_order(texts: DataFrame) -> DataFrame:
    """Hash each distinct text to a sampling key, ``turn``, stable across partitions and retries."""
    return texts.select(F.xxhash64("text").alias("turn")).distinct()


def _sample(texts: DataFrame, turns: DataFrame, max_rows: int) -> DataFrame:
    """Sample the distinct texts with the ``max_rows`` lowest keys, shuffling only those texts."""
    (max_key,) = turns.orderBy("turn").limit(max_rows).agg(F.max("turn")).first()
    return texts.select("text").filter(F.xxhash64("text") <= F.lit(max_key)).distinct()


def _select_features(
    positive_df: DataFrame, texts: DataFrame, base_rate: float, prior: float
) -> np.ndarray:
    """Select features whose texts are labelled positive about as often as toxic texts are.

    ``base_rate`` is the fraction of all texts labelled positive. Fitting a weight for every rare
    word would let the model overfit the positive examples.
    """
    positive_counts, total_counts = (
        count_slots(df, lambda batch: words_and_stems(batch).features, NUM_FEATURES)
        for df in (positive_df, texts)
    )
    label_frequency = min(base_rate / prior, 0.99)
    features = np.flatnonzero(
        positive_counts > MIN_TOXIC_SHARE * label_frequency * total_counts
    )
    positive_counts, unlabelled_counts = (
        positive_counts[features],
        (total_counts - positive_counts)[features],
    )
    log_likelihood_ratio = positive_counts * np.log(
        label_frequency / base_rate
    ) + unlabelled_counts * np.log((1 - label_frequency) / (1 - base_rate))
    return features[log_likelihood_ratio >= MIN_EVIDENCE]


def _build_feature_rows(
    sample: DataFrame, features: np.ndarray, scratch: Scratch
) -> SparseRows | DataFrame:
    """Encode each sampled text as indices into ``features``. Large results stay in a DataFrame."""
    feature_to_index = np.full(NUM_FEATURES, -1, np.int32)
    feature_to_index[features] = np.arange(len(features))

    def encode_features(batches: Texts) -> Texts:
        for rows in map(words_and_stems, batches):
            indices = feature_to_index[rows.features]
            yield to_list_array(
                indices[indices >= 0], lengths_to_bounds(indices >= 0)[rows.bounds]
            )

    encoded_df = sample.select(
        F.xxhash64("text"), map_texts("text", encode_features, "ARRAY<INT>")
    )
    features_df = scratch.save(encoded_df.toDF("turn", "cues"))
    if (features_df.agg(F.sum(F.size("cues"))).first()[0] or 0) > MANY_CUE_USES:
        return features_df
    return _to_sparse_rows(
        features_df.toArrow().sort_by("turn")["cues"].combine_chunks()
    )


def _to_sparse_rows(feature_lists: pa.Array) -> SparseRows:
    features, bounds = flatten_lists(feature_lists)
    return SparseRows(features, np.ones(len(features), np.int8), bounds)


def minimise_risk(
    positives: SparseRows | DataFrame,
    unlabelled: SparseRows | DataFrame,
    num_features: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimising the PU risk with AdaGrad.

    The false positive risk is estimated as the loss on unlabelled text minus the contribution of
    its toxic fraction. A negative estimate indicates overfitting, so the step increases it instead.
    """
    params = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    squared_grad_sum = np.full(num_features + 1, 1e-6)
    for _ in range(STEPS if num_features else 0):
        positive_loss, positive_grad = _negative_loss_and_gradient(positives, params)
        unlabelled_loss, unlabelled_grad = _negative_loss_and_gradient(
            unlabelled, params
        )
        false_positive_grad = unlabelled_grad - prior * positive_grad
        false_negative_grad = -prior * positive_grad
        gradient = (
            false_positive_grad + false_negative_grad
            if unlabelled_loss >= prior * positive_loss
            else -false_positive_grad
        )
        squared_grad_sum += gradient**2
        params -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], params[-1]


def _negative_loss_and_gradient(
    sample: SparseRows | DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the sigmoid loss of treating all rows as negative (the mean score) and its gradient."""

    def compute_totals(rows: SparseRows) -> np.ndarray:
        """Return the summed gradient per parameter, followed by the score sum and row count."""
        scores = sigmoid(rows.dot(params) + params[-1])
        logit_grads = scores * (1 - scores)
        weight_grads = np.bincount(
            rows.features, logit_grads[owners(rows.bounds)], len(params) - 1
        )
        return np.append(weight_grads, [logit_grads.sum(), scores.sum(), len(scores)])

    def compute_partition_totals(batches: Batches) -> Batches:
        totals = np.zeros(len(params) + 2)
        for batch in rebatch_by_bytes(batches, "cues"):
            totals += compute_totals(_to_sparse_rows(batch["cues"]))
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots, "amount": totals[slots]})

    if isinstance(sample, SparseRows):
        sums = compute_totals(sample)
    else:
        partial_sums_df = sample.mapInArrow(
            compute_partition_totals, "slot BIGINT, amount DOUBLE"
        )
        slots, totals = partial_sums_df.groupBy("slot").sum("amount").toArrow().columns
        sums = np.bincount(slots.to_numpy(), totals.to_numpy(), len(params) + 2)
    return sums[-2] / sums[-1], sums[:-2] / sums[-1]
