"""Tests for the toxicity and quality classifiers. Insults and low-quality texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import toxicity
from linkloom.llm.examples import is_held_out, get_valid_labels, sample_texts
from linkloom.llm.linear_models import SparseRows, sigmoid
from linkloom.llm.quality import FtrlOptimizer, fit_quality
from linkloom.llm.tables import read_training_folds
from linkloom.llm.toxicity import fit_toxicity, minimise_risk
from tests.llm.samples import (
    make_documents,
    multiset,
    random_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["snarfwit", "gribbler", "zonkhead"]
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (None, " \n"),
    (-3, "..."),
    (-3, "..."),
    (-3, "語"),
]


def make_labels(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id BIGINT, verdict INT"), "text"
    )


def scores(spark, model, rows) -> list[float]:
    docs = with_conflicting_columns(make_documents(spark, rows), "score")
    scored = docs.withColumn("score", model.score()).collect()
    assert multiset(scored, "doc_id", "text") == Counter(rows)
    score_by_text = {row.text: row.score for row in scored}
    assert all(0 <= row.score == score_by_text[row.text] <= 1 for row in scored)
    assert score_by_text[None] == score_by_text[""]
    return [score_by_text[text] for _, text in rows]


def test_learns_toxicity_without_negative_labels(spark):
    def make_text(n: int) -> str:
        return random_text(40, n) + (
            f", {INSULTS[n % 3].title()}!" if n % 5 == 0 else ""
        )

    # Only one in four toxic texts has a positive label; the rest are unlabelled.
    docs = with_conflicting_columns(
        make_documents(spark, [(n, make_text(n)) for n in range(1200)] + EDGE_CASE_ROWS)
    )
    positive_labels = make_labels(spark, [(n, 1) for n in range(0, 1200, 20)])
    model = fit_toxicity(
        docs, positive_labels, "verdict", prior=0.2, max_unlabelled=1000
    )
    test_rows = [(n, make_text(n)) for n in range(2000, 2100)]
    test_rows += [
        (0, f"{random_text(200_000, 1)} {INSULTS[0]}"),
        (5, f"{INSULTS[1]}s {INSULTS[2]}ed"),
    ]
    predicted = [
        score >= 0.5 for score in scores(spark, model, test_rows + EDGE_CASE_ROWS)
    ]
    assert predicted == [n % 5 == 0 for n, _ in test_rows] + [False] * len(
        EDGE_CASE_ROWS
    )


def test_distinguishes_repeated_stem_from_single_occurrence(spark):
    def make_text(n: int) -> str:
        variants = [
            f"{INSULTS[0]}{random_text(1, n + i)}"
            for i in range(2 if n % 5 == 0 else n % 2)
        ]
        return " ".join([random_text(40, n), *variants])

    docs = make_documents(spark, [(n, make_text(n)) for n in range(1200)])
    positive_labels = make_labels(spark, [(n, 1) for n in range(0, 1200, 15)])
    model = fit_toxicity(docs, positive_labels, "verdict", prior=0.2)
    test_rows = [(n, make_text(n)) for n in range(2000, 2100)]
    predicted = [
        score >= 0.5 for score in scores(spark, model, test_rows + EDGE_CASE_ROWS)
    ]
    assert predicted == [n % 5 == 0 for n, _ in test_rows] + [False] * len(
        EDGE_CASE_ROWS
    )


def test_repeated_ambiguous_word_is_not_toxic_in_long_text(spark):
    def make_text(n: int) -> str:
        ambiguous_words = f" {INSULTS[0]}" * 2 if n % 5 < 2 else ""
        return random_text(1000 if n % 5 == 1 else 40, n) + ambiguous_words

    docs = make_documents(spark, [(n, make_text(n)) for n in range(600)])
    positive_labels = make_labels(spark, [(n, 1) for n in range(0, 600, 10)])
    model = fit_toxicity(docs, positive_labels, "verdict", prior=0.2)
    test_rows = [(n, make_text(n)) for n in range(2000, 2050)]
    predicted = [
        score >= 0.5 for score in scores(spark, model, test_rows + EDGE_CASE_ROWS)
    ]
    assert predicted == [n % 5 == 0 for n, _ in test_rows] + [False] * len(
        EDGE_CASE_ROWS
    )


def make_rows_with_insults(ids: range) -> list[tuple]:
    return [
        (n, random_text(40, n) + (f" {INSULTS[n % 3]}" if n % 5 == 0 else ""))
        for n in ids
    ]


def test_training_deduplicates_copies_of_long_toxic_text(spark):
    toxic_text = f"{random_text(2500, -1)} {INSULTS[0]}"
    models = []
    for n_copies in (1, 2000):
        rows = make_rows_with_insults(range(1200)) + [
            (5000 + n, toxic_text) for n in range(n_copies)
        ]
        label_rows = [(n, int(n % 5 == 0 or n >= 5000)) for n, _ in rows if n % 2 == 0]
        models.append(
            fit_toxicity(
                make_documents(spark, rows), make_labels(spark, label_rows), "verdict"
            )
        )
    baseline, model = models
    test_rows = make_rows_with_insults(range(2000, 2100))
    scored = zip(test_rows, scores(spark, model, test_rows + EDGE_CASE_ROWS))
    assert sum((score >= 0.5) != (n % 5 == 0) for (n, _), score in scored) == 0
    assert (
        np.array_equal(model.weights, baseline.weights) and model.bias == baseline.bias
    )


def test_every_feature_with_enough_support_has_nonzero_weight(spark):
    toxic_text = random_text(40_000, -1)
    rows = [(n, f"{toxic_text} {n}" if n < 6 else str(n)) for n in range(200)]
    labels = make_labels(spark, [(n, int(n < 6)) for n in range(200)])
    model = fit_toxicity(make_documents(spark, rows), labels, "verdict")
    toxic_features, benign_features = (
        toxicity.words_and_stems(pa.array(texts)).features
        for texts in ([toxic_text], [text for _, text in rows[6:]])
    )
    toxic_only_features = np.setdiff1d(toxic_features, benign_features)
    assert (
        np.count_nonzero(model.weights[toxic_only_features])
        == len(toxic_only_features)
        > 2**15
    )


def test_distributed_training_matches_local_training(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 3)
    docs = make_documents(spark, make_rows_with_insults(range(600)) + EDGE_CASE_ROWS)
    positive_labels = make_labels(spark, [(n, 1) for n in range(0, 600, 10)])
    local_model = fit_toxicity(docs, positive_labels, "verdict", prior=0.2)
    monkeypatch.setattr(toxicity, "MANY_CUE_USES", 0)
    distributed_model = fit_toxicity(docs, positive_labels, "verdict", prior=0.2)
    assert local_model.weights.any() and np.allclose(
        distributed_model.weights, local_model.weights
    )
    assert distributed_model.bias == pytest.approx(local_model.bias)


def test_risk_estimate_stays_non_negative():
    """Each positive example has a unique feature, which an unbounded estimator would overfit."""
    positives = SparseRows(np.arange(20), np.ones(20), np.arange(21))
    unlabelled = SparseRows(np.empty(0, int), np.empty(0), np.zeros(101, int))
    weights, bias = minimise_risk(positives, unlabelled, 20, prior=0.3)
    assert sigmoid(bias) - 0.3 * sigmoid(positives.dot(weights) + bias).mean() > -0.02


def test_quality_model_generalises_to_unseen_words_and_ignores_partitioning(spark):
    def make_text(n: int) -> str:
        words = random_text(30 + n % 50, n).split()
        low_quality = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:1] * len(words)),
        ]
        return low_quality[n % 3] if n % 4 == 0 else " ".join(words).capitalize() + "."

    docs = with_conflicting_columns(
        make_documents(spark, [(n, make_text(n)) for n in range(400)] + EDGE_CASE_ROWS)
    )
    labels = make_labels(spark, [(n, int(n % 4 > 0)) for n in range(-3, 400)])
    model, repartitioned_model = (
        fit_quality(df, labels, "verdict", 300) for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    test_rows = [
        *((n, make_text(n)) for n in range(1000, 1100)),
        (1, random_text(200_000, 1)),
    ]
    predicted = [
        score >= 0.3 for score in scores(spark, model, test_rows + EDGE_CASE_ROWS)
    ]
    assert predicted[: len(test_rows)] == [n % 4 > 0 for n, _ in test_rows]


def test_ftrl_update_matches_manual_calculation():
    optimizer = FtrlOptimizer(3, alpha=1, beta=1, l1=0.1, l2=0.5)
    optimizer.update(np.array([0, 1]), np.array([1.0, 0.1]), 1)
    # The gradients are -0.5 and -0.05; the second is too small to exceed the L1 threshold.
    assert optimizer.weights(np.arange(3)) == pytest.approx(
        [(0.5 - 0.1) / (1 + 0.5 + 0.5), 0, 0]
    )


@pytest.mark.parametrize("fit, expected", [(fit_toxicity, 0.25), (fit_quality, 0.5)])
def test_scores_are_constant_without_valid_labels(spark, fit, expected):
    model = fit(
        make_documents(spark, EDGE_CASE_ROWS),
        make_labels(spark, [(-1, None), (None, 1)]),
        "verdict",
    )
    assert all(
        math.isclose(score, expected) for score in scores(spark, model, EDGE_CASE_ROWS)
    )


def test_sampling_respects_limit_and_drops_invalid_or_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (None, 1),
        (9, 1),
    ]
    valid_labels = get_valid_labels(make_labels(spark, rows), "verdict")
    docs = make_documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    assert sorted(sample_texts(docs, valid_labels, 2).collect()) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert sample_texts(docs, valid_labels, 1).count() == 1


def test_training_folds_exclude_held_out_rows(spark, tiny_dir):
    for df in read_training_folds(spark, tiny_dir):
        assert df.select(is_held_out()).distinct().collect() == [(False,)]
