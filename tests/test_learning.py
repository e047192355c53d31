"""Tests that models meet quality thresholds on held-out rows without label leakage."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.learning import spam, subjects
from linkloom.sources.tables import read_table
from tests.brute_force import ReferenceGraph
from tests.builders import read_lines, collect_rows, table


@pytest.fixture
def pairs(spark, small_dir):
    return read_table(spark, small_dir, "link_pairs")


@pytest.fixture
def verdicts(spark, small_dir):
    return read_table(spark, small_dir, "page_reviews")


@pytest.fixture
def altered(verdicts):
    """Return the page reviews with all held-out labels changed, to detect label leakage."""
    return verdicts.withColumns(
        {
            "is_spam": F.expr("if(held_out, NOT is_spam, is_spam)"),
            "subject": F.expr("if(held_out, 'changed', subject)"),
        }
    )


def read_quality_metrics(output_dir):
    return json.loads(read_lines(output_dir / "quality")[0])


def test_spam_model_meets_auc_threshold_without_leakage(
    pairs, verdicts, altered, small_dir, tmp_path
):
    scores = dict(
        collect_rows(spam.train_and_score_spam(pairs, verdicts, str(tmp_path)))
    )
    assert sorted(scores) == ReferenceGraph.load(small_dir).nodes
    held_out = collect_rows(verdicts.filter("held_out").select("title", "is_spam"))
    scores_and_labels = [
        (scores[title], is_spam) for title, is_spam in held_out if title in scores
    ]
    spam_scores = [score for score, is_spam in scores_and_labels if is_spam is True]
    non_spam_scores = [
        score for score, is_spam in scores_and_labels if is_spam is False
    ]
    auc = np.mean(np.sign(np.subtract.outer(spam_scores, non_spam_scores)) + 1) / 2
    assert auc >= 0.8 and read_quality_metrics(tmp_path)["auc"] == pytest.approx(auc)
    assert (
        dict(collect_rows(spam.score_with_saved_model(pairs, str(tmp_path)))) == scores
    )
    assert (
        dict(collect_rows(spam.train_and_score_spam(pairs, altered, str(tmp_path))))
        == scores
    )


def test_subject_model_meets_accuracy_threshold_without_leakage(
    pairs, verdicts, altered, small_dir, tmp_path
):
    rows = sorted(
        collect_rows(
            subjects.predict_and_evaluate_subjects(pairs, verdicts, str(tmp_path))
        )
    )
    predictions = {title: subject for title, subject, _ in rows}
    assert list(predictions) == ReferenceGraph.load(small_dir).nodes
    assert all(subject and 0 <= confidence <= 1 for _, subject, confidence in rows)
    held_out = collect_rows(
        verdicts.filter("held_out").select("title", "subject").dropna()
    )
    accuracy = np.mean(
        [
            predictions[title] == subject
            for title, subject in held_out
            if title in predictions
        ]
    )
    assert accuracy >= 0.85 and read_quality_metrics(tmp_path)[
        "accuracy"
    ] == pytest.approx(accuracy)
    assert (
        sorted(collect_rows(subjects.propagate_subject_labels(pairs, altered))) == rows
    )


def test_predictions_are_neutral_without_training_data(spark, tmp_path):
    pairs = table(spark, [("A", "B")], "link_pairs")
    reviews = table(
        spark, [("A", "x", True, True), ("Z", "y", False, False)], "page_reviews"
    )
    scores = spam.train_and_score_spam(pairs, reviews, str(tmp_path))
    assert sorted(collect_rows(scores)) == [("A", 0.5), ("B", 0.5)]
    predictions = subjects.propagate_subject_labels(pairs, reviews)
    assert sorted(collect_rows(predictions)) == [("A", None, 0.0), ("B", None, 0.0)]


def score_all_missing_links(links: dict, weights: dict) -> dict:
    nodes = sorted(set(links).union(*links.values()))
    adjacency = np.array(
        [[b != a and b in links.get(a, ()) for b in nodes] for a in nodes], float
    )
    undirected = np.maximum(adjacency, adjacency.T)
    popularity = np.log1p(adjacency.sum(axis=0))
    features = {
        "two_clicks": np.log1p(adjacency @ adjacency),
        "two_clicks_back": np.log1p(adjacency.T @ adjacency.T),
        "shared_sources": np.log1p(adjacency.T @ adjacency),
        "shared_targets": np.log1p(adjacency @ adjacency.T),
        "closeness": np.log1p(
            undirected * (64 / np.maximum(undirected.sum(axis=0) - 1, 1)) @ undirected
        ),
        "links_back": adjacency.T,
        "popularity": popularity,
        "fame": popularity**3 / 100,
        "activity": np.log1p([[len(links.get(node, ()))] for node in nodes]),
    }
    scores = sum(weight * features[feature] for feature, weight in weights.items())
    return {
        src: {
            dst: score
            for dst, score in zip(nodes, row)
            if dst not in (src, *links[src])
        }
        for src, row in zip(nodes, scores)
        if src in links
    }
