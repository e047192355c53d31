"""Tests for exact top-k maximum inner product search."""

import math
import random

import numpy as np
import pytest

from linkloom.llm import top_k
from tests.llm.samples import table, with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def search(embeddings, k: int) -> list[tuple]:
    vectors = top_k.quantize_vectors(embeddings)
    return sorted(
        top_k.top_inner_products(
            vectors.filter("vec_id % 10 = 0"), vectors, k
        ).collect()
    )


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector)) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in {row for row in vectors if row[0] % 10 == 0}:
        candidates = (row for row in vectors if row[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(results)


def test_ties_and_edge_cases_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTOR_BLOCK", 200)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 40)
    rng = random.Random(1)
    rows = [(n, [rng.randint(-2, 2) / 4 for _ in range(3)]) for n in range(-50, 250)]
    rows += [(300, []), (310, [0.5]), *[(320, [2.0, -(2.0**-12), 0.0, 1.0])] * 3]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 0.0], [-math.inf]]
    invalid_rows = [
        (None, [9.0]),
        *((400 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows + invalid_rows, SCHEMA), "vector", "score", "cell"
    )
    assert search(embeddings, 7) == brute_force(rows, 7)


@pytest.mark.parametrize("ids", [[], [0], [1, 2], [0, 1, 2]])
def test_fewer_than_k_candidates(spark, ids):
    rows = [(n, [1.0 - n, 0.5]) for n in ids]
    assert search(table(spark, rows, SCHEMA), 10) == brute_force(rows, 10)


def test_supports_large_norm_vectors_as_candidates_and_queries(spark):
    rows = [(0, [1.0, 0.0]), (1, [3e6, 0.0]), (2, [0.5, 0.5]), (10, [0.0, 3e6])]
    assert search(table(spark, rows, SCHEMA), 2) == brute_force(rows, 2)


def test_allows_products_beyond_64_bits_that_cancel_or_rank_outside_top_k(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "VECTOR_BLOCK", 1)
    large = 2.0**40
    rows = [
        (0, [large, large]),
        (1, [large, -large]),
        (2, [-large, -large]),
        (3, [1.0, 2.0**-10]),
        (4, [-1.0]),
    ]
    assert search(table(spark, rows, SCHEMA), 3) == brute_force(rows, 3)


@pytest.mark.parametrize("component", [1e30, 2.0**40, -(2.0**40)])
def test_raises_when_result_overflows_int64(spark, component):
    with pytest.raises(Exception, match="beyond 64 bits"):
        search(table(spark, [(0, [2.0**40]), (1, [component])], SCHEMA), 1)


def test_threshold_terminates_search_early():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -3, 2])
    indices, scores, n_scored = top_k.SortedLists(np.arange(20_000), vectors).search(
        query, 10, -1
    )
    assert indices.tolist() == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
    assert (
        scores.tolist() == (vectors[indices] @ query).tolist()
        and n_scored < len(vectors) / 2
    )
