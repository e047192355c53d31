"""Tests for PageRank, its variants and report ordering."""

import pytest

from linkloom.operators import network, rank_analysis, report
from linkloom.operators.graph import build_link_graph, graph_from_pairs, graph_ranks
from linkloom.operators.ranking import (
    advance_graph,
    pagerank,
    pagerank_step,
    rank_each_corpus,
)
from linkloom.runtime.scratch import materialize
from tests.builders import (
    SMALL_DUMP,
    make_graph,
    make_dump_lines,
    make_edge_case_pairs,
    page,
    collect_rows,
    table,
)

# Hand-computed ranks for SMALL_DUMP after one, two and three iterations.
RANKS = {
    "A": (1.0, 1.0, 0.769703125),
    "B": (0.575, 0.575, 0.575),
    "C": (1.425, 1.06375, 1.06375),
    "D": (0.15, 0.15, 0.15),
    "E": (0.575, 0.394375, 0.317609375),
    "Ghost": (0.575, 0.755625, 0.60209375),
}


def after(iterations):
    expected = {title: ranks[iterations - 1] for title, ranks in RANKS.items()}
    return pytest.approx(expected, rel=1e-12)


@pytest.fixture
def graph(spark):
    return build_link_graph(make_dump_lines(spark, SMALL_DUMP))


@pytest.mark.parametrize("iterations", [1, 2, 3])
def test_pagerank_matches_hand_computed_ranks(graph, iterations):
    ranks = dict(collect_rows(pagerank(graph, iterations)))
    assert ranks == after(iterations)
    assert ranks["D"] == 0.15


def test_advance_graph_matches_repeated_pagerank_steps(spark, salting):
    initial_graph = stepwise = graph_from_pairs(
        table(spark, make_edge_case_pairs(), "link_pairs")
    )
    for _ in range(7):
        stepwise = materialize(pagerank_step(stepwise, 0.6))
    actual = advance_graph(initial_graph.repartition(5), 7, 0.6)
    assert sorted(collect_rows(actual.drop("rank"))) == sorted(
        collect_rows(stepwise.drop("rank"))
    )
    assert dict(collect_rows(graph_ranks(actual))) == pytest.approx(
        dict(collect_rows(graph_ranks(stepwise)))
    )


def test_ranks_stay_at_one_on_a_cycle(spark):
    cycle = make_graph(spark, {f"N{n}": [f"N{(n + 1) % 5}"] for n in range(5)})
    assert [rank for _, rank in collect_rows(pagerank(cycle, 4))] == pytest.approx(
        [1.0] * 5
    )


def test_pagerank_handles_title_hash_collisions(graph, monkeypatch):
    original_hash = network.name_hash
    monkeypatch.setattr(network, "name_hash", lambda *args: original_hash(*args) % 2)
    assert dict(collect_rows(pagerank(graph, 3))) == after(3)


def test_corpora_are_ranked_independently(spark):
    other_corpus = make_dump_lines(
        spark, [page("A", "[[D]]"), page("D", "[[A]]")], "other"
    )
    ranks = collect_rows(
        rank_each_corpus(make_dump_lines(spark, SMALL_DUMP).union(other_corpus), 3)
    )
    assert {title: rank for corpus, title, rank in ranks if corpus == "wiki"} == after(
        3
    )
    assert [rank for corpus, _, rank in ranks if corpus == "other"] == pytest.approx(
        [1.0, 1.0]
    )


@pytest.mark.parametrize(
    "iterations, damping", [(0, 0.85), (-1, 0.85), (None, 0.85), (1, 1.5)]
)
def test_pagerank_rejects_invalid_parameters(graph, iterations, damping):
    with pytest.raises(ValueError):
        pagerank(graph, iterations, damping)


def test_mass_trace_tracks_rank_lost_at_dangling_nodes(graph):
    trace = sorted(collect_rows(rank_analysis.trace_rank_mass(graph, 3)))
    assert [total for _, total, *_ in trace] == pytest.approx(
        [4.3, 3.93875, 3.47815625]
    )
    assert trace[0][2:] == pytest.approx((0.725, 2.7, 0.85))


def test_spearman_averages_tied_ranks_and_is_null_for_constant_input(spark):
    rows = [
        ("ties", 1, 1),
        ("ties", 1, 2),
        ("ties", 3, 3),
        ("flat", 1, 5),
        ("flat", 2, 5),
    ]
    actual = rank_analysis.spearman(
        table(spark, rows, "g STRING, a INT, b INT"), "g", "a", "b"
    )
    assert sorted(collect_rows(actual)) == [("flat", 2, None), ("ties", 3, 0.866025404)]


def test_report_sorts_numerically_and_rounds_half_up(spark):
    ranks = {
        "f": 0.25625,
        "e": 0.256259,
        "d": 6000.0,
        "c": 9500.0,
        "b": 30000.0,
        "a": 123456789.0,
    }
    ranks |= {"𐐨": 0.15, "ｚ": 0.15, "up": 0.99995, "minus": -1.5}
    ranking = report.quantize_ranks(
        table(spark, ranks.items(), "title STRING, rank DOUBLE")
    )
    lines = report.format_report(report.number_ranking(ranking)).select(
        "position", "report_line"
    )
    assert sorted(collect_rows(lines)) == [
        (1, "123456789.0000\ta"),
        (2, "  30000.0000\tb"),
        (3, "   9500.0000\tc"),
        (4, "   6000.0000\td"),
        (5, "      1.0000\tup"),
        (6, "      0.2563\te"),
        (7, "      0.2563\tf"),
        (8, "      0.1500\tｚ"),
        (9, "      0.1500\t𐐨"),
        (10, "     -1.5000\tminus"),
    ]
    assert [row[0] for row in collect_rows(report.top_pages(ranking, 6))] == [
        *"abcd",
        "up",
        "e",
    ]
