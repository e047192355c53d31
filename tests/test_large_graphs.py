"""Small-scale tests of the optimizations that limit disk, memory and shuffles on large graphs."""

import numpy as np
import pytest

from linkloom.learning import subjects, vectors
from linkloom.operators import (
    components,
    matrix,
    ranking,
    search,
    sets,
    triangles,
)
from linkloom.operators.network import EdgeLayout
from linkloom.runtime.scratch import SHUFFLE_CLEANUP, Scratch
from linkloom.runtime.skew import HotKeys, salted_join
from tests.brute_force import ReferenceGraph
from tests.builders import make_edge_case_pairs, collect_rows, table

REFERENCE_GRAPH = ReferenceGraph(make_edge_case_pairs())

# Nearly all edges are inside a 12-node clique, whose only outgoing edge leads to a 2-node cycle.
CLIQUE = [(f"K{a}", f"K{b}") for a in range(12) for b in range(12)]
CLIQUE += [
    ("In", "K0"),
    ("In", "Side"),
    ("K1", "X"),
    ("X", "Y"),
    ("Y", "X"),
    ("Far", "Off"),
]


@pytest.fixture
def pairs(spark):
    return table(spark, make_edge_case_pairs(), "link_pairs")


@pytest.fixture
def arrays_only(monkeypatch, salting):
    """Force three matrix blocks with a hot source key, and fail on row-per-edge message passing."""
    monkeypatch.setattr(
        matrix, "MAX_LINKS_PER_BLOCK", len(REFERENCE_GRAPH.edges) // 3 + 1
    )
    monkeypatch.setattr(
        EdgeLayout, "send", lambda *_: pytest.fail("sent a row per link")
    )


@pytest.fixture
def laid_out(monkeypatch) -> list[int]:
    """Record the edge count of every ``EdgeLayout`` built for row-based message passing."""
    edge_counts = []
    original_init = EdgeLayout.__init__

    def init_spy(layout, edges, *args):
        edge_counts.append(edges.count())
        original_init(layout, edges, *args)

    monkeypatch.setattr(EdgeLayout, "__init__", init_spy)
    return edge_counts


def test_embeddings_propagate_in_dimension_batches(spark, pairs, monkeypatch):
    passes = []
    original_send = EdgeLayout.send
    original_cleanup = spark.conf.get(SHUFFLE_CLEANUP)

    def send_spy(layout, values):
        passes.append((len(values.columns) - 1, spark.conf.get(SHUFFLE_CLEANUP)))
        return original_send(layout, values)

    monkeypatch.setattr(EdgeLayout, "send", send_spy)
    batched = dict(
        collect_rows(
            vectors.compute_page_embeddings(pairs, dimensions=10, iterations=2)
        )
    )
    assert (
        passes == [(8, "true"), (2, "true")] * 2
        and spark.conf.get(SHUFFLE_CLEANUP) == original_cleanup
    )
    monkeypatch.setattr(vectors, "AXES_PER_PASS", 10)
    unbatched = dict(
        collect_rows(
            vectors.compute_page_embeddings(pairs, dimensions=10, iterations=2)
        )
    )
    assert batched.keys() == unbatched.keys()
    assert all(
        np.allclose(batched[title], unbatched[title], rtol=0, atol=1e-12)
        for title in batched
    )


def test_pairs_sharing_a_small_set_are_not_replicated(spark, monkeypatch):
    set_pairs = spark.range(1, 3001).selectExpr("0L AS src", "id AS dst")
    elements = spark.range(3001).selectExpr(
        "id", "explode(array(1L, 2 + id % 2)) AS item"
    )
    replicated_dfs = []
    original_replicate = HotKeys.replicate

    def replicate_spy(*args):
        replicated_dfs.append(original_replicate(*args))
        return replicated_dfs[-1]

    monkeypatch.setattr(HotKeys, "replicate", replicate_spy)
    actual = sorted(collect_rows(sets.count_shared_items(set_pairs, elements)))
    assert actual == [(0, dst, 2 - dst % 2) for dst in range(1, 3001)]
    assert sum(df.count() for df in replicated_dfs) < elements.count() + 100


def test_salted_self_join_does_not_broadcast_replicated_rows(spark, capsys):
    with Scratch(spark) as scratch:
        df = scratch.save(spark.range(3000).selectExpr("0L AS key", "id"))
        hot_keys = HotKeys.find_paired(df, ["key"])
        salted_join(df, df.toDF("key", "other"), "key", hot=hot_keys).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_message_pass_does_not_shuffle_edges(spark, capsys):
    edges = spark.range(1000).selectExpr("id % 100 AS src", "id DIV 10 AS dst")
    with Scratch(spark) as scratch:
        link_matrix = matrix.LinkMatrix(spark.range(100), edges, scratch)
        sums = link_matrix.run(
            link_matrix.constant(1.0),
            [matrix.MessagePass(lambda _, x: x, lambda _, x: x)],
        )
        assert dict(collect_rows(link_matrix.rows(sums))) == dict.fromkeys(
            range(100), [10.0]
        )
        link_matrix.rows(sums).explain()
    plan_parts = capsys.readouterr().out.partition("InMemoryTableScan")
    assert plan_parts[1] and "Exchange" not in plan_parts[0]


def test_bow_tie_skips_edges_within_core(spark, laid_out):
    actual = components.label_bow_tie(table(spark, CLIQUE, "link_pairs"))
    assert sorted(collect_rows(actual)) == sorted(
        ReferenceGraph(CLIQUE).zones().items()
    )
    assert max(laid_out) < len(CLIQUE) / 4


def reference_pagerank(personalization: dict, adjacency: dict, iterations: int) -> dict:
    ranks = personalization
    for _ in range(iterations):
        previous_ranks = ranks
        ranks = {
            node: 0.15 * personalization.get(node, 0) for node in REFERENCE_GRAPH.nodes
        }
        for node, rank in previous_ranks.items():
            for target in adjacency[node]:
                ranks[target] += 0.85 * rank / len(adjacency[node])
    return ranks


def test_label_propagation_avoids_row_per_edge_messages(spark, pairs, arrays_only):
    seeds = {"a": "P1", "b": "Farm2", "c": "Isle0"}
    reviews = [(title, subject, False, False) for subject, title in seeds.items()]
    predictions = collect_rows(
        subjects.propagate_subject_labels(pairs, table(spark, reviews, "page_reviews"))
    )
    ranks = {
        subject: reference_pagerank({title: 1}, REFERENCE_GRAPH.neighbours, 5)
        for subject, title in seeds.items()
    }
    assert sorted(title for title, *_ in predictions) == REFERENCE_GRAPH.nodes
    for title, subject, confidence in predictions:
        scores = [ranks[candidate][title] for candidate in seeds]
        assert ranks[subject][title] == pytest.approx(max(scores))
        assert confidence == pytest.approx(max(scores) / (sum(scores) or 1), abs=1e-6)


def test_low_ranked_postings_of_frequent_word_are_counted_but_not_sorted(
    spark, monkeypatch
):
    postings = [("the", f"P{n}", 15_000 + 10**7 // (n + 1)) for n in range(2000)]
    postings += [("rare", f"P{n}", 15_000 + n) for n in range(12)]
    row_counts = []
    original_first_per_group = search.first_per_group

    def first_per_group_spy(df, *args):
        row_counts.append(df.count())
        return original_first_per_group(df, *args)

    monkeypatch.setattr(search, "first_per_group", first_per_group_spy)
    actual = search.top_pages_per_word(
        table(spark, postings, "word STRING, title STRING, rank_e5 BIGINT")
    )
    expected = [("rare", n + 1, f"P{11 - n}", 12) for n in range(10)]
    expected += [("the", n + 1, f"P{n}", 2000) for n in range(10)]
    assert (
        sorted(collect_rows(actual.drop("rank_e5"))) == expected
        and sum(row_counts) < 50
    )


def test_strong_components_skip_edges_within_core(spark, laid_out):
    reference = ReferenceGraph(CLIQUE)
    component_by_node = {
        node: reference.strong_component(node) for node in reference.nodes
    }
    actual = components.label_strong_components(table(spark, CLIQUE, "link_pairs"))
    expected = [
        (node, min(c), len(c), reference.traps_rank(c))
        for node, c in component_by_node.items()
    ]
    assert sorted(collect_rows(actual)) == expected and max(laid_out) < len(CLIQUE) / 4


def test_block_matrix_pagerank_matches_row_based_pagerank(spark, request, monkeypatch):
    pages = [
        (title, 1.0, len(links), sorted(links))
        for title, links in REFERENCE_GRAPH.targets.items()
    ]
    edge_cases = [("Twice", 2.0, 3, ["Hub", "Hub", None]), ("Twice", 1.0, 4, ["P1"])]
    edge_cases += [
        ("Uncounted", None, None, ["Unranked"]),
        ("Unranked", 1.0, 5, ["P2"]),
    ]
    records = [(1, *page) for page in pages] + [
        (2, *page) for page in pages[::2] + edge_cases
    ]
    schema = "week INT, title STRING, rank DOUBLE, out_degree INT, links ARRAY<STRING>"

    def compute_ranks() -> dict:
        ranked = ranking.pagerank(table(spark, records, schema), 4, by=["week"])
        return {(week, title): rank for week, title, rank in collect_rows(ranked)}

    expected = compute_ranks()
    request.getfixturevalue("arrays_only")
    monkeypatch.setattr(ranking, "MANY_NODES", 1)
    assert compute_ranks() == pytest.approx(expected, rel=1e-12)


def test_triangle_count_materializes_each_neighbour_pair_once(pairs, monkeypatch):
    row_counts, original_save = [], Scratch.save

    def save_spy(*args, **kwargs):
        saved = original_save(*args, **kwargs)
        row_counts.append(saved.count())
        return saved

    monkeypatch.setattr(Scratch, "save", save_spy)
    actual = triangles.count_triangles(pairs).select("title", "triangles")
    assert sorted(collect_rows(actual)) == [
        (node, REFERENCE_GRAPH.triangles(node)) for node in REFERENCE_GRAPH.nodes
    ]
    assert max(row_counts) <= len(REFERENCE_GRAPH.edges)
