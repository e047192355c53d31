"""Tests comparing graph algorithms to brute force on edge-case links, with hot keys salted."""

import random

import pytest

from linkloom.operators import components, cores, link_counts, similarity, triangles
from linkloom.operators.cocitation import most_cocited
from linkloom.operators.communities import find_communities
from linkloom.plans import link_structure
from linkloom.runtime.scratch import Scratch
from tests.brute_force import ReferenceGraph
from tests.builders import make_edge_case_pairs, collect_rows, table
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("salting")

REFERENCE_GRAPH = ReferenceGraph(make_edge_case_pairs())

# A 150-page cycle that links to a 150-page chain ending in a two-page cycle.
LONG_PATHS = [
    *((f"R{n}", f"R{(n + 1) % 150}") for n in range(150)),
    *((f"C{n}", f"C{n + 1}") for n in range(150)),
    ("R7", "C0"),
    ("C150", "C149"),
]


@pytest.fixture
def pairs(spark):
    return table(spark, make_edge_case_pairs(), "link_pairs")


@pytest.mark.parametrize(
    "links", [make_edge_case_pairs(), LONG_PATHS], ids=["odd", "long"]
)
def test_weak_components(spark, links):
    reference = ReferenceGraph(links)
    component_by_node = {
        node: reference.weak_component(node) for node in reference.nodes
    }
    result_df = components.label_weak_components(table(spark, links, "link_pairs"))
    assert_same_rows(
        collect_rows(result_df),
        [(node, min(c), len(c)) for node, c in component_by_node.items()],
    )


@pytest.mark.parametrize(
    "links", [make_edge_case_pairs(), LONG_PATHS], ids=["odd", "long"]
)
def test_strong_components(spark, links):
    reference = ReferenceGraph(links)
    component_by_node = {
        node: reference.strong_component(node) for node in reference.nodes
    }
    result_df = components.label_strong_components(table(spark, links, "link_pairs"))
    expected = [
        (node, min(c), len(c), reference.traps_rank(c))
        for node, c in component_by_node.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_bow_tie_has_all_five_zones(pairs):
    zones = REFERENCE_GRAPH.zones()
    assert len(set(zones.values())) == 5
    assert_same_rows(collect_rows(components.label_bow_tie(pairs)), zones.items())


def test_bow_tie_core_of_acyclic_graph_is_min_title(spark):
    links = [("B", "A"), ("B", "C")]
    result_df = components.label_bow_tie(table(spark, links, "link_pairs"))
    assert_same_rows(collect_rows(result_df), ReferenceGraph(links).zones().items())


@pytest.mark.parametrize("recounts, watched_levels", [(3, 6), (1, 1)])
def test_core_numbers(pairs, monkeypatch, recounts, watched_levels):
    monkeypatch.setattr(cores, "RECOUNTS_PER_PHASE", recounts)
    monkeypatch.setattr(cores, "WATCHED_LEVELS", watched_levels)
    assert_same_rows(
        collect_rows(cores.find_core_numbers(pairs)),
        REFERENCE_GRAPH.core_numbers().items(),
    )


def test_core_numbers_on_sample_table(spark, tiny_dir):
    expected = ReferenceGraph.load(tiny_dir).core_numbers()
    assert_same_rows(
        collect_rows(link_structure.core_numbers(spark, tiny_dir)), expected.items()
    )


def test_triangles(pairs):
    expected = [
        (n, len(REFERENCE_GRAPH.neighbours[n]), REFERENCE_GRAPH.triangles(n))
        for n in REFERENCE_GRAPH.nodes
    ]
    assert_same_rows(
        collect_rows(triangles.count_triangles(pairs).drop("clustering")), expected
    )


def test_triangle_count_scans_neighbours_twice(spark, rows_read):
    links = [(f"K{src}", f"K{dst}") for src in range(60) for dst in range(src)]
    result_df = triangles.count_triangles(table(spark, links, "link_pairs"))
    assert_same_rows(
        collect_rows(result_df), [(f"K{n}", 59, 59 * 58 // 2, 1.0) for n in range(60)]
    )
    # Reads of the per-page tables add up to fewer rows than a third scan would.
    assert rows_read.value < 3 * len(links)


def test_triangle_count_handles_duplicates_self_links_and_nulls(spark):
    links = [
        ("A", "B"),
        ("A", "B"),
        ("B", "A"),
        ("B", ""),
        ("", "A"),
        ("A", "A"),
        ("Tail", "A"),
    ]
    links += [("Alone", "Alone"), ("A", None), (None, "Nowhere"), (None, None)]
    result_df = triangles.count_triangles(table(spark, links, "link_pairs"))
    expected = [("A", 3, 1, 1 / 3), ("B", 2, 1, 1.0), ("", 2, 1, 1.0)]
    assert_same_rows(
        collect_rows(result_df), [*expected, ("Tail", 1, 0, 0.0), ("Alone", 0, 0, 0.0)]
    )


@pytest.mark.parametrize("list_page_size", [1, 9, 100])
def test_cocitation_is_exact_for_any_list_page_size(pairs, list_page_size):
    expected = [
        (node, position, *related)
        for node in REFERENCE_GRAPH.nodes
        for position, related in enumerate(REFERENCE_GRAPH.most_cocited(node), 1)
    ]
    result_df = most_cocited(pairs, list_page_size=list_page_size)
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similar_link_sets_finds_all_pairs(pairs, threshold):
    result_df = similarity.similar_link_sets(pairs, threshold)
    assert_same_rows(collect_rows(result_df), REFERENCE_GRAPH.similar_pairs(threshold))


def test_similar_pages_are_grouped_by_connected_component(pairs):
    similarity_graph = ReferenceGraph(
        (a, b) for a, b, _ in REFERENCE_GRAPH.similar_pairs(0.85)
    )
    component_by_node = {
        node: similarity_graph.weak_component(node) for node in similarity_graph.nodes
    }
    expected = [(node, min(c), len(c)) for node, c in component_by_node.items()]
    assert_same_rows(
        collect_rows(similarity.group_similar_pages(pairs, 0.85)), expected
    )


def test_backlink_chunks_contain_all_sources_in_order(pairs):
    expected = []
    for node, sources in REFERENCE_GRAPH.sources.items():
        chunks = [
            sorted(sources)[start : start + 4] for start in range(0, len(sources), 4)
        ]
        for chunk_no, chunk in enumerate(chunks, 1):
            expected.append((node, chunk_no, len(chunk), chunk, len(sources)))
    assert_same_rows(collect_rows(link_counts.chunk_backlinks(pairs, 4)), expected)


def test_communities_are_modular_connected_and_deterministic(spark, tiny_dir):
    reference = ReferenceGraph.load(tiny_dir)
    rows = collect_rows(link_structure.link_communities(spark, tiny_dir))
    community_by_node = {title: label for title, label, _ in rows}
    assert (
        sorted(community_by_node) == reference.nodes
        and reference.modularity(community_by_node) >= 0.4
    )
    for title, label, size in rows:
        members = [node for node in reference.nodes if community_by_node[node] == label]
        assert (label, size) == (
            members[0],
            len(members),
        ) and label in reference.weak_component(title)
    reordered_df = table(spark, sorted(reference.edges), "link_pairs").repartition(3)
    assert_same_rows(collect_rows(find_communities(reordered_df)), rows)


def test_cocitation_of_overlapping_list_pages_does_not_materialize_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    targets = [f"T{n}" for n in range(80)]
    links = [(f"List{n}", dst) for n in range(40) for dst in rng.sample(targets, 30)]
    reference = ReferenceGraph(links)
    expected = [
        (node, position, *related)
        for node in reference.nodes
        for position, related in enumerate(reference.most_cocited(node), 1)
    ]
    row_counts, original_save = [], Scratch.save

    def save_and_record_count(*args, **kwargs):
        saved_df = original_save(*args, **kwargs)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_and_record_count)
    result_df = most_cocited(table(spark, links, "link_pairs"), list_page_size=10)
    assert_same_rows(collect_rows(result_df), expected)
    # Nearly all 6,320 ordered target pairs are co-cited, but the full set is never materialized.
    assert max(row_counts) <= len(links)


def assert_cocited_equals_brute_force(spark, links, list_page_size):
    reference = ReferenceGraph(links)
    expected = [
        (node, position, *related)
        for node in reference.nodes
        for position, related in enumerate(reference.most_cocited(node), 1)
    ]
    result_df = most_cocited(
        table(spark, links, "link_pairs"), list_page_size=list_page_size
    )
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_cocitation_scans_links_three_times(spark, rows_read):
    links = [(f"S{src}", f"T{dst}") for src in range(300) for dst in range(12)]
    assert_cocited_equals_brute_force(spark, links, list_page_size=20)
    # Reads of the page and pair tables add up to fewer rows than a fourth scan would.
    assert rows_read.value < 4 * len(links)


def test_cocitation_of_list_pages_handles_duplicates_self_links_and_nulls(spark):
    links = [(src, f"T{dst}") for src in ("List1", "List2") for dst in range(9)] * 2
    # This page exceeds list_page_size only because of targets that no other page cites.
    links += [
        ("Long", dst) for dst in ("T7", "T8", "X", "Only1", "Only2", "Only3", "Long")
    ]
    links += [
        ("", "T8"),
        ("", "X"),
        ("X", "X"),
        ("X", "T8"),
        (None, "T7"),
        (None, "X"),
        ("", None),
    ]
    assert_cocited_equals_brute_force(spark, links, list_page_size=4)


def test_cocitation_without_links_between_pages(spark):
    assert_cocited_equals_brute_force(spark, [("A", "A"), ("A", None), (None, None)], 4)
