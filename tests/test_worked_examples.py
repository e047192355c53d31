"""Tests for catalog queries on small tables with hand-calculated expected results."""

import pyarrow.parquet as pq
import pytest

from linkloom.plans.catalog import all_queries
from tests.builders import arrow_table, page, collect_rows
from tests.comparison import assert_same_rows


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        for name, rows in tables.items():
            pq.write_table(arrow_table(rows, name), tmp_path / f"{name}.parquet")
        assert_same_rows(
            collect_rows(all_queries()[query_name](spark, str(tmp_path))), expected
        )

    return assert_query_result


def dump(**corpora: list[tuple[str, str]]) -> list[tuple]:
    lines = [
        (corpus, page(*fields)) for corpus, pages in corpora.items() for fields in pages
    ]
    return [(line_no, *line) for line_no, line in enumerate(lines, start=1)]


def make_snapshot_rows(**pages: tuple[float, str]) -> list[tuple]:
    return [
        (title, rank, len(links), list(links)) for title, (rank, links) in pages.items()
    ]


# Includes a duplicate link, a self-link, a reciprocal link and rows with null endpoints.
PAIRS = [*map(tuple, ["AB", "AB", "BA", "AA", "AC"]), (None, "C"), ("D", None)]


def test_repeated_title_audit(check):
    lines = dump(
        x=[("A", "[[C]] [[D]]"), ("A", "[[C]] [[B]]"), ("a", ""), ("E", ""), ("E", "")],
        y=[("A", "[[b]] [[C]]")],
    )
    check(
        "repeated_title_audit",
        [("A", 3, 2, 2, 2, 1), ("E", 2, 1, 1, 4, 0)],
        dump_lines=lines,
    )


def test_anchor_text_index(check):
    labels = " ".join(f"[[T|{label}]]" for label in "edcb")
    lines = dump(
        x=[("A", "[[t| z ]] [[T|]]"), ("A", "[[T|z]]"), ("T", f"[[T#s|z]] {labels}")]
    )
    anchors = [("z", 2), ("T", 1), ("b", 1), ("c", 1), ("d", 1)]
    expected = [
        ("T", position, *anchor) for position, anchor in enumerate(anchors, start=1)
    ]
    check("anchor_text_index", expected, dump_lines=lines)


def test_wanted_pages(check):
    lines = dump(
        x=[("A", "[[A]] [[Z]] [[N]] [[Z]]"), ("B", "[[Z]] [[M]]"), ("B", "[[Unkept]]")],
        y=[("N", "")],
    )
    expected = [("x", "Z", 2, 0, 1), ("x", "M", 1, 0, 2), ("x", "N", 1, 1, 3)]
    check("wanted_pages", expected, dump_lines=lines)


def test_compare_corpus_rankings(check):
    # In corpus x, A has rank 0.15 and B has 1; in corpus y, A has rank 1 and C has 0.15.
    lines = dump(x=[("A", "[[B]]")], y=[("A", "[[A]]"), ("C", "")], z=[("Other", "")])
    check("compare_corpus_rankings", [("x", "y", 1, 1, 0.15 / 1.15)], dump_lines=lines)


def test_category_rank_totals(check):
    lines = dump(
        x=[
            (
                "B",
                "[[Category:Tie|key]] [[Category: All ]] [[category:No]] [[Category:]]",
            ),
            ("A", "[[Category:Tie]]"),
            ("A", "[[Category:Tie]]"),
            ("Self", "[[Self]] [[Category:All]]"),
        ]
    )
    expected = [("Tie", 2, 0.3, "A"), ("All", 2, 1.15, "Self")]
    check("category_rank_totals", expected, dump_lines=lines)


def test_top_rank_contributors(check):
    graph = make_snapshot_rows(
        T=(4.0, "TX"), C=(1.0, "T"), B=(1.0, "T"), A=(1.0, "T"), D=(9.0, "")
    )
    expected = [
        ("T", 1, "T", 2.0, 0.4),
        ("T", 2, "A", 1.0, 0.2),
        ("T", 3, "B", 1.0, 0.2),
    ]
    check(
        "top_rank_contributors",
        [*expected, ("X", 1, "T", 2.0, 1.0)],
        graph_snapshot=graph,
    )


def test_rank_concentration(check):
    graph = make_snapshot_rows(A=(2.0, ""), B=(5.0, ""), C=(2.0, ""), D=(1.0, ""))
    buckets = [(1, 5.0, 0.5), (26, 2.0, 0.7), (51, 2.0, 0.9), (76, 1.0, 1.0)]
    expected = [(bucket, 1, rank, rank, rank, share) for bucket, rank, share in buckets]
    check("rank_concentration", expected, graph_snapshot=graph)


def test_damping_sweep(check):
    expected = []
    for damping_pct in (50, 70, 85, 95):
        base_rank = 1 - damping_pct / 100
        tied_rank = base_rank + damping_pct / 100 * base_rank / 2
        ranks = [("S", 1.0), ("B", tied_rank), ("C", tied_rank), ("A", base_rank)]
        expected += [
            (damping_pct, *row, position) for position, row in enumerate(ranks, start=1)
        ]
    check(
        "damping_sweep",
        expected,
        graph_snapshot=make_snapshot_rows(A=(7.0, "CB"), S=(7.0, "S")),
    )


def test_degree_distribution(check):
    expected = [("in", 1, 2, 1.0), ("in", 2, 1, 1 / 3)]
    expected += [("out", 0, 1, 1.0), ("out", 1, 1, 2 / 3), ("out", 3, 1, 1 / 3)]
    check("degree_distribution", expected, link_pairs=PAIRS)


def test_mutual_links(check):
    expected = [("A", 2, 1, 1, 0.5), ("B", 1, 1, 1, 1.0), ("C", 0, 1, 0, None)]
    check("mutual_links", expected, link_pairs=PAIRS)


def test_page_link_counts(check):
    lines = dump(
        x=[("A", "[[a]] [[A|x]] [[B]] [[#s]] [[c:d]]"), ("A", ""), ("b", "[[b]]")]
    )
    expected = [
        (1, "A", 5, 3, 2, True),
        (2, "A", 0, 0, 0, False),
        (3, "b", 1, 1, 1, False),
    ]
    check("page_link_counts", expected, dump_lines=lines)


def test_clean_link_targets(check):
    text = "[[ alpha]] [[iPod|x]] [[ß#s]] [[#a:b]] [[#a]] [[ |x]]"
    lines = dump(x=[("A", text), ("A", "[[iPod|x]]"), ("Talk:A", "[[Unseen]]")])
    expected = [(" alpha", "kept", "alpha", 1), ("iPod|x", "kept", "IPod", 2)]
    expected += [("ß#s", "kept", "SS", 1), ("#a:b", "colon", None, 1)]
    expected += [("#a", "anchor", None, 1), (" |x", "empty", None, 1)]
    check("clean_link_targets", expected, dump_lines=lines)
