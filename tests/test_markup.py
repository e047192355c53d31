"""Tests that title and link parsing follows the documented rules. Edge-case markup is synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.operators import pages
from linkloom.operators.graph import build_link_graph, graph_from_pairs
from tests.builders import SMALL_DUMP, make_dump_lines, page, collect_rows, table

TITLES = {
    "<title>Alpha</title>": "Alpha",
    "<title>iPod</title>": "iPod",
    "<title> A b </title>": " A b ",
    "<title>A &amp; B</title>": "A &amp; B",
    "<title>A</title><title>B</title>": "A",
    "<title></title><title>X</title>": "</title><title>X",
    "<title>A\u2028B</title><title>C</title>": "C",
    "<title></title>": None,
    "<TITLE>A</TITLE>": None,
    "<title>Talk:A</title>": None,
    "<title>Film: The Sequel</title>": None,
    "no title [[A]]": None,
    "": None,
    None: None,
}

LINKS = {
    "[[Alpha]]": ["Alpha"],
    "[[alpha beta]]": ["Alpha beta"],
    "[[iPod]]": ["IPod"],
    "[[Alpha|shown]]": ["Alpha"],
    "[[Alpha#Part]]": ["Alpha"],
    "[[Alpha#Part|shown]]": ["Alpha"],
    "[[Alpha|no #1]]": ["Alpha"],
    "[[#Part]]": [],
    "[[ #Part]]": [],
    "[[|shown]]": [],
    "[[ ]]": [],
    "[[Category:X]] [[fr:X]]": [],
    "[[Alpha|see: this]]": [],
    "[[Alpha#a:b]]": [],
    "[[ alpha]]": ["alpha"],
    "[[alpha\t]]": ["Alpha"],
    "[[\x00a\x1f]]": ["a"],
    "[[a\tb]]": ["A\tb"],
    "[[A b]] [[A_b]]": ["A b", "A_b"],
    "[[A]] [[a]] [[A|x]] [[A#y]]": ["A"],
    "[[File:x.png|a [[Alpha]] b [[Beta]]]]": ["Beta"],
    "[[]]": [],
    "[[]]]": ["]"],
    "[[]] x [[B]]": ["]] x [[B"],
    "[[[A]]]": ["[A"],
    "[[Alpha": [],
    "[http://x.example y]": [],
    "<nowiki>[[A]]</nowiki>": ["A"],
    "#REDIRECT [[A]]": ["A"],
    "[[a &amp; b]]": ["A &amp; b"],
    "[[O&#39;Neil]]": ["O&"],
    "[[éclair]]": ["Éclair"],
    "[[ßx]]": ["SSx"],
    "[[a\u2028b]]": [],
    "[[a\x85b]] [[c]]": ["C"],
    "[[A\u00a0]]": ["A\u00a0"],
    "[[𐐨x]] [[ｚ]]": ["Ｚ", "𐐨x"],
    None: [],
}


def test_article_titles_are_extracted_verbatim(spark):
    actual = dict(
        collect_rows(
            pages.filter_article_lines(make_dump_lines(spark, TITLES)).select(
                "line", "title"
            )
        )
    )
    assert actual == {line: title for line, title in TITLES.items() if title}


def test_extract_page_links_normalizes_links_per_row(spark):
    actual = make_dump_lines(spark, LINKS).select(
        "line", markup.extract_page_links(F.col("line"))
    )
    assert dict(collect_rows(actual)) == LINKS


def test_clean_links_matches_parse_link_target(spark):
    raw_links = pages.extract_links(make_dump_lines(spark, LINKS))
    expected = {
        (line_id, link)
        for line_id, links in enumerate(LINKS.values())
        for link in links
    }
    assert (
        set(collect_rows(pages.clean_links(raw_links).select("line_id", "link")))
        == expected
    )
    targets = raw_links.select(
        "line_id", markup.parse_link_target(F.col("link")).alias("target")
    )
    assert set(collect_rows(targets.dropna())) == expected


def test_unclosed_brackets_are_parsed_in_linear_time(spark):
    actual = make_dump_lines(spark, ["[[A]]" + "[" * 2_000_000]).select(
        markup.extract_page_links(F.col("line"))
    )
    assert collect_rows(actual) == [(["A"],)]


def _texts_strategy(*tokens):
    text = st.lists(st.sampled_from(tokens), max_size=14).map("".join)
    return st.lists(text, min_size=60, max_size=60)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(_texts_strategy("[[", "]]", "[", "]", "a", "\u2028", "\x85", "\n", "𐐨"))
def test_raw_links_match_non_greedy_regex(spark, texts):
    actual = make_dump_lines(spark, texts).select(
        "line", markup.extract_raw_links(F.col("line"))
    )
    for text, links in collect_rows(actual):
        assert links == re.findall("\\[\\[([^\n\r\x85\u2028\u2029]+?)]]", text)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(_texts_strategy("==", "=", " ", "a", "a b", "|", "\u2028"))
def test_extracted_headings_match_substring_search(spark, texts):
    actual = make_dump_lines(spark, texts).select(
        "line", markup.extract_page_headings(F.col("line"))
    )
    for text, headings in collect_rows(actual):
        for name in ("a", "aa", "a b", "a\u2028"):
            assert (name in headings) == (
                f"=={name}==" in text or f"== {name} ==" in text
            )


def test_link_graph_has_one_row_per_article(spark):
    assert sorted(
        collect_rows(build_link_graph(make_dump_lines(spark, SMALL_DUMP)))
    ) == [
        ("A", 1.0, 2, ["B", "C"]),
        ("B", 1.0, 1, ["C"]),
        ("C", 1.0, 2, ["A", "Ghost"]),
        ("D", 1.0, 0, []),
        ("E", 1.0, 2, ["A", "E"]),
    ]


def test_duplicate_titles_keep_lexicographically_smallest_link_list(spark):
    lines = [
        page("T", "[[A b]]"),
        page("T", "[[A]] [[Z]]"),
        page("U", "[[A]]"),
        page("U"),
    ]
    graph = build_link_graph(make_dump_lines(spark, lines))
    assert dict(collect_rows(graph.select("title", "links"))) == {
        "T": ["A", "Z"],
        "U": [],
    }


def test_graph_from_pairs_does_not_normalize_titles(spark):
    pairs = [("a", "b"), ("a", "b"), ("a", " a"), ("a", None), ("c", None), (None, "d")]
    graph = graph_from_pairs(table(spark, pairs, "link_pairs"))
    assert sorted(collect_rows(graph)) == [
        ("a", 1.0, 2, [" a", "b"]),
        ("c", 1.0, 0, []),
    ]
