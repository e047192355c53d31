"""Edge-case tests for maintenance reports and redirects, using synthetic pages."""

from linkloom.operators import site_health
from linkloom.operators.graph import build_link_graph
from linkloom.operators.redirects import collapse_redirects, follow_redirects
from tests.builders import make_dump_lines, page, collect_rows


def redirect(title, target):
    return page(title, f"#Redirect [[{target}]]")


REDIRECTS = [
    *(redirect(f"Hop{n}", f"Hop{n + 1}") for n in range(20)),
    page("Hop20", "[[Hop0]] [[Hop5]] [[Lost]] [[Self]]"),
    redirect("Lost", "Nowhere"),
    redirect("Self", "Self"),
    redirect("Tail", "Ring0"),
    *(redirect(f"Ring{n}", f"Ring{(n + 1) % 3}") for n in range(3)),
    page("Two", "#REDIRECT [[A]] [[B]]"),
]


def test_redirect_chains_are_classified_as_ok_broken_or_loop(spark):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(follow_redirects(make_dump_lines(spark, REDIRECTS)))
    }
    loops = dict.fromkeys(
        ["Self", "Tail", "Ring0", "Ring1", "Ring2"], (None, None, "loop")
    )
    chain = {f"Hop{n}": ("Hop20", 20 - n, "ok") for n in range(20)}
    assert actual == chain | loops | {"Lost": ("Nowhere", 1, "broken")}


def test_collapse_redirects_deduplicates_resolved_targets(spark, salting):
    assert sorted(
        collect_rows(collapse_redirects(make_dump_lines(spark, REDIRECTS)))
    ) == [
        ("Hop20", 1.0, 2, ["Hop20", "Nowhere"]),
        ("Two", 1.0, 2, ["A", "B"]),
    ]


def test_section_lookup_checks_all_dump_lines_of_target_page(spark, salting):
    sections = ["Tight", "Deep", "Second", " Tight |x", "a=b", "a==b", ""]
    sections += ["c=d", "Half", "tight", "tight"]
    lines = [
        page("T", "==Tight== === Deep === == Half== == a=b == ==a==b=="),
        page("T", "== Second =="),
        page(
            "S",
            " ".join(f"[[T#{name}]]" for name in sections) + " [[Missing#X]] [[T|a#b]]",
        ),
    ]
    other_corpus_df = make_dump_lines(
        spark, [page("T", "==Half=="), page("Missing")], "other"
    )
    broken_links_df = site_health.find_broken_section_links(
        make_dump_lines(spark, lines).union(other_corpus_df)
    )
    assert sorted(collect_rows(broken_links_df)) == [
        ("wiki", "S", "T", "Half", 1),
        ("wiki", "S", "T", "c=d", 1),
        ("wiki", "S", "T", "tight", 2),
    ]


def test_near_misses_differ_only_by_case_and_spacing(spark):
    lines = [
        page("A b"),
        page("A B"),
        page("S", "[[A__b]] [[A\u00a0b\u00a0]] [[Á b]] [[A b]]"),
    ]
    near_misses_df = site_health.find_near_misses(
        build_link_graph(make_dump_lines(spark, lines))
    )
    assert sorted(collect_rows(near_misses_df)) == [
        ("A__b", "A B", 2, 1),
        ("A\u00a0b\u00a0", "A B", 2, 1),
    ]


def test_orphans_and_dead_ends_ignore_self_links_and_missing_targets(spark):
    lines = [
        page("A", "[[B]]"),
        page("B", "[[C]]"),
        page("C", "[[Gone]]"),
        page("D", "[[D]]"),
    ]
    assert sorted(
        collect_rows(
            site_health.find_orphans_and_dead_ends(make_dump_lines(spark, lines))
        )
    ) == [
        ("wiki", "A", True, False, 1),
        ("wiki", "C", False, True, 1),
        ("wiki", "D", True, True, 1),
    ]


def test_corpus_without_pages_is_summarized_with_zeros(spark):
    summary_df = site_health.summarize_corpora(
        make_dump_lines(spark, [None, page("Talk:A", "[[B]]")])
    )
    assert collect_rows(summary_df) == [("wiki", 2, 0, 0, 0, 0, 0, 0)]
