"""Tests that 1,000-page chains give exact results in few iterations. Each iteration writes a table."""

from itertools import pairwise, permutations

from linkloom.operators import components, cores
from tests.builders import collect_rows, table


def chain(prefix: str, length: int = 1000) -> list[str]:
    return [f"{prefix}{i}" for i in range(length)]


def test_bow_tie_converges_quickly_on_long_paths(spark, saved_tables):
    zones = {"core": ["X", "Y"], "in": chain("I", 300), "out": chain("O")}
    zones |= {"attached": chain("T", 300), "apart": chain("Z", 3)}
    links = [
        *pairwise([*zones["in"], "X", "Y", "X", *zones["out"]]),
        *pairwise(zones["apart"]),
    ]
    links += pairwise(["I7", *zones["attached"]])
    actual = components.label_bow_tie(table(spark, links, "link_pairs"))
    assert dict(collect_rows(actual)) == {
        page: zone for zone, pages in zones.items() for page in pages
    }
    assert len(saved_tables) <= 150


def test_core_numbers_converge_quickly_on_long_paths(spark, saved_tables):
    tail = chain("Tail")
    branch = chain("Twig", 300)
    cycle = chain("Loop")
    links = [
        *permutations("WXYZ", 2),
        *pairwise(["W", *tail]),
        *pairwise(["Tail500", *branch]),
    ]
    links += [*pairwise(["X", *cycle, "Y"]), ("Alone", "Alone")]
    expected = {"Alone": 0} | dict.fromkeys(tail + branch, 1) | dict.fromkeys(cycle, 2)
    actual = cores.find_core_numbers(table(spark, links, "link_pairs"))
    assert dict(collect_rows(actual)) == expected | dict.fromkeys("WXYZ", 3)
    assert len(saved_tables) <= 50
