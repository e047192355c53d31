"""Tests for detecting benchmark contamination in documents."""

import random
import re
from collections import Counter

import pytest

from linkloom.llm import decontamination
from linkloom.runtime.scratch import Scratch
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents,
    preserves_conflicting_columns,
    random_text,
    table,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id BIGINT, text STRING"))


def assert_equals_brute_force(spark, rows, items, width=13):
    docs = with_conflicting_columns(make_documents(spark, rows), "n_words")
    actual = decontamination.find_benchmark_windows(
        docs, make_benchmark(spark, items), width
    ).collect()
    assert preserves_conflicting_columns(actual)
    assert Counter(
        repr((row.doc_id, row.n_words, row.hit_words, row.item_ids)) for row in actual
    ) == (
        Counter(
            repr((doc_id, *brute_force.benchmark_hits(text, items, width)))
            for doc_id, text in rows
        )
    )


def test_odd_rows_equal_brute_force(spark):
    item = random_text(30, 1).split()
    items = [
        (2, " ".join(item)),
        (10, " ".join(item[5:25])),
        (10, "Just two"),
        (10, "Just two"),
    ]
    items += [
        (3, "ÉCOLE"),
        (4, "one 2 three four five"),
        (None, "no name"),
        (5, None),
        (6, " ?! "),
    ]
    rows = [
        (1, "_-_".join(item).replace("a", "A")),
        (2, " ".join(item[:12])),
        (3, " ".join(item[:13])),
        (4, " ".join([*item[:14], "gap", *item[15:]])),
        (5, " ".join(reversed(item))),
        (6, "école École just\tTWO just"),
        (7, "two three four five one 2 three four"),
        (None, "No name"),
        *[(8, "one 2 three four five")] * 2,
        (8, "clean"),
        (9, None),
        (10, ""),
        (11, f"{random_text(100_000, 2)} {' '.join(item[-13:])}"),
    ]
    assert_equals_brute_force(spark, rows, items)


def test_common_shingles_equal_brute_force_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("ab", k=n))) for n in range(60)]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(5, 15)]
    assert_equals_brute_force(spark, rows, items, width=8)


def test_odd_rows_equal_brute_force_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    test_odd_rows_equal_brute_force(spark)


@pytest.mark.parametrize("width", [2, 13])
def test_window_is_verified_regardless_of_rarest_shingle_position(spark, width):
    # Synthetic texts. The fragments make the first shingle the rarest in one item, and the last in the other.
    first = random_text(13, 1).split()
    second = random_text(13, 2).split()
    texts = [" ".join(first[1:]), " ".join(second[:-1])] * 3
    texts += [" ".join([*first[:-1], "other"]), " ".join(["other", *second[1:]])]
    texts += [
        " ".join([random_text(prefix_len, 3), *item, random_text(suffix_len, 4)])
        for item in (first, second)
        for prefix_len, suffix_len in [(0, 0), (1, 20), (20, 0), (20, 20)]
    ]
    items = [(1, " ".join(first)), (2, " ".join(second))]
    assert_equals_brute_force(spark, list(enumerate(texts)), items, width)


def test_window_starting_before_the_text_does_not_match(spark):
    # Synthetic texts. The item's last shingle is the rarest, and in some texts it occurs
    # too close to the start for a full window to fit.
    item = random_text(13, 1).split()
    texts = [" ".join(item[:-1])] * 9 + [
        " ".join([*item[offset:], random_text(20, 2)]) for offset in range(4)
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), [(1, " ".join(item))])


def test_text_columns_are_not_shuffled(spark, monkeypatch, capsys):
    original_save = Scratch.save

    def explain_and_save(scratch, rows):
        rows.explain("formatted")
        return original_save(scratch, rows)

    monkeypatch.setattr(Scratch, "save", explain_and_save)
    rows = [(n, f"{random_text(30, n)} {random_text(20, n % 2)}") for n in range(2, 8)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_equals_brute_force(spark, rows, [(1, random_text(20, 1))])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchange_inputs = re.findall(r"Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not re.search(
        r"\b(text|words)#", " ".join(exchange_inputs)
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_equals_brute_force(spark, [(1, "some words"), (2, None)], [])


def test_drops_rows_with_at_least_five_percent_contaminated_words(spark):
    rows = [
        (1, f"leak {random_text(19, 1)}"),
        (2, f"leak {random_text(20, 1)}"),
        (3, None),
        (3, None),
        (1, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "hit_words")
    clean_df = decontamination.drop_contaminated(
        docs, make_benchmark(spark, [(1, "leak")])
    )
    assert clean_df.schema.names == docs.schema.names
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(rows[1:])
