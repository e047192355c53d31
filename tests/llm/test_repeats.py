"""Tests for suffix arrays and the substring deduplication built on them."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from linkloom.llm import repeats, stretches
from linkloom.llm.suffix_arrays import compute_permuted_lcp, suffix_array
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents,
    preserves_conflicting_columns,
    multiset,
    random_text,
    with_conflicting_columns,
)


def assert_equals_brute_force(docs, rows, width):
    actual = repeats.find_repeats(docs, width).collect()
    expected = brute_force.remove_repeated_spans([text for _, text in rows], width)
    assert Counter(
        (row.doc_id, *map(tuple, row.removed_spans), bytes(row.kept)) for row in actual
    ) == (
        Counter(
            (doc_id, *spans, retained)
            for (doc_id, _), (spans, retained) in zip(rows, expected)
        )
    )
    return actual


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=80)
    | st.lists(st.integers(1, 257), max_size=40)
)
@example([1] * 500)
@example(list(random_text(300, 1).encode() * 2))
def test_suffix_array_and_lcp_match_brute_force(symbols):
    symbols = [*symbols, 0]
    text = np.array(symbols, np.uint16)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: symbols[start:])
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(order)
    ]
    assert compute_permuted_lcp(text, order)[order].tolist() == [0, *expected_lcp]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=50), min_size=1),
    st.integers(1, 9),
    st.integers(0, 8),
)
def test_identical_windows_share_key_regardless_of_position(
    texts, anchor_width, extra_width
):
    width = anchor_width + extra_width
    keys_by_window = defaultdict(set)
    positions = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stretches, "BLOCK_WINDOWS", 16)
        spans = stretches.find_anchored_spans(pa.array(texts), width, anchor_width)
    for text_index, start, n_windows, key, _ in zip(*spans):
        for offset in range(start, start + n_windows):
            keys_by_window[texts[text_index][offset : offset + width]].add(key)
            positions.append((text_index, offset))
    assert positions == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - width + 1)
    ]
    assert all(len(keys) == 1 for keys in keys_by_window.values())


def test_edge_cases_match_brute_force(spark):
    passage = random_text(60, 1).replace("é", "e")
    source_text = random_text(30, 2)
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"({passage[:199]})"),
        (4, "a" * 201),
        (5, "b" * 200),
        (6, None),
        (7, ""),
        (None, f"{random_text(50, 3)} {random_text(9, 4)} {random_text(50, 3)}"),
        (None, random_text(80, 5)),
        *[(8, random_text(70, 6))] * 2,
        (8, random_text(70, 7)),
        # Documents 9 and 10 concatenate to document 11; matches must not cross document boundaries.
        (9, source_text[:150]),
        (10, source_text[-150:]),
        (11, source_text[:150] + source_text[-150:]),
        (
            12,
            f"{random_text(30_000, 8)} {random_text(3000, 9)} {'ha' * 20_000} {random_text(3000, 9)}",
        ),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "kept")
    assert preserves_conflicting_columns(assert_equals_brute_force(docs, rows, 200))


@pytest.mark.parametrize(
    "most, width", [(repeats.MAX_STRETCHES_PER_ANCHOR, 1), (3, 14)]
)
def test_splits_skewed_anchors_without_losing_repeats(spark, monkeypatch, most, width):
    monkeypatch.setattr(repeats, "MAX_STRETCHES_PER_ANCHOR", most)
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("abc", [20, 20, 1], k=5 * n))) for n in range(30)]
    assert_equals_brute_force(
        make_documents(spark, [*rows, (30, "z")]), [*rows, (30, "z")], width
    )


def test_removal_preserves_utf8_boundaries_and_columns(spark):
    # "é" and "è" share their first UTF-8 byte, so the repeat ends mid-character.
    rows = [(1, "A-same-é1"), (2, "B-same-è2"), (3, None), (4, "")]
    docs = with_conflicting_columns(make_documents(spark, rows), "kept")
    deduplicated = repeats.remove_repeats(docs, 6)
    assert deduplicated.schema.names == docs.schema.names
    expected = [
        (1, "A1", "mine"),
        (2, "B2", "mine"),
        (3, None, "mine"),
        (4, "", "mine"),
    ]
    assert multiset(deduplicated.collect(), "doc_id", "text", "kept") == Counter(
        expected
    )
