"""Tests for parity sketches and the near-duplicate clustering built on them."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import circles, linked_groups, near_duplicates
from linkloom.llm.parity_sketches import (
    build_bit_sketch,
    compute_join_keys,
    get_candidate_bands,
    find_verified_links,
)
from linkloom.runtime.scratch import Scratch
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents,
    replace_random_words,
    preserves_conflicting_columns,
    multiset,
    random_text,
    table,
    with_conflicting_columns,
)


def assert_equals_brute_force(docs, rows, *args):
    actual = near_duplicates.label_near_duplicates(docs, *args).collect()
    expected = brute_force.near_duplicates(rows, *args)
    assert multiset(actual, "doc_id", "n_shingles", "component_id") == Counter(expected)
    return actual


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 300),
    st.integers(10, 100),
    st.floats(0, 1),
    st.sampled_from([30, 58, 64]),
)
def test_sets_at_similarity_threshold_share_join_key_and_are_linked(
    n_shared, threshold_pct, split_ratio, hash_bits
):
    """With few ``hash_bits``, all tokens collide in the same buckets, the worst case for a sketch."""
    rng = np.random.default_rng(n_shared)
    tokens = rng.integers(
        2**hash_bits, size=100 * n_shared // threshold_pct, dtype=np.uint64
    )
    n_left_only = round(split_ratio * (len(tokens) - n_shared))
    sets = [np.sort(tokens[: n_left_only + n_shared]), np.sort(tokens[n_left_only:])]
    band = min(
        set.intersection(
            *(set(get_candidate_bands(len(s), threshold_pct)) for s in sets)
        )
    )
    # Mark the shared tokens as the most frequent so that they are selected last.
    keys = [
        compute_join_keys(
            s,
            np.isin(s, tokens[n_left_only : n_left_only + n_shared]),
            band,
            threshold_pct,
        )
        for s in sets
    ]
    assert np.intersect1d(*keys).size
    hamming = np.bitwise_count(
        build_bit_sketch(sets[0], band) ^ build_bit_sketch(sets[1], band)
    ).sum()
    assert hamming <= len(tokens) - n_shared
    assert list(find_verified_links(sets, np.arange(2), threshold_pct)) == [(1, 0)]


def test_cluster_produces_one_link_per_additional_member():
    tokens = np.random.default_rng(1).integers(2**64, size=400, dtype=np.uint64)
    sets = [np.sort(np.append(tokens[:100], token)) for token in tokens[100:]]
    assert len(list(find_verified_links(sets, np.arange(300), 75))) == 299


def make_edge_case_rows() -> list[tuple]:
    words = random_text(200, 1).split()
    long_text = random_text(200_000, 2)
    return [
        # A Jaccard similarity of 3/4 just meets the threshold; 3/5 does not.
        (1, "a b c d e f g"),
        (2, "A  b\tc\nd e f g h"),
        (3, "y z a b c d e f g"),
        (4, "Few words"),
        (5, "few\x0bwords "),
        (6, "few\xa0words"),
        (7, "É"),
        (8, "é"),
        *[(9, None), (10, None), (11, ""), (12, " \n"), (12, " \n")],
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        *[(40 - step, " ".join(words[8 * step : 8 * step + 80])) for step in range(14)],
        *[(50, random_text(40, 3))] * 2,
        (50, random_text(40, 4)),
        (None, random_text(40, 4)),
        (None, random_text(40, 5)),
        (60, long_text),
        (-60, replace_random_words(long_text, 2000, 1)),
    ]


def test_edge_cases_match_brute_force(spark):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows()), "component_id"
    )
    assert preserves_conflicting_columns(
        assert_equals_brute_force(docs, make_edge_case_rows())
    )


def test_keeps_one_row_per_cluster_and_all_blank_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows()), "component_id"
    )
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.schema.names == docs.schema.names
    expected = [1, 3, 4, 6, 7, 8, 9, 10, 11, 12, 12, 27, 50, 50, None, -60]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(expected)


def test_chunking_large_candidate_groups_preserves_links(spark, monkeypatch):
    """Isolated near-duplicate pairs are spread across many chunks of one candidate group."""
    monkeypatch.setattr(circles, "CHUNK_BYTES", 3000)
    shared_prefix = random_text(80, 1)
    distinct_texts = [
        f"{shared_prefix} {random_text(16, seed)}" for seed in range(2, 42)
    ]
    texts = [*distinct_texts, *(f"{text} more" for text in distinct_texts[:20])]
    texts += [
        f"{shared_prefix} {random_text(6 if seed == 50 else 19, seed)}"
        for seed in range(50, 70)
    ]
    texts += [
        replace_random_words(random_text(100, 99), seed % 5, seed)
        for seed in range(100)
    ]
    rows = list(enumerate(texts))
    assert_equals_brute_force(make_documents(spark, rows), rows)


def test_labels_connected_components_across_link_blocks(spark, monkeypatch):
    monkeypatch.setattr(linked_groups, "LINKS_PER_BLOCK", 200)
    chain = random.Random(1).sample(range(500), 500)
    links = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(700, 1000)),
        (2000, 2001),
    ]
    with Scratch(spark) as scratch:
        labels = linked_groups.label_groups(
            table(spark, links, "src BIGINT, dst BIGINT"), scratch
        )
        assert sorted(labels.collect()) == [
            *((node, 0) for node in range(500)),
            *((node, 700) for node in range(700, 1001)),
            *((node, 2000) for node in (2000, 2001)),
        ]
