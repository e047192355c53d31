"""Validate corpus queries on the sample tables against SQL, brute force or held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest

from linkloom.llm import queries, sql
from tests.llm import brute_force
from tests.llm.samples import multiset, read_stored_rows


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near duplicates", "nearest vectors", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(statement))
    actual = query(spark, small_dir).toArrow()
    columns = expected.column_names
    assert (actual.column_names, actual.schema.types) == (
        columns,
        expected.schema.types,
    )
    assert multiset(actual.to_pylist(), *columns) == multiset(
        expected.to_pylist(), *columns
    )


def test_assigns_each_document_one_slot_in_balanced_shards(spark, small_dir):
    rows = queries.shard_assignments(spark, small_dir).collect()
    assert multiset(
        rows, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    expected_slots = [
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    ]
    assert multiset(rows, "shard", "slot") == Counter(expected_slots)


def test_repeat_removal_matches_brute_force(spark, tiny_dir):
    ids, texts = zip(*read_stored_rows(tiny_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            digest(retained),
        )
        for doc_id, text, (spans, retained) in zip(
            ids, texts, brute_force.remove_repeated_spans(texts, 200)
        )
    ]
    assert any(
        0 < removed_bytes < total_bytes
        for _, total_bytes, removed_bytes, _, _ in expected
    )
    assert sorted(queries.repeat_removal(spark, tiny_dir).collect()) == sorted(expected)


def test_token_ids_match_reference_and_round_trip(spark, small_dir):
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = brute_force.rank_encoder().encode_ordinary(text)
        joined_ids = " ".join(map(str, ids))
        expected.append(
            (doc_id, len(ids), digest(joined_ids.encode()), digest(text.encode()))
        )
    assert sorted(queries.token_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )


def test_token_counts_match_reference(spark, small_dir):
    ids, texts = zip(*read_stored_rows(small_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(ids, texts, brute_force.json_token_counts(texts))
    ]
    assert sorted(queries.token_counts(spark, small_dir).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_classifier_halves_majority_class_baseline_errors(
    spark, small_dir, query, label, threshold
):
    rows = query(spark, small_dir).collect()
    assert multiset(rows, "doc_id") == Counter(
        read_stored_rows(small_dir, "documents", "doc_id")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labels = dict(read_stored_rows(small_dir, "labels", "doc_id", label))
    eval_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    baseline_errors = min(Counter(expected for _, expected in eval_pairs).values())
    assert (
        sum(predicted != expected for predicted, expected in eval_pairs)
        <= baseline_errors / 2
    )
