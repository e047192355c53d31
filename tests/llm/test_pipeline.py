"""End-to-end test of the corpus pipeline, and empty-input tests for every corpus query."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.llm import queries
from tests.llm.brute_force import rank_encoder
from tests.llm.samples import replace_random_words, multiset, random_text

TABLES = ("documents", "labels", "benchmark", "embeddings")


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    benchmark_text = random_text(20, -1000)
    passage = random_text(60, -2000)
    clean = [(n, random_text(80, n)) for n in range(100)] + [
        (100, None),
        (101, ""),
        (None, "no id"),
    ]
    # The insult is made up for the test.
    toxic = [(n, f"{random_text(80, n)} snarfwit") for n in range(200, 240)]
    duplicates = [
        clean[1],
        (300, clean[2][1]),
        (301, replace_random_words(clean[3][1], 1, 1)),
    ]
    with_repeats = [
        (400, f"{random_text(90, 400)}<{passage}>"),
        (401, f"[{passage}]{random_text(90, 401)}"),
    ]
    contaminated = [(500, f"{random_text(80, 500)} {benchmark_text}")]
    ids, texts = zip(*clean, *toxic, *duplicates, *with_repeats, *contaminated)
    extra_columns = {
        name: [1] * len(ids) for name in ("n_chars", "score", "row", "kept", "n_words")
    }
    labelled_ids = [*range(0, 100, 2), *range(200, 240, 2)]
    tables = {
        "documents": {"doc_id": ids, "text": texts, **extra_columns},
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(n >= 200) for n in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        *tables["documents"],
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    rows = result.collect()
    repeats_removed = [
        (400, f"{random_text(90, 400)}<>"),
        (401, f"[]{random_text(90, 401)}"),
    ]
    assert multiset(rows, "doc_id", "text") == Counter(clean + repeats_removed)
    for row in rows:
        assert (
            row.token_ids == rank_encoder().encode_ordinary(row.text or "")
            and row.round_trips
        )
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert row.score == row.row == row.kept == row.n_words == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.shard_assignments,
        queries.repeat_removal,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.nearest_vectors,
        queries.benchmark_overlap,
        queries.token_round_trip,
        queries.quality_scores,
        queries.token_counts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_result(spark, tiny_dir, tmp_path, query):
    for name in TABLES:
        empty_table = pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
