"""Tests for Hilbert curve indexing and sharding."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from linkloom.llm.sharding import hilbert_index, hilbert_shards, write_shards
from tests.llm.samples import (
    preserves_conflicting_columns,
    multiset,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING, size DOUBLE, unknown STRING"


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3)])
def test_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = [(point,) for point in product(range(2**bits), repeat=dimensions)]
    index = hilbert_index([F.col("cells")[axis] for axis in range(dimensions)], bits)
    ordered_cells = sorted(
        table(spark, cells, "cells ARRAY<BIGINT>").select(index, "cells").collect()
    )
    assert [index for index, _ in ordered_cells] == list(range(len(cells)))
    for (_, cell), (_, next_cell) in pairwise(ordered_cells):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "", f"site{rng.randrange(40):02}", rng.expovariate(1), None)
        for n in range(3200)
    ]
    sharded = hilbert_shards(table(spark, rows, SCHEMA), ["source", "size"], 32, bits=5)
    min_max_exprs = [
        agg_fn(name) for name in ("source", "size") for agg_fn in (F.min, F.max)
    ]
    bounds = (
        write_shards(sharded, str(tmp_path / "shards"))
        .groupBy("shard")
        .agg(*min_max_exprs)
        .collect()
    )
    assert len(bounds) == 32
    assert sum(low <= "site13" <= high for _, low, high, _, _ in bounds) <= 12
    assert sum(low <= 1.0 <= high for _, _, _, low, high in bounds) <= 12


def test_shards_stay_balanced_with_skew_nulls_and_duplicates(spark):
    rows = [(n, "text", "hot", 1.0, None) for n in range(400)]
    rows += [(n, None, f"s{n % 7}", float(n), None) for n in range(400, 500)]
    rows += [
        (None,) * 5,
        (7, "x" * 2_000_000, "", float("nan"), None),
        rows[0],
        rows[0],
    ]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA), "shard", "tie")
    sharded = hilbert_shards(docs, ["source", "size", "unknown"], 5, bits=3)
    assignments = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert multiset(assignments, "doc_id", "text") == Counter(row[:2] for row in rows)
    assert preserves_conflicting_columns(assignments)
    sizes = Counter(row.shard for row in assignments)
    assert sorted(sizes.values()) == [100, 101, 101, 101, 101]
    assignments.sort(key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in assignments] == [
        slot for n in range(5) for slot in range(sizes[n])
    ]
    assert [row.curve for row in assignments] == sorted(
        row.curve for row in assignments
    )
    assert max(multiset(assignments, "task").values()) < len(rows) / 6


def test_size_weighting_balances_partitions_without_changing_assignments(spark):
    rows = [(n, "", "a", 1e6 if n % 10 == 0 else 10.0, None) for n in range(800)]
    docs = table(
        spark, [*rows, (800, "", "a", None, None), (801, "", "a", -1e9, None)], SCHEMA
    )
    unweighted = hilbert_shards(docs, ["size"], 5, bits=4).collect()
    weighted = hilbert_shards(docs, ["size"], 5, bits=4, size="size")
    weighted = weighted.withColumn("task", F.spark_partition_id()).collect()
    assignment_columns = ("doc_id", "shard", "slot")
    assert multiset(weighted, *assignment_columns) == multiset(
        unweighted, *assignment_columns
    )
    large_rows_per_partition = Counter(row.task for row in weighted if row.size == 1e6)
    assert (
        len(large_rows_per_partition) == 8
        and max(large_rows_per_partition.values()) <= 11
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_shards(spark, count):
    docs = table(spark, [(n, "", "a", 1.0, None) for n in range(count)], SCHEMA)
    assignments = hilbert_shards(docs, ["source"], 24, bits=2).collect()
    assert len({row.shard for row in assignments}) == count and all(
        row.slot == 0 for row in assignments
    )


def test_rejects_index_wider_than_63_bits(spark):
    with pytest.raises(ValueError, match="63 bits"):
        hilbert_shards(table(spark, [], SCHEMA), ["source", "size"], 2, bits=32)
