"""Tests for scratch storage, salted joins, distributed row numbering and versioned tables."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from linkloom.operators.network import EdgeLayout
from linkloom.runtime import skew
from linkloom.runtime.ordering import first_per_group, with_position
from linkloom.runtime.scratch import Scratch, materialize, get_checkpoint_dir
from linkloom.runtime.skew import HotKeys, choose_num_partitions, salted_join
from linkloom.sources.upserts import REMOVED, UpsertTable
from linkloom.sources.versions import VersionStore
from tests.builders import collect_rows, table


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_scratch_deletes_intermediate_tables_and_keeps_result(spark):
    with Scratch(spark) as scratch:
        first_df = materialize(spark.range(5))
        old_files = list_input_files(first_df)
        second_df = scratch.save(first_df.filter("id > 2"), replacing=first_df)
        assert old_files and not any(path.exists() for path in old_files)
        current_files = list_input_files(second_df)
        result_df = scratch.keep(second_df)
    assert not any(path.exists() for path in current_files)
    assert sorted(collect_rows(result_df)) == [(3,), (4,)]


def test_scratch_does_not_delete_external_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    with Scratch(spark) as scratch:
        scratch.save(input_df, replacing=input_df)
        with pytest.raises(ValueError):
            scratch.discard(str(tmp_path / "input"))
    assert input_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, salting, how):
    keys = ["hot"] * 50 + ["cold", "unmatched"] + [None] * 20
    skewed_df = table(spark, enumerate(keys), "n INT, key STRING")
    lookup_df = table(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key STRING, value INT"
    )
    assert HotKeys.find(skewed_df, ["key"]).pieces > 1
    salted_df = salted_join(skewed_df, lookup_df, "key", how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert Counter(collect_rows(salted_df)) == Counter(collect_rows(unsalted_df))


@pytest.mark.parametrize(
    "keys",
    [[], [1], [1] * 9, [1] * 90 + [None] * 40 + [*range(2, 40)] * 3 + [*range(40, 90)]],
    ids=["empty", "cold", "one key", "mixed"],
)
def test_preaggregated_counts_give_same_hot_keys_and_partitions(
    spark, salting, monkeypatch, keys
):
    df = table(spark, enumerate(keys), "n INT, key BIGINT")
    counts_df = df.groupBy("key").count()
    assert HotKeys.find(counts_df, ["key"], size="count") == HotKeys.find(df, ["key"])
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 1)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 10_000)
    assert choose_num_partitions(counts_df, size="count") == choose_num_partitions(df)


def test_edge_layout_spreads_skewed_source_across_partitions(spark):
    edges_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS src", "id AS dst"
    )
    with Scratch(spark) as scratch:
        messages_df = EdgeLayout(edges_df, scratch).send(spark.range(1000))
        partition_sizes = [
            size
            for _, size in collect_rows(
                messages_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 250_000


@pytest.mark.parametrize("by", [[], ["g"]])
def test_positions_are_consecutive_across_range_partitions(spark, salting, by):
    rng = random.Random(0)
    rows = [(rng.choice("aaabc"), rng.randrange(20), n) for n in range(500)]
    rows += [("d", 1, 500), ("d", 2, 501)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        input_df = table(spark, rows, "g STRING, v INT, n INT")
        actual = collect_rows(
            with_position(input_df, [F.desc("v"), "n"], by, size="size")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows.sort(key=lambda row: (-row[1], row[2]))
    groups = [[row for row in rows if row[0] == g] for g in "abcd"] if by else [rows]
    expected = [
        (*row, position, len(group))
        for group in groups
        for position, row in enumerate(group, 1)
    ]
    assert sorted(actual) == sorted(expected)


def test_first_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS g", "id")
    num_limits = capture_plan(first_per_group(df, ["g"], ["id"], 3), capsys).count(
        "WindowGroupLimit"
    )
    assert num_limits == 2


def test_version_is_visible_only_after_write_completes(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise OSError("disk full")

    VersionStore(spark, str(tmp_path)).add(
        0, spark.range(2).write.parquet, note="first"
    )
    versions = VersionStore(spark, str(tmp_path))
    with pytest.raises(OSError):
        versions.add(1, write_then_fail)
    assert (versions.latest().number, versions.latest().details) == (
        0,
        {"note": "first"},
    )
    for number in (1, 2):
        versions.add(number, spark.range(2).write.parquet)
    versions.discard_before(2)
    assert [version.number for version in versions.newest_first()] == [2, 0]


def test_upsert_updates_and_deletes_are_idempotent_per_batch(spark, tmp_path):
    schema = "key INT, value INT"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], merge_every=2)
    rng, expected = random.Random(0), {}
    assert collect_rows(upsert_table.read()) == []
    for batch_id in range(8):
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        upsert_table.upsert(
            table(spark, changes, f"{schema}, {REMOVED} BOOLEAN"), batch_id
        )
        upsert_table.upsert(table(spark, [(99, 99)], schema), batch_id)
        expected |= {key: None if removed else value for key, value, removed in changes}
        remaining = [
            (key, value) for key, value in expected.items() if value is not None
        ]
        assert sorted(collect_rows(upsert_table.read())) == sorted(remaining)
    assert len(list(tmp_path.iterdir())) < 8
