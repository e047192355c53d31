"""Tests for graph and report output files, and for graphs with duplicate titles."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from linkloom.jobs import exchange, refresh, stages
from linkloom.jobs.editions import write_edition
from linkloom.jobs.rank_dump import rank_dumps
from linkloom.jobs.resume import compute_resumable_ranks
from linkloom.operators.rank_analysis import summarize_rank_buckets
from linkloom.plans.change_feed import publish_current_graph
from linkloom.runtime.scratch import Scratch
from linkloom.sources import upserts
from linkloom.sources.graph_binary import FORMATS, read_graph_binary, write_graph_binary
from linkloom.sources.reports import write_report
from linkloom.streaming.graphs import LatestPagesStream
from tests.builders import (
    edit,
    make_graph,
    make_dump_lines,
    page,
    part_files,
    read_lines,
    collect_rows,
    table,
    write_lines,
)
from tests.comparison import assert_same_rows


def titles(graph) -> list[str]:
    return sorted(row[0] for row in collect_rows(graph))


def test_parquet_overwrite_leaves_no_stale_files(spark, tmp_path):
    path = str(tmp_path / "graph")
    write_graph_binary(make_graph(spark, {"A": [], "B": []}).repartition(3), path)
    write_graph_binary(read_graph_binary(spark, path).filter("title = 'B'"), path)
    assert (
        titles(spark.read.parquet(path))
        == titles(spark.read.parquet(f"{path}/part-*"))
        == ["B"]
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["graph"]
    with pytest.raises(ValueError, match="can't be replaced"):
        write_graph_binary(make_graph(spark, {"C": []}), path, "sequencefile")


def test_sequencefile_overwrite_leaves_no_stale_files(spark, tmp_path):
    old_graph = make_graph(spark, {title: [] for title in "ABCDEF"}).repartition(4)
    write_graph_binary(old_graph, str(tmp_path), "sequencefile")
    write_graph_binary(
        make_graph(spark, {"Z": []}).coalesce(1), str(tmp_path), "sequencefile"
    )
    assert spark.sparkContext.sequenceFile(f"{tmp_path}/part-*").collect() == [
        ("Z", "1.0||0")
    ]


def test_interrupted_write_leaves_complete_graph(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "graph")
    original_write = DataFrameWriter.parquet
    write_graph_binary(make_graph(spark, {"First": []}), path)
    failing_graph = make_graph(spark, {"Never": []}).filter(
        F.raise_error(F.col("title")).isNull()
    )
    with pytest.raises(Exception, match="Never"):
        write_graph_binary(failing_graph, path)
    assert titles(read_graph_binary(spark, path)) == ["First"]

    def fail_during_overwrite(writer, target):
        original_write(
            spark.range(0).write.mode("overwrite") if target == path else writer, target
        )
        if target == path:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_during_overwrite)
        write_graph_binary(make_graph(spark, {"Second": []}), path)
    assert titles(read_graph_binary(spark, path)) == ["Second"]
    write_graph_binary(make_graph(spark, {"Third": []}), path)
    assert titles(read_graph_binary(spark, path)) == ["Third"]


def test_published_graph_matches_across_formats(spark, tiny_dir):
    assert_same_rows(
        *(collect_rows(publish_current_graph(spark, tiny_dir, fmt)) for fmt in FORMATS)
    )


def test_report_is_cleared_when_corpus_has_no_pages(spark, tmp_path):
    for lines, expected in [([page("A")], ["      0.1500\tA"]), (["no page"], [])]:
        rank_dumps(
            spark, {"x": write_lines(tmp_path / "dump", lines)}, str(tmp_path / "out")
        )
        assert read_lines(tmp_path / "out" / "corpus=x") == expected


def test_single_file_report_matches_concatenated_part_files(spark, tmp_path):
    ranking_df = spark.range(200_000).selectExpr(
        "md5(string(id)) AS title", "id % 2 * id AS rank_e5"
    )
    write_report(ranking_df, str(tmp_path / "parts"), single_file=False)
    write_report(ranking_df, str(tmp_path / "one"))
    parts, (single_file,) = part_files(tmp_path / "parts"), part_files(tmp_path / "one")
    assert len(parts) > 1 and single_file.read_bytes() == b"".join(
        part.read_bytes() for part in parts
    )


def test_tied_ranks_are_spread_across_partitions(spark, saved_tables):
    ranks_df = spark.range(400_000).selectExpr(
        "md5(string(id)) AS title", "id % 2 * id + 1d AS rank"
    )
    with Scratch(spark):
        assert {
            row.page_count for row in summarize_rank_buckets(ranks_df).collect()
        } == {4000}
        tie_counts = collect_rows(
            saved_tables[0].filter("rank = 1").groupBy("_range").count()
        )
    assert len(tie_counts) > 1 and max(count for _, count in tie_counts) < 150_000


def test_duplicate_records_contribute_once_before_deduplication(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "part-0", ["A\t1.0||1||B", "A\t1.0||1||B", "B\t1.0||1||A"]
    )
    paths = {
        name: str(tmp_path / str(name))
        for name in ("in", "bad", "out", "state", *range(11))
    }
    imported_graph = exchange.import_text(spark, paths["in"], paths[0], paths["bad"])
    # The duplicate gives B an extra 0.85, which alternates between B and A, damped by 0.85 per step.
    expected = [("A", 1 + 0.85**10, 1, ["B"]), ("B", 1.0, 1, ["A"])]
    assert_same_rows(
        collect_rows(stages.update_graph(spark, paths[0], paths["out"], 10)), expected
    )
    for iteration in range(10):
        stepwise_graph = stages.update_graph(
            spark, paths[iteration], paths[iteration + 1]
        )
    assert_same_rows(collect_rows(stepwise_graph), expected)
    resumed_df = compute_resumable_ranks(imported_graph, paths["state"], 10).select(
        "title", "rank"
    )
    assert_same_rows(collect_rows(resumed_df), [row[:2] for row in expected])

    edits_df = table(spark, [], "page_edits")
    for job, args in [
        (stages.sort_graph, (spark, paths[0], paths["out"])),
        (refresh.merge_edits, (imported_graph, edits_df, paths[0])),
        (refresh.refresh_ranks, (imported_graph, edits_df, paths[0])),
    ]:
        with pytest.raises(ValueError, match="'A' has several records"):
            job(*args)


def test_edition_stops_at_first_page_over_budget(spark, tmp_path):
    top_page = page("Top", "[[Long]] [[Gone]] [[Top]]")
    long_page = page("Long", "[[Top]]" + "é" * 50)
    lines = make_dump_lines(
        spark,
        [page("Small", "[[Top]]"), long_page, page("Top", "[[Z]]"), top_page, top_page],
    )
    write_lines(tmp_path / "part-old", ["earlier edition"])
    manifest_df = write_edition(
        lines, str(tmp_path), budget=len(top_page) + len(long_page)
    )
    assert collect_rows(manifest_df.drop("rank_e5")) == [
        (1, "Top", 3, len(top_page) + 1, len(top_page) + 1, 1)
    ]
    assert read_lines(tmp_path) == [top_page]


def test_single_edit_batch_reads_only_one_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "ROWS_PER_BUCKET", 10)
    job = LatestPagesStream(spark, str(tmp_path))
    initial_edits = [edit(n, 0, f"P{n}") for n in range(50)]
    job.apply(job.transform(table(spark, initial_edits, "page_edits")), 1)
    (target_file,) = collect_rows(
        job.result().filter("title = 'P7'").select(F.input_file_name())
    )[0]
    parquet_files = tmp_path.rglob("*.parquet")
    other_bucket_files = {
        file: file.read_bytes()
        for file in parquet_files
        if str(file.parent) not in target_file
    }
    assert len({file.parent for file in other_bucket_files}) == 4
    for file, content in other_bucket_files.items():
        # Deliberately corrupt the other buckets so that reading any of them fails.
        file.write_bytes(bytes(len(content)))
    job.apply(
        job.transform(table(spark, [edit(99, 1, "P7", ["New"])], "page_edits")), 2
    )
    for file, content in other_bucket_files.items():
        file.write_bytes(content)
    links = dict(collect_rows(job.result().select("title", "links")))
    assert len(links) == 50 and links["P7"] == ["New"]
