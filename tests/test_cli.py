"""End-to-end tests for CLI commands, chained as a user would run them."""

import pyarrow.parquet as pq
import pytest

from linkloom.cli import main
from linkloom.runtime import files
from linkloom.runtime.scratch import get_checkpoint_dir
from linkloom.sources.graph_binary import read_graph_binary
from linkloom.streaming.monitoring import PageAlertStream
from tests.builders import (
    SMALL_DUMP,
    SMALL_REPORT,
    arrow_table,
    edit,
    make_edge_case_pairs,
    read_lines,
    collect_rows,
    write_lines,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write a sample ``dump`` and return a CLI runner that expands ``@`` to its temp directory."""
    write_lines(tmp_path / "dump", SMALL_DUMP)
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_rank_prints_top_report_lines(run, tmp_path, capsys):
    run("rank @dump @report 1 --top 4")
    assert capsys.readouterr().out.splitlines()[1:] == SMALL_REPORT[:4]
    assert read_lines(tmp_path / "report") == SMALL_REPORT


def test_rank_cleans_up_checkpoint_dirs(spark, run):
    checkpoint_dirs = get_checkpoint_dir(spark), spark.sparkContext.getCheckpointDir()
    names_before = [
        set(files.list_folder_names(spark, path)) for path in checkpoint_dirs
    ]
    run("rank @dump @report 7 --parts --damping 0.5")
    for path, names in zip(checkpoint_dirs, names_before):
        assert set(files.list_folder_names(spark, path)) <= names


@pytest.mark.parametrize(
    "arguments", ["@dump @report", "@dump @report 0", "@dump @report x"]
)
def test_invalid_arguments_exit_without_writing_output(run, tmp_path, arguments):
    with pytest.raises(SystemExit):
        run(f"rank {arguments}")
    assert not (tmp_path / "report").exists()


def test_rank_corpora_prints_report_per_corpus(run, capsys):
    run("rank-corpora one=@dump two=@dump @reports")
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines == [
        "Highest pages of one",
        *SMALL_REPORT,
        "Highest pages of two",
        *SMALL_REPORT,
    ]


def test_staged_run_across_all_formats_matches_end_to_end_job(run, tmp_path):
    run("rank @dump @whole 4")
    run("build-graph @dump @graph0")
    run("update @graph0 @graph2 --iterations 2")
    run("convert @graph2 @packed --to-format sequencefile")
    run("convert @packed @unpacked --from-format sequencefile")
    run("export-text @unpacked @text2 @rejected")
    run("update-text @text2 @text3 @rejected")
    run("import-text @text3 @graph3 @rejected --strict")
    run("update @graph3 @graph4")
    run("sort @graph4 @staged")
    run("resume @graph0 @resumed @state 4")
    expected = read_lines(tmp_path / "whole")
    assert expected and read_lines(tmp_path / "staged") == expected == read_lines(
        tmp_path / "resumed"
    )


def test_change_feed_commands_run_on_saved_graph(spark, run, tmp_path):
    (tmp_path / "feed").mkdir()
    edits = [edit(1, 0, "D", ["New"]), edit(2, 1, "E", kind="delete")]
    pq.write_table(
        arrow_table(edits, "page_edits"), tmp_path / "feed" / "edits.parquet"
    )
    run("build-graph @dump @graph")
    run("stream page-alerts @feed @alerts --graph @graph")
    run("merge-edits @graph @feed")
    run("rerank @graph @feed @moves --iterations 1")
    graph = read_graph_binary(spark, str(tmp_path / "graph"))
    expected_links = {"A": ["B", "C"], "B": ["C"], "C": ["A", "Ghost"], "D": ["New"]}
    assert dict(collect_rows(graph.select("title", "links"))) == expected_links
    assert spark.read.parquet(str(tmp_path / "moves")).count() == 6
    alerts = PageAlertStream(spark, str(tmp_path / "alerts"), graph).result()
    assert collect_rows(alerts.select("title", "alert")) == [("E", "deleted")]


def test_model_commands_train_evaluate_and_score(spark, run, tmp_path):
    reviews = [
        ("Farm0", "x", True, False),
        ("P1", "y", False, False),
        ("Farm1", "x", True, True),
    ]
    pq.write_table(
        arrow_table(make_edge_case_pairs(), "link_pairs"), tmp_path / "pairs"
    )
    pq.write_table(arrow_table(reviews, "page_reviews"), tmp_path / "verdicts")
    pq.write_table(
        arrow_table([edit(1, 0, "D", ["A"])], "page_edits"), tmp_path / "feed"
    )
    run("learn-spam @pairs @verdicts @spam")
    run("score-spam @pairs @spam @scores")
    run("learn-subjects @pairs @verdicts @subjects")
    run("build-graph @dump @graph")
    run("suggest-links @graph @feed @links")
    scores = dict(collect_rows(spark.read.parquet(str(tmp_path / "scores"))))
    assert scores["Farm1"] > 0.5 > scores["P1"]
    assert read_lines(tmp_path / "subjects/quality") == [
        '{"held_out_pages":1,"accuracy":1.0}'
    ]
    assert read_lines(tmp_path / "links/quality") == [
        '{"added_links":1,"suggested_share":1.0}'
    ]


def test_query_command_runs_named_query(spark, run, tiny_dir, tmp_path):
    run(f"query top_pages {tiny_dir} --output @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
