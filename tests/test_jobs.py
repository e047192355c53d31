"""End-to-end tests for file-based jobs. The malformed records are synthetic."""

import json
from pathlib import Path

import pytest

from linkloom.jobs import exchange
from linkloom.jobs.ingest import summarize_ingested_lines, ingest_dumps
from linkloom.jobs.rank_dump import rank_dump, rank_dumps
from linkloom.jobs.resume import IncompatibleStateError, compute_resumable_ranks
from linkloom.operators.ranking import pagerank
from linkloom.operators.records import find_record_problems
from linkloom.sources.graph_binary import FORMATS, read_graph_binary, write_graph_binary
from linkloom.sources.graph_text import read_graph_text, write_graph_text
from linkloom.sources.reports import write_corpus_reports, write_report
from linkloom.sources.versions import VersionStore
from tests.builders import (
    SMALL_DUMP,
    SMALL_REPORT,
    make_graph,
    page,
    part_files,
    read_lines,
    collect_rows,
    table,
    write_lines,
)

EDGE_CASE_LINKS = {' "A", b ': ["Z", "a\tb", " 𐐨\u2028 "], "Z": [], "\\N": ["\\N"]}
EDGE_CASE_RANKS = {' "A", b ': 0.1 + 0.2, "Z": 1.0342e21, "\\N": 5e-324}

RECORDS = {
    "A\t1.0||2||B||C": None,
    "D\t0.14999998||0": None,
    "Big\t1.0E7||1||A\tb||": None,
    "Count\t1.0||4||B": "count_mismatch",
    "Twice\t2||2||B||B": "repeated_link",
    "Same\t1.0||1||C": "repeated_title",
    "Same\t1.0||0": "repeated_title",
    "": "no_tab",
    "no tab": "no_tab",
    "\t1.0||0": "no_title",
    "A\t1.0": "no_separator",
    "A\tx||0": "bad_rank",
    "A\t1,5||0": "bad_rank",
    "A\t1e999||0": "bad_rank",
    "A\t1.0\u2028||0": "bad_rank",
    "A\t1.0||": "bad_count",
    "A\t1.0||0||B": "bad_count",
    "A\t1.0||1234567890": "bad_count",
}
MALFORMED = {
    line: problem
    for line, problem in RECORDS.items()
    if problem and problem.startswith(("no_", "bad_"))
}


@pytest.fixture
def dump(tmp_path):
    write_lines(tmp_path / "dump" / "one", SMALL_DUMP[:2])
    write_lines(tmp_path / "dump" / "two", SMALL_DUMP[2:])
    return str(tmp_path / "dump")


@pytest.fixture
def record_paths(tmp_path):
    write_lines(tmp_path / "in" / "part-00000", RECORDS)
    for ignored_file in ("_history.log", "notes.txt"):
        write_lines(tmp_path / "in" / ignored_file, ["Ignored\t1.0||0"])
    return [str(tmp_path / name) for name in ("in", "out", "quarantine")]


@pytest.mark.parametrize("text_mode", [False, True])
def test_rank_dump_overwrites_report_with_single_file(spark, dump, tmp_path, text_mode):
    write_lines(tmp_path / "out" / "part-99999", ["old report"])
    rank_dump(spark, dump, str(tmp_path / "out"), 1, text_mode=text_mode)
    assert len(part_files(tmp_path / "out")) == 1
    assert read_lines(tmp_path / "out") == SMALL_REPORT


def test_invalid_or_failed_run_preserves_existing_report(spark, dump, tmp_path):
    output_path = str(tmp_path / "out")
    write_lines(tmp_path / "out" / "part-00000", ["old report"])
    for invalid_args in [
        (dump, output_path, 0),
        ("", output_path, 1),
        (dump, str(tmp_path), 1),
    ]:
        with pytest.raises(ValueError):
            rank_dump(spark, *invalid_args)
    with pytest.raises(Exception, match="broken.gz"):
        rank_dump(
            spark, write_lines(tmp_path / "broken.gz", ["not gzip"]), output_path, 1
        )
    assert read_lines(tmp_path / "out") == ["old report"]


def test_text_mode_reports_unwritable_titles(spark, tmp_path):
    dump = write_lines(
        tmp_path / "dump", [page("A", "[[B]] [[C\tD]]"), page("E\tF", "[[G]]")]
    )
    rank_dump(spark, dump, str(tmp_path / "out"), 2, text_mode=True)
    assert read_lines(tmp_path / "out") == ["      0.2138\tB", "      0.1500\tA"]
    unwritable = [
        json.loads(line)["title"]
        for line in read_lines(tmp_path / "out" / "_unwritable")
    ]
    assert sorted(unwritable) == ["C\tD", "E\tF"]


def test_report_is_sorted_across_part_files(spark, tmp_path):
    ranking = spark.range(300_000).selectExpr(
        "string(id % 2) AS corpus",
        "md5(string(id)) AS title",
        "id * 7919 % 1000 * 10 AS rank_e5",
    )
    write_report(ranking, str(tmp_path / "all"), single_file=False)
    write_corpus_reports(ranking, str(tmp_path / "each"))
    for report_dir, row_count in [
        ("all", 300_000),
        ("each/corpus=0", 150_000),
        ("each/corpus=1", 150_000),
    ]:
        entries = [line.split("\t") for line in read_lines(tmp_path / report_dir)]
        assert len(part_files(tmp_path / report_dir)) > 1 and len(entries) == row_count
        assert entries == sorted(
            entries, key=lambda entry: (-float(entry[0]), entry[1])
        )


def test_rank_dumps_overwrites_only_input_corpus_partitions(spark, dump, tmp_path):
    one_page_dump = write_lines(tmp_path / "a b+c%20", [page("Only")])
    rank_dumps(
        spark,
        {"first": one_page_dump, "second": dump, "third": dump},
        str(tmp_path / "out"),
    )
    rank_dumps(spark, {"third": one_page_dump}, str(tmp_path / "out"))
    assert read_lines(tmp_path / "out" / "corpus=second") == SMALL_REPORT
    for corpus in ("first", "third"):
        assert read_lines(tmp_path / "out" / f"corpus={corpus}") == [
            "      0.1500\tOnly"
        ]


def test_reingesting_corpus_overwrites_only_that_corpus(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    write_lines(
        tmp_path / "old" / "007" / "dump", [page("é"), page("é"), page("Talk:A"), ""]
    )
    write_lines(tmp_path / "old" / "b wiki" / "dump", [page("B"), "junk"])
    write_lines(tmp_path / "new" / "b wiki" / "dump", [page("B"), page("C")])
    markup_size = len(page(""))
    unchanged = [
        ("007", "article", 2, 1, 2 * markup_size + 4),
        ("007", "namespace", 1, 1, markup_size + 6),
        ("007", "untitled", 1, 0, 0),
    ]
    for _ in range(2):
        assert sorted(
            collect_rows(ingest_dumps(spark, str(tmp_path / "old"), tables_dir))
        ) == [
            *unchanged,
            ("b wiki", "article", 1, 1, markup_size + 1),
            ("b wiki", "untitled", 1, 0, 4),
        ]
    ingest_dumps(spark, str(tmp_path / "new"), tables_dir)
    replaced = ("b wiki", "article", 2, 2, 2 * markup_size + 2)
    assert sorted(collect_rows(summarize_ingested_lines(spark, tables_dir))) == [
        *unchanged,
        replaced,
    ]


def test_text_records_round_trip_exactly(spark, tmp_path):
    unwritable = {
        "a\tb": [],
        "": [],
        "Pipe": ["a||b"],
        "Break": ["a\nb"],
        "Empty": [""],
        "Inf": [],
    }
    graph = make_graph(
        spark, EDGE_CASE_LINKS | unwritable, EDGE_CASE_RANKS | {"Inf": float("inf")}
    )
    rejected = write_graph_text(graph, str(tmp_path))
    assert sorted(row[0] for row in collect_rows(rejected)) == sorted(unwritable)
    expected = collect_rows(make_graph(spark, EDGE_CASE_LINKS, EDGE_CASE_RANKS))
    assert sorted(collect_rows(read_graph_text(spark, str(tmp_path)))) == sorted(
        expected
    )


def test_preserves_title_byte_order_mark_at_start_of_file(spark, tmp_path):
    graph = make_graph(spark, {"\ufeffA": [], "\ufeffB": []}).coalesce(1)
    write_graph_text(graph, str(tmp_path))
    assert collect_rows(read_graph_text(spark, str(tmp_path))) == collect_rows(graph)


@pytest.mark.parametrize("file_format", FORMATS)
def test_snapshot_round_trips_and_replaces_previous_version(
    spark, tmp_path, file_format
):
    graph = make_graph(spark, EDGE_CASE_LINKS | {"a\tb": ["x\ny"]}, EDGE_CASE_RANKS)
    write_graph_binary(make_graph(spark, {"Old": []}), str(tmp_path), file_format)
    snapshot_dir = write_graph_binary(graph, str(tmp_path), file_format)
    for path in (str(tmp_path), snapshot_dir):
        loaded = read_graph_binary(spark, path, file_format)
        assert sorted(collect_rows(loaded)) == sorted(collect_rows(graph))


def test_sequence_files_use_text_keys_and_values(spark, tmp_path):
    snapshot_dir = write_graph_binary(
        make_graph(spark, {"A": ["B"]}), str(tmp_path), "sequencefile"
    )
    assert (
        part_files(Path(snapshot_dir))[0]
        .read_bytes()
        .count(b"org.apache.hadoop.io.Text")
        == 2
    )
    assert spark.sparkContext.sequenceFile(snapshot_dir).collect() == [
        ("A", "1.0||1||B")
    ]


@pytest.mark.parametrize(
    "value, problem", [("1.0", "no_separator"), ("x||0", "bad_rank")]
)
def test_malformed_sequence_file_raises_descriptive_error(
    spark, tmp_path, value, problem
):
    spark.sparkContext.parallelize([("A", value)], 1).saveAsSequenceFile(
        str(tmp_path / "graph")
    )
    with pytest.raises(Exception, match=rf"malformed graph record \({problem}\): A"):
        read_graph_binary(spark, str(tmp_path / "graph"), "sequencefile").count()


def test_reports_first_validation_error_per_record(spark):
    lines = table(
        spark, [(line, line) for line in [*RECORDS, None]], "text STRING, line STRING"
    )
    expected = {line: problem for line, problem in RECORDS.items() if problem}
    assert dict(collect_rows(find_record_problems(lines))) == expected | {
        None: "no_tab"
    }


def test_import_quarantines_malformed_lines_or_fails_when_strict(spark, record_paths):
    graph = collect_rows(exchange.import_text(spark, *record_paths))
    assert len(graph) == len(RECORDS) - len(MALFORMED)
    assert ("Big", 1e7, 1, ["A\tb"]) in graph and ("Count", 1.0, 4, ["B"]) in graph
    assert (
        dict(
            collect_rows(spark.read.parquet(record_paths[2]).select("line", "problem"))
        )
        == MALFORMED
    )
    with pytest.raises(
        Exception, match=r"malformed graph record \(no_tab\): part-00000"
    ):
        exchange.import_text(spark, *record_paths, strict=True)
    assert read_graph_binary(spark, record_paths[1]).count() == len(graph)


def test_text_update_counts_duplicates_and_uses_declared_out_degree(
    spark, record_paths
):
    graph = {
        title: fields
        for title, *fields in collect_rows(exchange.update_text(spark, *record_paths))
    }
    assert graph["B"] == [pytest.approx(0.15 + 0.85 * (0.5 + 0.25 + 2)), 0, []]
    assert graph["C"] == [pytest.approx(0.15 + 0.85 * (0.5 + 1)), 0, []]
    assert graph["Same"] == [0.15, 0, []] and graph["Big"] == [0.15, 1, ["A\tb"]]
    quarantine = spark.read.parquet(record_paths[2])
    assert "A\tb" not in graph and quarantine.count() == len(MALFORMED) + 1


def test_interrupted_run_resumes_from_last_completed_iteration(spark, tmp_path):
    links = {"A": ["B", "C"], "B": ["A"], "C": ["C", "Ghost"]}
    graph = make_graph(spark, links, {"A": 3.0})
    state_dir = str(tmp_path)
    saved_iterations = []

    def interrupt_fourth_iteration(saved_iteration):
        if saved_iteration == 3:
            write_lines(
                Path(VersionStore(spark, state_dir).attempt_path(4), "part-00000"),
                ["cut off"],
            )
            raise InterruptedError

    with pytest.raises(InterruptedError):
        compute_resumable_ranks(
            graph, state_dir, 6, on_saved=interrupt_fourth_iteration
        )
    expected = pytest.approx(dict(collect_rows(pagerank(graph, 6))))
    for expected_start in (3, 6):
        ranks = collect_rows(
            compute_resumable_ranks(
                graph, state_dir, 6, on_saved=saved_iterations.append
            )
        )
        assert {title: rank for title, rank, _ in ranks} == expected
        assert [start for *_, start in ranks] == [
            expected_start
        ] * 4 and saved_iterations == [4, 5, 6]
    for incompatible_args in [
        (make_graph(spark, links), state_dir, 6),
        (graph, state_dir, 6, 0.5),
        (graph, state_dir, 5),
    ]:
        with pytest.raises(IncompatibleStateError):
            compute_resumable_ranks(*incompatible_args)
