"""Command-line interface. Argument names match the parameters of the command handlers."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.ranks import DAMPING
from linkloom.jobs import exchange, refresh, stages
from linkloom.jobs.ingest import ingest_dumps
from linkloom.jobs.rank_dump import UNWRITABLE_FOLDER, rank_dump, rank_dumps
from linkloom.jobs.resume import rank_resumably
from linkloom.learning.spam import train_and_score_spam, score_with_saved_model
from linkloom.learning.subjects import predict_and_evaluate_subjects
from linkloom.learning.suggestions import learn_suggestions
from linkloom.operators.ranking import validate_settings
from linkloom.operators.report import format_report, top_pages, top_pages_by
from linkloom.plans.catalog import all_queries
from linkloom.runtime import files
from linkloom.runtime.scratch import Scratch
from linkloom.session import build_session
from linkloom.sources.graph_binary import FORMATS, read_graph_binary
from linkloom.sources.tables import stream_files
from linkloom.streaming.campaigns import LinkBurstStream, TrendingTargetsStream
from linkloom.streaming.graphs import (
    DumpGraphStream,
    LatestPagesStream,
    LiveRanksStream,
)
from linkloom.streaming.monitoring import HourlyActivityStream, PageAlertStream

PLAIN_STREAMS = {
    "dump-graph": DumpGraphStream,
    "latest-pages": LatestPagesStream,
    "hourly-activity": HourlyActivityStream,
}
GRAPH_STREAMS = {
    "live-ranks": LiveRanksStream,
    "trending-targets": TrendingTargetsStream,
    "link-bursts": LinkBurstStream,
    "page-alerts": PageAlertStream,
}


def _run_rank(spark: SparkSession, top: int, **settings) -> None:
    """Rank a dump, write the full report and print the top-ranked pages."""
    result = rank_dump(spark, **settings)
    print(f"Highest pages of {settings['input_path']}")
    for page in (
        format_report(top_pages(result.ranking, top)).orderBy("position").collect()
    ):
        print(page.report_line)
    if result.unwritable is not None and (count := result.unwritable.count()):
        print(
            f"{count} titles don't fit a text record; see {UNWRITABLE_FOLDER} in the report"
        )


def _run_rank_corpora(
    spark: SparkSession, dumps: Sequence[tuple[str, str]], top: int, **settings
) -> None:
    """Rank each dump independently, write its report and print its top-ranked pages."""
    if len(dict(dumps)) < len(dumps):
        raise ValueError("each corpus may be named only once")
    rankings_df = rank_dumps(spark, dict(dumps), **settings)
    top_df = format_report(top_pages_by(rankings_df, "corpus", top)).orderBy(
        "corpus", "position"
    )
    for page in top_df.collect():
        if page.position == 1:
            print(f"Highest pages of {page.corpus}")
        print(page.report_line)


def _run_ingest(spark: SparkSession, **paths: str) -> None:
    """Ingest one dump directory per corpus into tables and print line statistics."""
    for row in ingest_dumps(spark, **paths).orderBy("corpus", "status").collect():
        print(*row, sep="\t")


def _run_publish(spark: SparkSession, **settings: str) -> None:
    """Publish a saved graph for downstream tools and print its summary statistics."""
    for name, value in (
        exchange.publish_graph(spark, **settings).first().asDict().items()
    ):
        print(name, value, sep="\t")


def _run_merge_edits(spark: SparkSession, graph_path: str, feed_path: str) -> None:
    """Apply a Parquet change feed to a saved graph."""
    graph = read_graph_binary(spark, graph_path)
    feed = spark.read.parquet(feed_path)
    refresh.merge_edits(graph, feed, graph_path)


def _run_rerank(
    spark: SparkSession, graph_path: str, feed_path: str, output_path: str, **settings
) -> None:
    """Apply a change feed to a saved graph, warm-start PageRank and write the rank changes."""
    files.require_disjoint_paths(spark, output_path, graph_path, feed_path)
    graph = read_graph_binary(spark, graph_path)
    feed = spark.read.parquet(feed_path)
    _replace(refresh.refresh_ranks(graph, feed, graph_path, **settings), output_path)


def _run_learn_spam(
    spark: SparkSession, pairs_path: str, verdicts_path: str, output_path: str
) -> None:
    """Train a link spam model and write the model, evaluation metrics and page scores."""
    files.require_disjoint_paths(spark, output_path, pairs_path, verdicts_path)
    scores_df = train_and_score_spam(
        *map(spark.read.parquet, (pairs_path, verdicts_path)), output_path
    )
    _replace(scores_df, f"{output_path}/scores")


def _run_score_spam(
    spark: SparkSession, pairs_path: str, trained_path: str, output_path: str
) -> None:
    """Score a link table with a previously trained link spam model."""
    files.require_disjoint_paths(spark, output_path, pairs_path, trained_path)
    _replace(
        score_with_saved_model(spark.read.parquet(pairs_path), trained_path),
        output_path,
    )


def _run_learn_subjects(
    spark: SparkSession, pairs_path: str, verdicts_path: str, output_path: str
) -> None:
    """Predict each page's subject from a link table; write predictions and evaluation metrics."""
    files.require_disjoint_paths(spark, output_path, pairs_path, verdicts_path)
    subjects_df = predict_and_evaluate_subjects(
        *map(spark.read.parquet, (pairs_path, verdicts_path)), output_path
    )
    _replace(subjects_df, f"{output_path}/subjects")


def _run_suggest_links(
    spark: SparkSession, graph_path: str, feed_path: str, output_path: str
) -> None:
    """Write link suggestions for a saved graph and evaluate them against a later change feed."""
    files.require_disjoint_paths(spark, output_path, graph_path, feed_path)
    graph = read_graph_binary(spark, graph_path)
    feed = spark.read.parquet(feed_path)
    _replace(learn_suggestions(graph, feed, output_path), f"{output_path}/suggestions")


def _run_stream(
    spark: SparkSession,
    job: str,
    input_path: str,
    output_path: str,
    graph: str | None,
    every: str | None,
) -> None:
    """Run a streaming job over a directory of incoming Parquet files."""
    files.require_disjoint_paths(spark, output_path, input_path)
    if job in PLAIN_STREAMS:
        stream = PLAIN_STREAMS[job](spark, output_path)
    elif graph:
        stream = GRAPH_STREAMS[job](spark, output_path, read_graph_binary(spark, graph))
    else:
        raise ValueError(f"{job} needs --graph")
    stream.start(
        stream_files(spark, input_path, stream.input_table), every
    ).awaitTermination()


def _query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a predefined query over a directory of wiki tables."""
    result_df = all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _parse_corpus_path(text: str) -> tuple[str, str]:
    corpus, _, path = text.partition("=")
    if not (corpus and path):
        raise argparse.ArgumentTypeError(f"expected CORPUS=PATH, got {text!r}")
    return corpus, path


_ITERATIONS = {"type": int, "help": "number of rank updates, at least 1"}

ARGUMENTS = {
    "input_path": {"help": "file or folder to read"},
    "output_path": {"help": "folder to write"},
    "quarantine_path": {"help": "folder for the rejected rows"},
    "state_path": {"help": "folder for the saved updates"},
    "graph_path": {"help": "a saved graph"},
    "feed_path": {"help": "Parquet table of page edits"},
    "pairs_path": {"help": "Parquet table of src and dst titles"},
    "verdicts_path": {"help": "Parquet table of verdicts on pages"},
    "trained_path": {"help": "output folder of learn-spam"},
    "dumps": {"nargs": "+", "type": _parse_corpus_path, "metavar": "CORPUS=PATH"},
    "iterations": _ITERATIONS,
    "job": {"choices": [*PLAIN_STREAMS, *GRAPH_STREAMS]},
    "name": {"choices": all_queries(), "metavar": "name", "help": "one of %(choices)s"},
    "data_dir": {"help": "folder of <table>.parquet files"},
    "--iterations": {**_ITERATIONS, "default": argparse.SUPPRESS},
    "--damping": {
        "type": float,
        "default": DAMPING,
        "help": "chance of following a link",
    },
    "--text-mode": {
        "action": "store_true",
        "help": "pass every graph through text records",
    },
    "--parts": {
        "action": "store_false",
        "dest": "single_file",
        "help": "write ordered parts",
    },
    "--top": {"type": int, "default": 10, "help": "number of pages to show"},
    "--strict": {"action": "store_true", "help": "fail on a malformed line"},
    "--from-format": {"choices": FORMATS, "default": "parquet"},
    "--to-format": {"choices": FORMATS, "default": "parquet"},
    "--graph": {"help": "the saved graph that the feed starts from"},
    "--every": {
        "help": "keep running with a batch at this interval, such as '1 minute'"
    },
    "--output": {
        "help": "new folder for the result; without it the first rows are shown"
    },
}

COMMANDS: dict[str, tuple[Callable, str]] = {
    "rank": (
        _run_rank,
        "input_path output_path iterations --damping --text-mode --parts --top",
    ),
    "rank-corpora": (
        _run_rank_corpora,
        "dumps output_path --iterations --damping --top",
    ),
    "build-graph": (stages.build_graph, "input_path output_path"),
    "build-from-pairs": (stages.build_graph_from_pairs, "input_path output_path"),
    "update": (stages.update_graph, "input_path output_path --iterations --damping"),
    "sort": (stages.sort_graph, "input_path output_path --parts"),
    "resume": (
        rank_resumably,
        "input_path output_path state_path iterations --damping --parts",
    ),
    "ingest": (_run_ingest, "input_path output_path"),
    "export-text": (exchange.export_text, "input_path output_path quarantine_path"),
    "import-text": (
        exchange.import_text,
        "input_path output_path quarantine_path --strict",
    ),
    "update-text": (
        exchange.update_text,
        "input_path output_path quarantine_path --damping",
    ),
    "convert": (
        exchange.convert_snapshot,
        "input_path output_path --from-format --to-format",
    ),
    "publish": (_run_publish, "graph_path output_path --to-format"),
    "merge-edits": (_run_merge_edits, "graph_path feed_path"),
    "rerank": (_run_rerank, "graph_path feed_path output_path --iterations --damping"),
    "learn-spam": (_run_learn_spam, "pairs_path verdicts_path output_path"),
    "score-spam": (_run_score_spam, "pairs_path trained_path output_path"),
    "learn-subjects": (_run_learn_subjects, "pairs_path verdicts_path output_path"),
    "suggest-links": (_run_suggest_links, "graph_path feed_path output_path"),
    "stream": (_run_stream, "job input_path output_path --graph --every"),
    "query": (_query, "name data_dir --output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link analysis for wikis."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument(
            "--partitions", type=int, help="number of shuffle partitions"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    settings = vars(parser.parse_args(argv))
    handler = settings.pop("run")
    shuffle_partitions = settings.pop("partitions")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    try:
        validate_settings(
            settings.get("iterations", 1), settings.get("damping", DAMPING)
        )
        spark = build_session()
        if shuffle_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        with Scratch(spark):
            handler(spark, **settings)
    except ValueError as exc:
        parser.error(str(exc))
