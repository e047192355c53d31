"""The main PageRank job: read dump files and write a report of all pages, ordered by rank."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING
from linkloom.functions.records import is_title_serializable
from linkloom.operators.graph import build_link_graph, graph_ranks
from linkloom.operators.ranking import (
    validate_settings,
    pagerank,
    pagerank_step,
    rank_each_corpus,
)
from linkloom.operators.report import quantize_ranks
from linkloom.runtime import files
from linkloom.runtime.scratch import Scratch
from linkloom.sources.dumps import read_dump, read_dumps
from linkloom.sources.graph_text import read_graph_text, write_graph_text
from linkloom.sources.reports import write_corpus_reports, write_report

UNWRITABLE_FOLDER = "_unwritable"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankedDump:
    """The ranking written to a report, and any titles that text mode could not serialize."""

    ranking: DataFrame
    unwritable: DataFrame | None = None


def rank_dump(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    iterations: int,
    damping: float = DAMPING,
    *,
    text_mode: bool = False,
    single_file: bool = True,
) -> RankedDump:
    """Rank the dump at ``input_path`` and write its report to the ``output_path`` directory.

    An existing report is overwritten only after ranking completes. In ``text_mode``, every
    intermediate graph is serialized as text records. Titles containing a tab can't be serialized,
    so they are excluded and listed in the report's ``_unwritable`` directory.
    """
    validate_settings(iterations, damping)
    files.require_disjoint_paths(spark, output_path, input_path)
    log.info(
        "ranking %s with %d updates at damping %s", input_path, iterations, damping
    )
    graph = build_link_graph(read_dump(spark, input_path))
    with Scratch(spark) as scratch:
        if text_mode:
            result = _rank_in_text_mode(graph, iterations, damping, scratch)
        else:
            result = RankedDump(
                scratch.keep(quantize_ranks(pagerank(graph, iterations, damping)))
            )
    log.info("writing the report to %s", output_path)
    write_report(result.ranking, output_path, single_file)
    if result.unwritable is not None:
        result.unwritable.write.json(f"{output_path}/{UNWRITABLE_FOLDER}")
    return result


def _rank_in_text_mode(
    graph: DataFrame, iterations: int, damping: float, scratch: Scratch
) -> RankedDump:
    graph = scratch.save(graph)
    current_path = scratch.new_path()
    write_graph_text(graph, current_path)
    for _ in range(iterations):
        previous_path = current_path
        current_path = scratch.new_path()
        records_df = read_graph_text(scratch.spark, previous_path)
        write_graph_text(
            pagerank_step(records_df, damping, senders=records_df), current_path
        )
        scratch.discard(previous_path)
    ranks_df = graph_ranks(read_graph_text(scratch.spark, current_path))
    return RankedDump(
        scratch.keep(quantize_ranks(ranks_df)),
        scratch.keep(_find_unwritable_titles(graph)),
    )


def _find_unwritable_titles(graph: DataFrame) -> DataFrame:
    """Find unserializable titles among pages and the link targets of serializable pages."""
    is_serializable = is_title_serializable(F.col("title"))
    candidate_titles = F.explode(
        F.when(is_serializable, F.col("links")).otherwise(F.array("title"))
    )
    return (
        graph.select(candidate_titles.alias("title"))
        .filter(~is_serializable)
        .distinct()
    )


def rank_dumps(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    output_path: str,
    iterations: int = 1,
    damping: float = DAMPING,
) -> DataFrame:
    """Rank one dump per corpus in a single job, write the reports and return the rankings."""
    validate_settings(iterations, damping)
    files.require_disjoint_paths(spark, output_path, *input_paths.values())
    with Scratch(spark) as scratch:
        ranks_df = rank_each_corpus(read_dumps(spark, input_paths), iterations, damping)
        ranking_df = scratch.keep(quantize_ranks(ranks_df))
    write_corpus_reports(ranking_df, output_path, input_paths)
    return ranking_df
