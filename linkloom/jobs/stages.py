"""Standalone stages of the main job, chained via saved graphs. Each returns the data it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.ranks import DAMPING
from linkloom.operators.graph import (
    build_link_graph,
    graph_from_pairs,
    graph_ranks,
    require_unique_titles,
)
from linkloom.operators.ranking import advance_graph
from linkloom.operators.report import quantize_ranks
from linkloom.runtime import files
from linkloom.runtime.scratch import Scratch
from linkloom.sources.dumps import read_dump
from linkloom.sources.graph_binary import read_graph_binary, save_graph
from linkloom.sources.reports import write_report


def build_graph(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Parse a dump and save its link graph."""
    files.require_disjoint_paths(spark, output_path, input_path)
    return save_graph(build_link_graph(read_dump(spark, input_path)), output_path)


def build_graph_from_pairs(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Build and save a graph from a Parquet edge list of ``src`` and ``dst`` titles."""
    files.require_disjoint_paths(spark, output_path, input_path)
    return save_graph(graph_from_pairs(spark.read.parquet(input_path)), output_path)


def update_graph(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    iterations: int = 1,
    damping: float = DAMPING,
) -> DataFrame:
    """Run PageRank from a saved graph's ranks and save a graph usable for further iterations."""
    files.require_disjoint_paths(spark, output_path, input_path)
    with Scratch(spark):
        graph = advance_graph(read_graph_binary(spark, input_path), iterations, damping)
        return save_graph(graph, output_path)


def sort_graph(
    spark: SparkSession, input_path: str, output_path: str, single_file: bool = True
) -> DataFrame:
    """Write a sorted report of a saved graph's ranks without recomputing them."""
    files.require_disjoint_paths(spark, output_path, input_path)
    ranking_df = quantize_ranks(graph_ranks(read_graph_binary(spark, input_path)))
    require_unique_titles(ranking_df)
    write_report(ranking_df, output_path, single_file)
    return ranking_df
