"""Import and export graphs as delimited text records or SequenceFiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.ranks import DAMPING
from linkloom.operators.ranking import pagerank_step
from linkloom.operators.records import (
    first_record_per_title,
    malformed_records,
    valid_records,
)
from linkloom.runtime import files
from linkloom.runtime.scratch import Scratch, materialize
from linkloom.sources.graph_binary import read_graph_binary, save_graph
from linkloom.sources.graph_text import (
    read_graph_records,
    read_graph_text,
    write_graph_text,
)


def export_text(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str
) -> None:
    """Export a saved graph as text records and quarantine rows that can't be serialized."""
    _check_paths(spark, input_path, output_path, quarantine_path)
    rejected_df = write_graph_text(read_graph_binary(spark, input_path), output_path)
    rejected_df.write.mode("overwrite").parquet(quarantine_path)


def import_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Import valid text records as a typed graph and quarantine malformed lines.

    With ``strict``, a malformed line fails the job instead and existing output is preserved.
    """
    _check_paths(spark, input_path, output_path, quarantine_path)
    parsed_df = read_graph_records(spark, input_path)
    valid_df = (
        read_graph_text(spark, input_path) if strict else valid_records(parsed_df)
    )
    graph = save_graph(valid_df, output_path)
    # A successful strict import has no malformed lines, so skip rescanning the input.
    malformed_df = malformed_records(parsed_df.limit(0) if strict else parsed_df)
    malformed_df.write.mode("overwrite").parquet(quarantine_path)
    return graph


def update_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    damping: float = DAMPING,
) -> DataFrame:
    """Run one PageRank iteration on text records and write the result in the same format.

    Every valid record contributes rank, including those with duplicate titles. Malformed lines
    and nodes that can't be serialized are quarantined.
    """
    _check_paths(spark, input_path, output_path, quarantine_path)
    with Scratch(spark) as scratch:
        parsed_df = scratch.save(read_graph_records(spark, input_path))
        valid_df = valid_records(parsed_df)
        updated_df = pagerank_step(
            first_record_per_title(valid_df), damping, senders=valid_df
        )
        unwritable_df = write_graph_text(scratch.save(updated_df), output_path)
        rejected_df = malformed_records(parsed_df).unionByName(
            unwritable_df, allowMissingColumns=True
        )
        rejected_df.write.mode("overwrite").parquet(quarantine_path)
    return read_graph_text(spark, output_path)


def convert_snapshot(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    from_format: str,
    to_format: str,
) -> DataFrame:
    """Convert a saved graph from one binary format to another."""
    files.require_disjoint_paths(spark, output_path, input_path)
    return save_graph(
        read_graph_binary(spark, input_path, from_format), output_path, to_format
    )


def publish_graph(
    spark: SparkSession, graph_path: str, output_path: str, to_format: str = "parquet"
) -> DataFrame:
    """Publish a saved graph for downstream tools and return one row of summary statistics."""
    published_df = convert_snapshot(
        spark, graph_path, output_path, "parquet", to_format
    )
    stats_df = published_df.selectExpr(
        "count(*) AS record_count",
        "count(DISTINCT title) AS title_count",
        "count_if(size(links) = 0) AS dangling_count",
        "coalesce(sum(size(links)), 0) AS link_count",
        "coalesce(sum(rank), 0d) AS total_rank",
    )
    return materialize(stats_df)


def _check_paths(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str
) -> None:
    files.require_disjoint_paths(spark, output_path, input_path, quarantine_path)
    files.require_disjoint_paths(spark, quarantine_path, input_path)
