"""Resumable PageRank with a checkpoint after every iteration."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING
from linkloom.operators.graph import graph_ranks
from linkloom.operators.network import Network
from linkloom.operators.ranking import PageRankUpdater, apply_damping, validate_settings
from linkloom.operators.report import quantize_ranks
from linkloom.runtime import files
from linkloom.sources.graph_binary import read_graph_binary
from linkloom.sources.reports import write_report
from linkloom.sources.versions import VersionStore

log = logging.getLogger(__name__)


class IncompatibleStateError(ValueError):
    """Raised when the saved checkpoint is incompatible with the requested run."""


def compute_resumable_ranks(
    graph: DataFrame,
    state_path: str,
    iterations: int,
    damping: float = DAMPING,
    on_saved: Callable[[int], None] | None = None,
) -> DataFrame:
    """Run the remaining iterations, writing a numbered checkpoint to ``state_path`` after each.

    Returns the final ranks, with the last iteration completed before this run as ``resumed_from``.
    ``on_saved`` is called with the iteration number after each checkpoint is committed.
    """
    validate_settings(iterations, damping)
    spark = graph.sparkSession
    checkpoints = VersionStore(spark, state_path)
    run_metadata = {"input": _fingerprint(graph), "damping": damping}
    latest_checkpoint = checkpoints.latest()
    if latest_checkpoint and latest_checkpoint.details != run_metadata:
        raise IncompatibleStateError(
            f"{state_path} holds the updates of another input or damping"
        )
    if latest_checkpoint and latest_checkpoint.number > iterations:
        raise IncompatibleStateError(
            f"{state_path} is already past update {iterations}"
        )
    resumed_from = latest_checkpoint.number if latest_checkpoint else 0

    with Network.from_graph(graph) as network:
        updater = PageRankUpdater.uniform(network, damping)
        first_iteration_df = apply_damping(network.nodes, damping).select("id", "rank")
        read_ranks = spark.read.schema(first_iteration_df.schema).parquet
        ranks_df = read_ranks(latest_checkpoint.path) if latest_checkpoint else None
        for iteration in range(resumed_from + 1, iterations + 1):
            updated_df = (
                first_iteration_df if iteration == 1 else updater.update(ranks_df)
            )
            ranks_df = read_ranks(
                checkpoints.add(
                    iteration, updated_df.write.parquet, **run_metadata
                ).path
            )
            checkpoints.discard_before(iteration)
            log.info("saved update %d of %d in %s", iteration, iterations, state_path)
            if on_saved:
                on_saved(iteration)
        result_df = graph_ranks(network.titled(ranks_df)).withColumn(
            "resumed_from", F.lit(resumed_from)
        )
        return network.scratch.keep(result_df)


def rank_resumably(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    iterations: int,
    damping: float = DAMPING,
    single_file: bool = True,
) -> None:
    """Rank a saved graph and write its report, resuming from the latest checkpoint if present."""
    files.require_disjoint_paths(spark, output_path, input_path, state_path)
    files.require_disjoint_paths(spark, state_path, input_path)
    ranks_df = compute_resumable_ranks(
        read_graph_binary(spark, input_path), state_path, iterations, damping
    )
    write_report(quantize_ranks(ranks_df), output_path, single_file)


def _fingerprint(graph: DataFrame) -> str:
    """Compute a digest of the graph that is independent of row and link order."""
    row_hash = F.xxhash64("title", "rank", "out_degree", F.sort_array("links"))
    page_count, digest = graph.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{page_count}:{digest}"
