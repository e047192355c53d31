"""Incrementally update a saved graph and its ranks from the change feed, without a new dump."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.functions.ranks import DAMPING
from linkloom.operators.edits import apply_edits, rank_moves
from linkloom.operators.graph import require_unique_titles
from linkloom.operators.ranking import validate_settings, pagerank
from linkloom.runtime.scratch import Scratch, materialize
from linkloom.sources.graph_binary import save_graph


def merge_edits(graph: DataFrame, feed: DataFrame, graph_path: str) -> DataFrame:
    """Merge the change feed into the graph, save it and return it with each page's ``outcome``.

    ``graph`` may have been read from ``graph_path``. The merge is idempotent.
    """
    require_unique_titles(graph)
    merged_df = materialize(apply_edits(graph, feed))
    save_graph(merged_df, graph_path)
    return merged_df


def refresh_ranks(
    graph: DataFrame,
    feed: DataFrame,
    graph_path: str,
    iterations: int = 5,
    damping: float = DAMPING,
) -> DataFrame:
    """Apply edits, warm-start PageRank from stored ranks, save the graph and return rank changes.

    Target-only nodes are not saved, so that the next refresh doesn't treat them as pages.
    """
    validate_settings(iterations, damping)
    require_unique_titles(graph)
    with Scratch(graph.sparkSession) as scratch:
        merged_df = scratch.save(apply_edits(graph, feed).drop("outcome"))
        ranks_df = pagerank(merged_df, iterations, damping)
        rank_changes_df = scratch.keep(rank_moves(graph, ranks_df))
        save_graph(merged_df.drop("rank").join(ranks_df, "title"), graph_path)
        return rank_changes_df
