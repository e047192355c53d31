"""Ranking analysis: rank contributions, rank distribution and comparisons between rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.arrays import explode_pairs
from linkloom.functions.ranks import DAMPING
from linkloom.operators.graph import graph_edges
from linkloom.operators.network import Network
from linkloom.operators.pages import filter_article_lines
from linkloom.operators.ranking import (
    PageRankUpdater,
    validate_settings,
    edge_contributions,
    rank_network,
    sum_inbound,
)
from linkloom.operators.report import top_pages_by, with_rank_e5
from linkloom.runtime.ordering import first_per_group, with_position
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import salted_join


def trace_rank_mass(
    graph: DataFrame, iterations: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Return the total rank, dangling-node rank, and total and max rank change per iteration."""
    validate_settings(iterations, damping)
    with Network.from_graph(graph) as network:
        updater = PageRankUpdater.uniform(network, damping)
        state, states = (
            network.nodes.selectExpr("id", "rank", "out_degree = 0 AS dangling"),
            [],
        )
        for iteration in range(1, iterations + 1):
            previous = state.selectExpr("id", "rank AS previous", "dangling")
            updated = updater.update(state.select("id", "rank"))
            state = network.scratch.save(updated.join(previous, "id"))
            states.append(state.withColumn("iteration", F.lit(iteration)))
        rank = F.col("rank")
        change = F.abs(rank - F.col("previous"))
        return network.scratch.keep(
            reduce(DataFrame.union, states)
            .groupBy("iteration")
            .agg(
                F.sum(rank).alias("total_rank"),
                F.sum(F.when(F.col("dangling"), rank).otherwise(0.0)).alias(
                    "dangling_rank"
                ),
                F.sum(change).alias("total_change"),
                F.max(change).alias("max_change"),
            )
        )


def top_contributors(graph: DataFrame, k: int = 3) -> DataFrame:
    """Return each target's top ``k`` contributing pages and their share of its inbound rank."""
    edges = edge_contributions(graph_edges(graph)).select("src", "dst", "contribution")
    top_edges = first_per_group(edges, ["dst"], [F.desc("contribution"), "src"], k)
    totals = sum_inbound(edges).withColumnRenamed("title", "dst")
    share = F.try_divide("contribution", "inbound").alias("inbound_share")
    return top_edges.join(totals, "dst").select(
        "dst", "position", "src", "contribution", share
    )


def with_target_rank(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``dst_rank``, null for a target without a rank."""
    return salted_join(
        edges, ranks.selectExpr("title AS dst", "rank AS dst_rank"), "dst", "left"
    )


def summarize_rank_buckets(ranks: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Split pages into equal-sized buckets by descending rank and summarize each bucket."""
    ordered = with_position(
        ranks.select("rank", "title"), [F.desc("rank"), "title"], size="pages"
    )
    bucket = F.expr(f"int({num_buckets:d} * (position - 1) div pages) + 1").alias(
        "band"
    )
    totals = ordered.groupBy(bucket).agg(
        F.count("*").alias("page_count"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.sum("rank").alias("total_rank"),
    )
    # These unpartitioned windows process only one row per bucket.
    running_window = Window.orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_sum = F.sum("total_rank")
    return totals.withColumn(
        "cumulative_share", rank_sum.over(running_window) / rank_sum.over(full_window)
    )


def correlate_rank_with_in_degree(
    graph: DataFrame, by: str, iterations: int = 10
) -> DataFrame:
    """Compute the Spearman correlation between rank and in-degree for each group's graph."""
    with Network.from_graph(graph, [by]) as network:
        nodes = with_rank_e5(rank_network(network, iterations)).select(
            by, "rank_e5", "in_degree"
        )
        return network.scratch.keep(spearman(nodes, by, "rank_e5", "in_degree"))


def spearman(df: DataFrame, by: str, x_col: str, y_col: str) -> DataFrame:
    """Compute the Spearman correlation of two columns per group; null if either is constant."""
    # The row ID breaks ties, so that a frequent value doesn't skew a single task.
    df = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
    pair_counts = materialize(
        df.groupBy(by, x_col, y_col).agg(F.count("*").alias("weight"))
    )
    for column, rank_col in ((x_col, "x"), (y_col, "y")):
        pair_counts = salted_join(
            pair_counts, _centered_ranks(df, by, column, rank_col), [by, column]
        )
    return pair_counts.groupBy(by).agg(
        F.sum("weight").alias("node_count"),
        F.expr(
            "round(try_divide(sum(weight * x * y),"
            " sqrt(sum(weight * x * x) * sum(weight * y * y))), 9) AS spearman"
        ),
    )


def _centered_ranks(df: DataFrame, by: str, column: str, output_col: str) -> DataFrame:
    """Return each value's average sort position minus the mean position of its group."""
    sort_cols = [column, "row_no"]
    ordered = with_position(df.select(by, *sort_cols), sort_cols, [by], size="size")
    centered_rank = (F.min("position") + F.max("position") - F.max("size") - 1) / 2
    return ordered.groupBy(by, column).agg(centered_rank.alias(output_col))


def compare_rankings(ranks: DataFrame, k: int = 10) -> DataFrame:
    """Compute shared title counts and rank overlap for each pair of corpora with common titles.

    Each title's collected list has at most one entry per corpus, regardless of dump size.
    """
    ranks = materialize(ranks)
    totals = ranks.groupBy("corpus").agg(F.sum("rank").alias("total"))
    top_ranked = top_pages_by(with_rank_e5(ranks), "corpus", k).select(
        "corpus", "title", "position"
    )
    entry = F.struct(
        "corpus",
        (F.col("rank") / F.col("total")).alias("share"),
        F.col("position").isNotNull().alias("leads"),
    )
    per_title = (
        salted_join(ranks, totals, "corpus")
        .join(top_ranked, ["corpus", "title"], "left")
        .groupBy("title")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return (
        explode_pairs(per_title, "entries")
        .groupBy(
            F.col("a.corpus").alias("corpus_a"), F.col("b.corpus").alias("corpus_b")
        )
        .agg(
            F.count("*").alias("shared_nodes"),
            F.count_if(F.col("a.leads") & F.col("b.leads")).alias("shared_top_ten"),
            F.sum(F.least("a.share", "b.share")).alias("rank_overlap"),
        )
    )


def total_ranks_by_category(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the page count, total rank and top-ranked title for each category."""
    category = F.explode(markup.extract_page_categories(F.col("line"))).alias(
        "category"
    )
    page_categories = filter_article_lines(lines).select("title", category).distinct()
    return (
        salted_join(materialize(page_categories), with_rank_e5(ranks), "title")
        .groupBy("category")
        .agg(
            F.count("*").alias("page_count"),
            F.sum("rank").alias("total_rank"),
            F.min_by("title", F.struct(-F.col("rank_e5"), "title")).alias("top_title"),
        )
    )
