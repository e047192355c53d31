"""Link counts and backlink indexes for a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.graph import drop_incomplete_pairs
from linkloom.operators.network import symmetrize_edges
from linkloom.runtime.ordering import with_position


def chunk_backlinks(pairs: DataFrame, chunk_size: int = 500) -> DataFrame:
    """Split each target's sorted ``sources`` into numbered chunks to bound the row size."""
    numbered = with_position(
        drop_incomplete_pairs(pairs).distinct(), ["src"], ["dst"], size="in_degree"
    )
    chunk_no = F.expr(f"int((position - 1) div {chunk_size:d}) + 1").alias("chunk_no")
    return numbered.groupBy("dst", chunk_no).agg(
        F.count("*").cast("int").alias("source_count"),
        F.sort_array(F.collect_list("src")).alias("sources"),
        F.max("in_degree").alias("in_degree"),
    )


def count_degrees(pairs: DataFrame) -> DataFrame:
    """Return in- and out-degree histograms, with the share of nodes at or above each degree."""
    is_outgoing = F.col("outward")
    node_degrees = (
        symmetrize_edges(drop_incomplete_pairs(pairs).distinct(), "outward")
        .groupBy("src")
        .agg(F.count_if(~is_outgoing).alias("in"), F.count_if(is_outgoing).alias("out"))
    )
    histogram = (
        node_degrees.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("node_count"))
    )
    # Degrees sum to the edge count m, so a window partition has at most sqrt(2m) + 1 rows.
    window = Window.partitionBy("direction")
    running_total = F.sum("node_count").over(window.orderBy(F.desc("degree")))
    return histogram.withColumn(
        "share_at_least", running_total / F.sum("node_count").over(window)
    )


def count_mutual_links(pairs: DataFrame, node: str = "title") -> DataFrame:
    """Count each node's distinct outgoing, incoming and mutual links, excluding self-loops."""
    src, dst = F.col("src"), F.col("dst")
    undirected_edges = (
        drop_incomplete_pairs(pairs)
        .groupBy(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"))
        .agg(F.bool_or(src < dst).alias("up"), F.bool_or(src > dst).alias("down"))
    )
    counts = (
        symmetrize_edges(undirected_edges, "is_lower")
        .groupBy(src.alias(node))
        .agg(
            F.expr("count_if(if(is_lower, up, down)) AS out_links"),
            F.expr("count_if(if(is_lower, down, up)) AS in_links"),
            F.expr("count_if(up AND down) AS mutual_links"),
        )
    )
    return counts.withColumn(
        "returned_share", F.try_divide("mutual_links", "out_links")
    )
