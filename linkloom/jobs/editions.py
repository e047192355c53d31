"""Build an offline edition of a wiki from its top-ranked articles, within a size budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import (
    GRAPH_COLUMNS,
    extract_article_links,
    graph_edges,
    seed_ranks,
)
from linkloom.operators.ranking import pagerank
from linkloom.operators.report import number_ranking, quantize_ranks, report_order
from linkloom.runtime.ordering import with_running_total
from linkloom.runtime.scratch import Scratch
from linkloom.runtime.skew import salted_join

DEFAULT_BUDGET_FRACTION = 0.25
MANIFEST_COLUMNS = (
    "position",
    "title",
    "line_id",
    "rank_e5",
    "byte_count",
    "total_bytes",
    "lost_links",
)


def write_edition(
    lines_df: DataFrame,
    output_path: str,
    budget: int | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Write the highest pages' lines, unchanged, as a dump in place of an earlier edition.

    Pages are taken until the next would exceed ``budget`` bytes, by default a quarter of all pages.
    Returns them with their sizes, and with their ``lost_links`` to pages that weren't taken.
    """
    with Scratch(lines_df.sparkSession) as scratch:
        pages_df = scratch.save(_build_graph_with_source_lines(lines_df))
        ranking_df = quantize_ranks(
            pagerank(pages_df.select(*GRAPH_COLUMNS), iterations)
        )
        ranked_df = scratch.save(
            pages_df.select("title", "line_id", "byte_count").join(ranking_df, "title")
        )
        max_bytes = (
            F.floor(DEFAULT_BUDGET_FRACTION * F.col("total"))
            if budget is None
            else budget
        )
        selected_df = scratch.save(
            with_running_total(ranked_df, report_order(), "byte_count")
            .withColumn("total_bytes", F.col("before") + F.col("byte_count"))
            .filter(F.col("total_bytes") <= max_bytes)
        )
        excluded_df = pages_df.join(selected_df, "title", "anti").selectExpr(
            "title AS dst"
        )
        edges_df = scratch.save(
            graph_edges(pages_df.join(selected_df, "title", "semi"))
        )
        lost_links_by_page = salted_join(edges_df, excluded_df, "dst", "semi").groupBy(
            F.col("src").alias("title")
        )
        manifest_df = number_ranking(selected_df).join(
            lost_links_by_page.count(), "title", "left"
        )
        manifest_df = manifest_df.withColumn(
            "lost_links", F.expr("int(coalesce(count, 0))")
        )
        edition_df = scratch.save(
            lines_df.join(selected_df, "line_id", "semi").select("line")
        )
        edition_df.write.mode("overwrite").text(output_path)
        return scratch.keep(manifest_df.select(*MANIFEST_COLUMNS))


def _build_graph_with_source_lines(lines_df: DataFrame) -> DataFrame:
    """Build the link graph, adding the id and size of the first line with each page's links."""
    byte_count = (F.octet_length("line").cast("long") + 1).alias("byte_count")
    first_line = F.min(F.struct("links", "line_id", byte_count)).alias("first")
    pages_df = (
        extract_article_links(lines_df)
        .groupBy("title")
        .agg(first_line)
        .select("title", "first.*")
    )
    return seed_ranks(pages_df).withColumn("out_degree", F.size("links"))
