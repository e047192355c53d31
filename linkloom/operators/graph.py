"""Build the link graph and derive its edge, node and rank tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.ranks import SEED_RANK
from linkloom.operators.pages import filter_article_lines

GRAPH_COLUMNS = ("title", "rank", "out_degree", "links")


def empty_links() -> Column:
    return F.array().cast("array<string>")


def extract_article_links(lines: DataFrame) -> DataFrame:
    """Return each article line with its ``title`` and its sorted, distinct ``links``."""
    return filter_article_lines(lines).withColumn(
        "links", markup.extract_page_links(F.col("line"))
    )


def build_link_graph(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Parse a dump into one row per article title, with its cleaned links and the seed rank.

    Links are cleaned within each row, so page text is dropped before the only shuffle.
    """
    return seed_ranks(dedupe_pages(extract_article_links(lines), by)).select(
        *by, *GRAPH_COLUMNS
    )


def dedupe_pages(adjacency: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by title, keeping the minimum link list so that row order doesn't matter."""
    deduped = adjacency.groupBy(*by, "title").agg(F.min("links").alias("links"))
    return deduped.select(*by, "title", F.size("links").alias("out_degree"), "links")


def dedupe_graph_records(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by title, keeping the minimum record by sorted links, then by out-degree."""
    record = F.struct(
        F.sort_array("links").alias("sorted"), "out_degree", "links", "rank"
    )
    deduped = graph.groupBy(*by, "title").agg(F.min(record).alias("record"))
    return deduped.select(*by, "title", "record.*").select(*by, *GRAPH_COLUMNS)


def require_unique_titles(graph: DataFrame) -> None:
    """Raise ``ValueError`` if the graph has duplicate titles, as a freshly imported one may."""
    if duplicate := graph.groupBy("title").count().filter("count > 1").first():
        raise ValueError(
            f"{duplicate.title!r} has several records; a rank update leaves only one"
        )


def seed_ranks(adjacency: DataFrame) -> DataFrame:
    return adjacency.withColumn("rank", F.lit(SEED_RANK))


def dedupe_links(links: DataFrame, key: Sequence[str] = ("title",)) -> DataFrame:
    """Deduplicate link targets per page, where ``key`` identifies a page."""
    return links.select(*key, "link").distinct()


def compute_out_degrees(
    pages: DataFrame, links: DataFrame, key: Sequence[str] = ("title",)
) -> DataFrame:
    """Count each page's distinct targets, returning 0 for pages without links."""
    counts = (
        dedupe_links(links, key).groupBy(*key).agg(F.count("link").alias("out_degree"))
    )
    degrees = pages.select(*key).distinct().join(counts, list(key), "left")
    return degrees.withColumn(
        "out_degree", F.coalesce("out_degree", F.lit(0)).cast("int")
    )


def build_adjacency_lists(
    pages: DataFrame, links: DataFrame, key: Sequence[str] = ("title",)
) -> DataFrame:
    """Collect each page's distinct targets into a sorted list, empty if it has none."""
    page_links = links.select(*key, "link").unionByName(
        pages.select(*key), allowMissingColumns=True
    )
    return _collect_links(page_links, key)


def graph_from_pairs(pairs: DataFrame) -> DataFrame:
    """Build a graph with seed ranks from any link table, without normalizing titles."""
    page_links = pairs.filter(F.col("src").isNotNull()).selectExpr(
        "src AS title", "dst AS link"
    )
    return seed_ranks(_collect_links(page_links, ["title"])).select(*GRAPH_COLUMNS)


def _collect_links(page_links: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate links into a sorted adjacency list and an out-degree per page.

    Each list is no larger than a graph row, and duplicates are removed before the shuffle.
    """
    adjacency = page_links.groupBy(*key).agg(
        F.sort_array(F.collect_set("link")).alias("links")
    )
    return adjacency.select(*key, F.size("links").alias("out_degree"), "links")


def drop_incomplete_pairs(pairs: DataFrame) -> DataFrame:
    """Return the ``src, dst`` pairs in which neither endpoint is null."""
    return pairs.select("src", "dst").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def graph_edges(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per link, with its source's ``out_degree`` and ``rank``."""
    return graph.select(
        *by,
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        "out_degree",
        "rank",
    )


def flag_has_links(graph: DataFrame) -> DataFrame:
    """Return each title with a ``has_links`` flag, which is false for dangling pages."""
    return graph.select("title", (F.size("links") > 0).alias("has_links"))


def graph_ranks(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return graph.select(*by, "title", "rank")


def graph_nodes(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every page and link target with its degrees, ``rank`` and ``inbound`` rank.

    A target without a page has rank 0. Each page's title is prepended to its links, so all metrics
    take one scan and one shuffle, and targets with a high in-degree are aggregated map-side.
    """
    endpoints = graph.select(
        *by,
        F.col("title").alias("page"),
        "rank",
        "out_degree",
        F.posexplode(F.concat(F.array("title"), "links")).alias("slot", "title"),
    )
    is_page = F.col("slot") == 0
    return endpoints.groupBy(*by, "title").agg(
        F.bool_or(is_page).alias("has_page"),
        F.count_if(is_page).alias("records"),
        F.sum(F.when(is_page, F.col("rank")).otherwise(0.0)).alias("rank"),
        F.max(F.when(is_page, F.col("out_degree")).otherwise(0)).alias("out_degree"),
        F.count_if(~is_page).alias("in_degree"),
        F.bool_or(~is_page & (F.col("page") == F.col("title"))).alias("links_to_self"),
        F.sum(
            F.when(is_page, 0.0).otherwise(F.col("rank") / F.col("out_degree"))
        ).alias("inbound"),
    )
