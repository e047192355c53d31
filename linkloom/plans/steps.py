"""Intermediate results of the dump-to-report pipeline, for tracing a page or link step by step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import graph, pages, ranking, report
from linkloom.operators.records import links_as_text
from linkloom.plans import sql
from linkloom.sources.tables import read_snapshot, read_table

# A title can appear on several lines, so the page key includes line_id until deduplication.
_PAGE = ("line_id", "title")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.filter_article_lines(read_table(spark, data_dir, "dump_lines"))


def _links_after(step: Callable, spark: SparkSession, data_dir: str) -> DataFrame:
    links = pages.clean_links(
        pages.extract_links(_read_articles(spark, data_dir)), through=step
    )
    return links.select(*_PAGE, "link_no", "link")


def _links_sql(
    link_expr: str, kept: str = "NOT contains(link, ':') AND link[1] <> '#'"
) -> str:
    return f"""
WITH {sql.ARTICLES}
SELECT line_id, title, link_no, {link_expr} AS link FROM (FROM mentions WHERE {kept})"""


def drop_untitled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines that have a title."""
    lines = pages.extract_titles(read_table(spark, data_dir, "dump_lines"))
    return pages.drop_untitled(lines).select(*_PAGE)


def drop_namespace_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article lines, excluding namespace pages."""
    return _read_articles(spark, data_dir).select(*_PAGE)


DROP_UNTITLED_SQL = (
    f"WITH {sql.ARTICLES} SELECT line_id, title FROM titled WHERE title IS NOT NULL"
)
DROP_NAMESPACE_PAGES_SQL = f"WITH {sql.ARTICLES} SELECT line_id, title FROM articles"


def drop_colon_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article links after dropping namespace and interwiki links."""
    return _links_after(pages.drop_colon_links, spark, data_dir)


def drop_anchor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining links after dropping same-page anchor links."""
    return _links_after(pages.drop_anchor_links, spark, data_dir)


def strip_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining links with their section suffixes stripped."""
    return _links_after(pages.strip_sections, spark, data_dir)


def strip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining links with their section and label suffixes stripped."""
    return _links_after(pages.strip_labels, spark, data_dir)


def capitalize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stripped links with their first character uppercased."""
    return _links_after(pages.capitalize_links, spark, data_dir)


def trim_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capitalised links with leading and trailing whitespace removed."""
    return _links_after(pages.trim_links, spark, data_dir)


def drop_empty_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty trimmed links, one row per occurrence."""
    return _links_after(pages.drop_empty_links, spark, data_dir)


_NAME = "split_part(split_part(link, '#', 1), '|', 1)"

DROP_COLON_LINKS_SQL = _links_sql("link", kept="NOT contains(link, ':')")
DROP_ANCHOR_LINKS_SQL = _links_sql("link")
STRIP_SECTIONS_SQL = _links_sql("split_part(link, '#', 1)")
STRIP_LABELS_SQL = _links_sql(_NAME)
CAPITALIZE_LINKS_SQL = _links_sql(sql.capitalized(_NAME))
TRIM_LINKS_SQL = _links_sql(sql.trimmed(sql.capitalized(_NAME)))
DROP_EMPTY_LINKS_SQL = _links_sql("target", kept="target IS NOT NULL")


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct link targets of each article line."""
    return graph.dedupe_links(drop_empty_links(spark, data_dir), _PAGE)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each article line."""
    return graph.compute_out_degrees(
        _read_articles(spark, data_dir), drop_empty_links(spark, data_dir), _PAGE
    )


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted adjacency list for each article line."""
    links = drop_empty_links(spark, data_dir)
    return links_as_text(
        graph.build_adjacency_lists(_read_articles(spark, data_dir), links, _PAGE)
    )


def dedupe_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pages, keeping one adjacency list per title."""
    adjacency = graph.extract_article_links(read_table(spark, data_dir, "dump_lines"))
    return links_as_text(graph.dedupe_pages(adjacency))


DISTINCT_LINKS_SQL = f"""
WITH {sql.ARTICLES} SELECT line_id, title, unnest(links) AS link FROM article_lists"""
OUT_DEGREES_SQL = f"""
WITH {sql.ARTICLES} SELECT line_id, title, len(links)::INT AS out_degree FROM article_lists"""
ADJACENCY_LISTS_SQL = f"""
WITH {sql.ARTICLES}
SELECT line_id, title, len(links)::INT AS out_degree, {sql.join_links("links")} AS links
FROM article_lists"""
DEDUPE_PAGES_SQL = f"""
WITH {sql.DUMP_GRAPH}
SELECT title, len(links)::INT AS out_degree, {sql.join_links("links")} AS links FROM graph"""


def seed_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph snapshot with every rank reset to its initial value."""
    return links_as_text(graph.seed_ranks(read_snapshot(spark, data_dir)))


def flag_has_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each page in the snapshot has outgoing links."""
    return graph.flag_has_links(read_snapshot(spark, data_dir))


def graph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and rank of each page in the snapshot."""
    return graph.graph_ranks(read_snapshot(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the snapshot into one row per edge, without ranks."""
    return graph.graph_edges(read_snapshot(spark, data_dir)).drop("rank")


SEED_RANKS_SQL = f"""
SELECT title, 1::DOUBLE AS rank, out_degree, {sql.join_links("links")} AS links FROM graph_snapshot"""
FLAG_HAS_LINKS_SQL = "SELECT title, len(links) > 0 AS has_links FROM graph_snapshot"
GRAPH_RANKS_SQL = "SELECT title, stored_rank AS rank FROM graph_snapshot"
GRAPH_EDGES_SQL = (
    "SELECT title AS src, unnest(links) AS dst, out_degree FROM graph_snapshot"
)


def attach_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge in the snapshot with the rank of its source page."""
    return ranking.attach_source_rank(
        graph_edges(spark, data_dir), graph_ranks(spark, data_dir)
    )


def sum_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the inbound rank contributions for each link target in the snapshot."""
    edges = graph.graph_edges(read_snapshot(spark, data_dir))
    return ranking.sum_inbound(ranking.edge_contributions(edges))


def merge_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page and link target in the snapshot with its links and total inbound rank."""
    inbound = sum_inbound(spark, data_dir)
    return links_as_text(ranking.merge_inbound(read_snapshot(spark, data_dir), inbound))


def apply_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the damping factor to compute each link target's next rank."""
    return ranking.apply_damping(sum_inbound(spark, data_dir))


ATTACH_SOURCE_RANK_SQL = f"""
WITH {sql.CONTRIBUTIONS} SELECT src, dst, out_degree, rank FROM contributions"""
SUM_INBOUND_SQL = f"""
WITH {sql.CONTRIBUTIONS}
SELECT dst AS title, sum(contribution) AS inbound FROM contributions GROUP BY dst"""
MERGE_INBOUND_SQL = f"""
SELECT title, coalesce(out_degree, 0) AS out_degree, {sql.join_links("links")} AS links,
       coalesce(inbound, 0) AS inbound
FROM graph_snapshot FULL JOIN ({SUM_INBOUND_SQL}) USING (title)"""
APPLY_DAMPING_SQL = (
    f"SELECT title, 0.15 + 0.85 * inbound AS rank FROM ({SUM_INBOUND_SQL})"
)


def quantize_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the snapshot's ranks to five decimal places."""
    return report.quantize_ranks(graph_ranks(spark, data_dir))


def sort_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort pages by descending truncated rank, then by title."""
    return report.sort_ranking(quantize_ranks(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the truncated ranks for the report."""
    return report.format_report(quantize_ranks(spark, data_dir)).select(
        "rank_text", "title"
    )


QUANTIZE_RANKS_SQL = (
    f"SELECT title, {sql.quantized('stored_rank')} AS rank_e5 FROM graph_snapshot"
)
SORT_RANKING_SQL = f"{QUANTIZE_RANKS_SQL} ORDER BY rank_e5 DESC, title"
FORMAT_REPORT_SQL = (
    f"SELECT {sql.RANK_TEXT} AS rank_text, title FROM ({QUANTIZE_RANKS_SQL})"
)
