"""Graph structure queries over a link table: degrees, neighbourhoods, components and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import components, link_counts
from linkloom.operators.cocitation import most_cocited
from linkloom.operators.communities import find_communities
from linkloom.operators.cores import find_core_numbers
from linkloom.operators.graph import graph_from_pairs
from linkloom.operators.paths import click_depths
from linkloom.operators.records import links_as_text
from linkloom.operators.similarity import group_similar_pages
from linkloom.operators.triangles import count_triangles
from linkloom.plans import sql
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.graph_binary import save_graph
from linkloom.sources.tables import read_table, save_table


def graph_from_link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the link table in the graph format used by the rank and sort jobs, and return it."""
    graph = graph_from_pairs(read_table(spark, data_dir, "link_pairs"))
    return links_as_text(save_graph(graph, new_scratch_path(spark, "graph")))


GRAPH_FROM_LINK_PAIRS_SQL = f"""
SELECT src AS title, 1::DOUBLE AS rank, count(DISTINCT dst)::INT AS out_degree,
       {sql.join_links("list_sort(list_distinct(list(dst)))")} AS links
FROM link_pairs WHERE src IS NOT NULL GROUP BY src"""


def backlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return an index of each page's backlinks, in chunks of 500 sources."""
    chunks = link_counts.chunk_backlinks(read_table(spark, data_dir, "link_pairs"))
    return links_as_text(
        save_table(chunks, new_scratch_path(spark, "backlinks")), "sources"
    )


BACKLINK_INDEX_SQL = f"""
WITH {sql.LINKS}
SELECT dst, chunk_no, count(*)::INT AS source_count,
       string_agg(src, '||' ORDER BY src) AS sources, in_degree
FROM (SELECT *, count(*) OVER (PARTITION BY dst) AS in_degree,
             ((row_number() OVER (PARTITION BY dst ORDER BY src) + 499) // 500)::INT AS chunk_no
      FROM links)
GROUP BY ALL"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by in-degree and by out-degree."""
    return link_counts.count_degrees(read_table(spark, data_dir, "link_pairs"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.LINKS},
degrees AS (
  SELECT 'in' AS direction, (SELECT count(*) FROM links WHERE dst = title) AS degree FROM titles
  UNION ALL SELECT 'out', (SELECT count(*) FROM links WHERE src = title) FROM titles)
SELECT direction, degree, count(*) AS node_count,
       sum(node_count) OVER (PARTITION BY direction ORDER BY degree DESC)
         / (SELECT count(*) FROM titles) AS share_at_least
FROM degrees GROUP BY direction, degree"""


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's reciprocal links, an indicator of link exchange."""
    return link_counts.count_mutual_links(read_table(spark, data_dir, "link_pairs"))


MUTUAL_LINKS_SQL = f"""
WITH {sql.LINKS},
others AS (SELECT src, dst FROM links WHERE src <> dst),
returned AS (FROM others INTERSECT SELECT dst, src FROM others)
SELECT *, mutual_links / nullif(out_links, 0) AS returned_share
FROM (SELECT title, (SELECT count(*) FROM others WHERE src = title) AS out_links,
             (SELECT count(*) FROM others WHERE dst = title) AS in_links,
             (SELECT count(*) FROM returned WHERE src = title) AS mutual_links
      FROM titles)"""


def related_pages_cocited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top five related pages by co-citation count."""
    return most_cocited(read_table(spark, data_dir, "link_pairs"))


RELATED_PAGES_COCITED_SQL = f"""
WITH {sql.LINKS},
others AS (SELECT src, dst FROM links WHERE src <> dst)
SELECT a.dst AS title,
       row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INT AS position,
       b.dst AS related_title, count(*) AS shared_sources
FROM others a JOIN others b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY position <= 5"""


def link_set_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages with near-duplicate link sets, returning one row per cluster member."""
    return group_similar_pages(read_table(spark, data_dir, "link_pairs"))


def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return count_triangles(read_table(spark, data_dir, "link_pairs"))


TRIANGLE_CLUSTERING_SQL = f"""
WITH {sql.LINKS},
rising AS (FROM neighbours WHERE src < dst),
corners AS (
  SELECT unnest([a.src, b.src, b.dst]) AS corner
  FROM rising a JOIN rising b ON a.dst = b.src JOIN rising c ON c.src = a.src AND c.dst = b.dst)
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM (SELECT title, (SELECT count(*) FROM neighbours WHERE src = title) AS neighbours,
             (SELECT count(*) FROM corners WHERE corner = title) AS triangles
      FROM titles)"""


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number, the largest k for which it belongs to the k-core."""
    return find_core_numbers(read_table(spark, data_dir, "link_pairs"))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.label_weak_components(read_table(spark, data_dir, "link_pairs"))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.label_strong_components(read_table(spark, data_dir, "link_pairs"))


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page with its bow-tie region relative to the strongly connected core."""
    return components.label_bow_tie(read_table(spark, data_dir, "link_pairs"))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of pages that link mostly among themselves."""
    return find_communities(read_table(spark, data_dir, "link_pairs"))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance and predecessor from each topic's entry pages."""
    pairs = read_table(spark, data_dir, "link_pairs")
    return click_depths(pairs, read_table(spark, data_dir, "topic_pages"))
