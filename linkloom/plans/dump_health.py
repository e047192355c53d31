"""Data quality queries for a dump's link graph: size, missing pages, dead ends and redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import site_health
from linkloom.operators.graph import build_link_graph
from linkloom.operators.ranking import pagerank
from linkloom.operators.redirects import collapse_redirects, follow_redirects
from linkloom.plans import sql
from linkloom.sources.tables import read_table


def corpus_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and health metrics for each wiki's link graph."""
    return site_health.summarize_corpora(read_table(spark, data_dir, "dump_lines"))


CORPUS_GRAPH_SUMMARY_SQL = f"""
WITH {sql.CORPUS_GRAPHS}
SELECT corpus, count(*) AS line_count,
       (SELECT count(*) FROM graph WHERE part = corpus) AS page_count,
       (SELECT count(*) FROM graph WHERE part = corpus AND len(links) = 0) AS dangling_pages,
       (SELECT count(*) FROM edges WHERE part = corpus) AS edge_count,
       (SELECT count(*) FROM edges WHERE part = corpus AND src = dst) AS self_links,
       (SELECT count(*) FROM nodes WHERE part = corpus AND NOT has_page) AS missing_targets,
       (SELECT coalesce(max(in_degree), 0) FROM nodes WHERE part = corpus) AS max_in_degree
FROM dump_lines GROUP BY corpus"""


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's missing link targets, ranked by descending in-degree."""
    return site_health.find_wanted_pages(read_table(spark, data_dir, "dump_lines"))


WANTED_PAGES_SQL = f"""
WITH {sql.CORPUS_GRAPHS}
SELECT part AS corpus, title, in_degree AS linking_pages,
       (SELECT count(*) FROM graph WHERE graph.title = nodes.title) AS found_elsewhere,
       row_number() OVER (PARTITION BY part ORDER BY in_degree DESC, title) AS position
FROM nodes WHERE NOT has_page"""


def orphan_and_dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that no other page links to, and pages that link to no other existing page."""
    return site_health.find_orphans_and_dead_ends(
        read_table(spark, data_dir, "dump_lines")
    )


ORPHAN_AND_DEAD_END_PAGES_SQL = f"""
WITH {sql.CORPUS_GRAPHS},
live AS (SELECT e.* FROM edges e JOIN graph g ON g.part = e.part AND title = dst WHERE src <> dst)
SELECT * FROM (
  SELECT part AS corpus, title,
         NOT EXISTS (FROM live WHERE live.part = graph.part AND dst = title) AS is_orphan,
         NOT EXISTS (FROM live WHERE live.part = graph.part AND src = title) AS is_dead_end,
         len(links)::INT AS out_degree
  FROM graph)
WHERE is_orphan OR is_dead_end"""


def near_miss_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pages for broken links that differ from a title only by case, underscores or spacing."""
    return site_health.find_near_misses(
        build_link_graph(read_table(spark, data_dir, "dump_lines"))
    )


# DuckDB lowercases per character, so Unicode's final sigma and dotted I need explicit handling.
NEAR_MISS_LINKS_SQL = rf"""
WITH {sql.DUMP_GRAPH},
folds AS (
  SELECT *, trim(regexp_replace(title, '[ _\t\x{{a0}}]+', ' ', 'g'), ' ') AS spaced,
         lower(replace(regexp_replace(spaced, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'),
                       'İ', 'i' || chr(775))) AS folded
  FROM nodes)
SELECT miss.title AS target, min(page.title) AS suggestion, count(*) AS candidates,
       miss.in_degree AS linking_pages
FROM folds miss JOIN folds page USING (folded)
WHERE page.has_page AND NOT miss.has_page GROUP BY ALL"""

_REDIRECTS = f"""
{sql.ARTICLES},
pages AS (SELECT title, min(links) AS links FROM article_lists GROUP BY title),
redirects AS (
  SELECT title, links[1] AS next FROM pages
  WHERE len(links) = 1 AND title IN (
    SELECT title FROM articles WHERE regexp_matches(line, '(?i)#redirect'))),
chains(title, final_title, hops) AS (
  SELECT title, next, 1 FROM redirects WHERE next NOT IN (SELECT title FROM redirects)
  UNION ALL
  SELECT r.title, final_title, hops + 1 FROM redirects r JOIN chains c ON next = c.title)"""


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging broken redirects and loops."""
    return follow_redirects(read_table(spark, data_dir, "dump_lines"))


RESOLVE_REDIRECTS_SQL = f"""
WITH RECURSIVE {_REDIRECTS}
SELECT title, final_title, hops,
       CASE WHEN hops IS NULL THEN 'loop' WHEN final_title IN (SELECT title FROM pages) THEN 'ok'
            ELSE 'broken' END AS status
FROM redirects LEFT JOIN chains USING (title)"""


def rank_through_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations with redirects collapsed, so that they accumulate no rank."""
    return pagerank(
        collapse_redirects(read_table(spark, data_dir, "dump_lines")), iterations=10
    )


_FOLDED_PAGES = """
SELECT 0 AS part, p.title, 1 AS rank,
       list_distinct(list(if(r.title IS NULL, link, final_title))) AS links
FROM (SELECT title, unnest(list_append(links, NULL)) AS link
      FROM pages ANTI JOIN redirects USING (title)) p
LEFT JOIN redirects r ON r.title = link LEFT JOIN chains c ON c.title = link
GROUP BY p.title"""

RANK_THROUGH_REDIRECTS_SQL = f"""
WITH RECURSIVE {_REDIRECTS}, {sql.graph(_FOLDED_PAGES)}, {sql.pagerank_ctes(10)}
SELECT title, rank FROM ranking"""
