"""Queries that parse a dump's wiki markup: titles, links, anchor text and sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import pages, site_health
from linkloom.plans import sql
from linkloom.sources.tables import read_table


def extract_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's title and classify the line as article, namespace page or untitled."""
    lines = pages.classify_lines(read_table(spark, data_dir, "dump_lines"))
    return lines.select("line_id", "corpus", "title", "status")


EXTRACT_PAGE_TITLES_SQL = (
    f"WITH {sql.ARTICLES} SELECT line_id, corpus, title, status FROM titled"
)


def extract_raw_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's raw links, numbered in order of appearance."""
    links = pages.extract_links(
        pages.filter_article_lines(read_table(spark, data_dir, "dump_lines"))
    )
    return links.selectExpr("line_id", "link_no", "title", "link AS raw_link")


EXTRACT_RAW_LINKS_SQL = f"""
WITH {sql.ARTICLES} SELECT line_id, link_no, title, link AS raw_link FROM mentions"""


def clean_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw link to its cleaned target, or to the rule that drops it."""
    return pages.audit_link_cleaning(read_table(spark, data_dir, "dump_lines"))


CLEAN_LINK_TARGETS_SQL = f"""
WITH {sql.ARTICLES}
SELECT link AS raw_link,
       CASE WHEN contains(link, ':') THEN 'colon' WHEN starts_with(link, '#') THEN 'anchor'
            WHEN target IS NULL THEN 'empty' ELSE 'kept' END AS outcome,
       target, count(*) AS occurrences
FROM mentions GROUP BY link, target"""


def page_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw, cleaned and distinct links on each article line."""
    return pages.count_page_links(
        read_table(spark, data_dir, "dump_lines").drop("corpus")
    )


PAGE_LINK_COUNTS_SQL = f"""
WITH {sql.ARTICLES}
SELECT line_id, title, count(link)::INT AS raw_links, count(target)::INT AS kept_links,
       count(DISTINCT target)::INT AS out_degree,
       coalesce(bool_or(target = title), false) AS links_to_self
FROM articles LEFT JOIN mentions USING (line_id, title) GROUP BY line_id, title"""


def repeated_title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate titles, with the line that deduplication keeps and the links it loses."""
    return site_health.audit_repeated_titles(read_table(spark, data_dir, "dump_lines"))


REPEATED_TITLE_AUDIT_SQL = f"""
WITH {sql.ARTICLES}
SELECT title, count(*) AS line_count, count(DISTINCT corpus) AS corpus_count,
       count(DISTINCT links) AS list_count,
       first(line_id ORDER BY links, line_id) AS kept_line_id,
       len(list_distinct(flatten(list(links)))) - len(min(links)) AS lost_targets
FROM article_lists GROUP BY title HAVING count(*) > 1"""


def anchor_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common anchor texts for each link target."""
    return site_health.index_anchor_texts(read_table(spark, data_dir, "dump_lines"))


ANCHOR_TEXT_INDEX_SQL = f"""
WITH {sql.ARTICLES},
uses AS (
  SELECT target,
         coalesce(nullif({sql.trimmed(sql.after_first("link", "'|'"))}, ''), target) AS anchor,
         count(DISTINCT title) AS linking_pages
  FROM mentions WHERE target IS NOT NULL GROUP BY ALL)
SELECT target,
       row_number() OVER (PARTITION BY target ORDER BY linking_pages DESC, anchor)::INT AS position,
       anchor, linking_pages
FROM uses QUALIFY position <= 5"""


def broken_section_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links to sections that don't exist on the target page."""
    return site_health.find_broken_section_links(
        read_table(spark, data_dir, "dump_lines")
    )


BROKEN_SECTION_LINKS_SQL = f"""
WITH {sql.ARTICLES},
pointers AS (
  SELECT corpus, title AS src, target AS dst,
         {sql.trimmed(sql.after_first("split_part(link, '|', 1)", "'#'"))} AS section_name,
         count(*) AS occurrences
  FROM mentions WHERE section_name <> '' GROUP BY ALL)
SELECT p.corpus, src, dst, section_name, occurrences
FROM pointers p JOIN articles a ON a.corpus = p.corpus AND title = dst
GROUP BY ALL
HAVING NOT bool_or(contains(line, '==' || section_name || '==')
                   OR contains(line, '== ' || section_name || ' =='))"""
