"""PageRank queries over a dump, including analyses by wiki and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.editions import write_edition
from linkloom.operators import rank_analysis, ranking, report, search
from linkloom.operators.graph import build_link_graph
from linkloom.plans import sql
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.tables import read_table, save_table


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages after one PageRank iteration, avoiding a global sort."""
    ranks = ranking.pagerank(
        build_link_graph(read_table(spark, data_dir, "dump_lines")), 1
    )
    top_ranked = report.format_report(report.top_pages(report.quantize_ranks(ranks)))
    return top_ranked.select("position", "title", "rank_e5", "rank_text")


TOP_PAGES_SQL = f"""
WITH {sql.DUMP_GRAPH}, {sql.pagerank_ctes(1)}
SELECT position, title, rank_e5, rank_text FROM ranking WHERE position <= 10"""


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages in descending rank order after ten PageRank iterations."""
    return ranking.rank_pages(read_table(spark, data_dir, "dump_lines"), iterations=10)


RANK_PAGES_SQL = (
    f"WITH {sql.DUMP_GRAPH}, {sql.pagerank_ctes(10)} SELECT title, rank_e5 FROM ranking"
)


def rank_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's top ten pages after one PageRank iteration on its own graph."""
    return ranking.rank_corpora(read_table(spark, data_dir, "dump_lines"))


RANK_CORPORA_SQL = f"""
WITH {sql.CORPUS_GRAPHS}, {sql.pagerank_ctes(1)}
SELECT part AS corpus, position, title, rank_e5 FROM ranking WHERE position <= 10"""


def rank_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track total rank, dangling rank and rank deltas over ten iterations to assess convergence."""
    graph = build_link_graph(read_table(spark, data_dir, "dump_lines"))
    return rank_analysis.trace_rank_mass(graph)


RANK_MASS_TRACE_SQL = f"WITH {sql.DUMP_GRAPH}, {sql.pagerank_ctes(10)}" + " UNION ALL".join(
    f"""
SELECT {iteration} AS iteration, sum(now.rank) AS total_rank,
       sum(if(out_degree = 0, now.rank, 0)) AS dangling_rank,
       sum(abs(now.rank - before.rank)) AS total_change,
       max(abs(now.rank - before.rank)) AS max_change
FROM ranks_{iteration} now JOIN ranks_{iteration - 1} before USING (title) JOIN nodes USING (title)
HAVING count(*) > 0""" for iteration in range(1, 11)
)


def rank_in_degree_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between PageRank and in-degree for each wiki."""
    graphs = build_link_graph(read_table(spark, data_dir, "dump_lines"), ["corpus"])
    return rank_analysis.correlate_rank_with_in_degree(graphs, "corpus")


RANK_IN_DEGREE_CORRELATION_SQL = f"""
WITH {sql.CORPUS_GRAPHS}, {sql.pagerank_ctes(10)},
places AS (
  SELECT part,
         rank() OVER (PARTITION BY part ORDER BY rank_e5)
           + (count(*) OVER (PARTITION BY part, rank_e5) - 1) / 2 AS x,
         rank() OVER (PARTITION BY part ORDER BY in_degree)
           + (count(*) OVER (PARTITION BY part, in_degree) - 1) / 2 AS y
  FROM ranking JOIN nodes USING (part, title))
SELECT part AS corpus, count(*) AS node_count,
       if(min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 9), NULL) AS spearman
FROM places GROUP BY part"""


def compare_corpus_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared titles and measure rank distribution overlap for each pair of wikis."""
    ranks = ranking.rank_each_corpus(read_table(spark, data_dir, "dump_lines"))
    return rank_analysis.compare_rankings(ranks)


COMPARE_CORPUS_RANKINGS_SQL = f"""
WITH {sql.CORPUS_GRAPHS}, {sql.pagerank_ctes(1)},
shares AS (SELECT *, rank / sum(rank) OVER (PARTITION BY part) AS share FROM ranking)
SELECT a.part AS corpus_a, b.part AS corpus_b, count(*) AS shared_nodes,
       count(*) FILTER (a.position <= 10 AND b.position <= 10) AS shared_top_ten,
       sum(least(a.share, b.share)) AS rank_overlap
FROM shares a JOIN shares b ON a.title = b.title AND a.part < b.part GROUP BY ALL"""


def category_rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's total rank and top page after ten PageRank iterations."""
    lines = read_table(spark, data_dir, "dump_lines")
    ranks = ranking.pagerank(build_link_graph(lines), iterations=10)
    return rank_analysis.total_ranks_by_category(lines, ranks)


CATEGORY_RANK_TOTALS_SQL = f"""
WITH {sql.DUMP_GRAPH}, {sql.pagerank_ctes(10)},
filings AS (
  SELECT DISTINCT title, {sql.trimmed("split_part(link[10:], '|', 1)")} AS category
  FROM mentions WHERE starts_with(link, 'Category:'))
SELECT category, count(*) AS page_count, sum(rank) AS total_rank,
       arg_min(title, position) AS top_title
FROM filings JOIN ranking USING (title) WHERE category <> '' GROUP BY category"""


def export_offline_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top articles as a dump of at most 25% of the input size, and list them."""
    return write_edition(
        read_table(spark, data_dir, "dump_lines"), new_scratch_path(spark, "edition")
    )


EXPORT_OFFLINE_EDITION_SQL = f"""
WITH {sql.DUMP_GRAPH}, {sql.pagerank_ctes(10)},
pages AS (
  SELECT title, min(line_id) AS line_id FROM article_lists JOIN graph USING (title, links)
  GROUP BY title),
taken AS (
  SELECT row_number() OVER best AS position, title, line_id, rank_e5, byte_count,
         (sum(byte_count) OVER best)::BIGINT AS total_bytes
  FROM (SELECT *, strlen(line) + 1 AS byte_count FROM pages JOIN dump_lines USING (line_id))
  JOIN ranking USING (title) WINDOW best AS (ORDER BY rank_e5 DESC, title)
  QUALIFY total_bytes <= sum(byte_count) OVER () // 4)
SELECT *, (SELECT count(*)::INT FROM edges WHERE src = taken.title
           AND dst IN (SELECT title FROM pages EXCEPT SELECT title FROM taken)) AS lost_links
FROM taken"""


def search_index_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an inverted index of the articles and return each word's top ten pages by rank."""
    index = search.build_inverted_index(read_table(spark, data_dir, "dump_lines"))
    return search.top_pages_per_word(
        save_table(index, new_scratch_path(spark, "word-index"))
    )


# Handle the two Unicode lowercasing special cases that DuckDB omits: final sigma and dotted I.
_LOWER_WORD = (
    r"lower(replace(regexp_replace(word, '(\pL)Σ($|\pN)', '\1ς\2', 'g'), 'İ', 'i̇'))"
)

SEARCH_INDEX_BY_RANK_SQL = rf"""
WITH {sql.DUMP_GRAPH}, {sql.pagerank_ctes(10)},
words AS (
  SELECT title, unnest(regexp_extract_all(
    title || ' ' || regexp_extract(line, '<text[^>]*>(.*?)(</text>|$)', 1), '[\pL\pM\p{{Nd}}]+'
  )) AS word FROM articles)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY rank_e5 DESC, title))::INT AS position,
       title, rank_e5, count(*) OVER (PARTITION BY word) AS page_count
FROM (SELECT DISTINCT title, {_LOWER_WORD} AS word FROM words)
JOIN (SELECT title, rank_e5 FROM ranking) USING (title) QUALIFY position <= 10"""
