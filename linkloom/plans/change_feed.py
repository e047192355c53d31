"""Queries that apply the change feed to the graph snapshot and track link and rank changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs import exchange, refresh
from linkloom.operators import edits
from linkloom.operators.ranking import pagerank, pagerank_step
from linkloom.operators.records import links_as_text
from linkloom.operators.report import quantize_ranks, top_pages_by
from linkloom.plans import sql
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.graph_binary import read_graph_binary, save_graph
from linkloom.sources.tables import read_snapshot, read_table, save_table


def _read_graph_and_edits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_snapshot(spark, data_dir), read_table(spark, data_dir, "page_edits")


def merge_edits_into_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edits into the graph, save it, and return each page with its merge outcome."""
    merged = refresh.merge_edits(
        *_read_graph_and_edits(spark, data_dir), new_scratch_path(spark, "graph")
    )
    return links_as_text(merged)


MERGE_EDITS_INTO_GRAPH_SQL = f"""
WITH {sql.VALID_EDITS}
SELECT title, rank, len(links)::INT AS out_degree, {sql.join_links("links")} AS links,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN stored <> merged.links THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged"""


def publish_current_graph(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish the graph after saving, editing and reranking it, and return metrics for each run."""
    graph, page_edits = _read_graph_and_edits(spark, data_dir)
    graph_path = new_scratch_path(spark, "graph")
    output_path = new_scratch_path(spark, "published")

    def publish(run_no: int) -> DataFrame:
        metrics = exchange.publish_graph(spark, graph_path, output_path, file_format)
        return metrics.select(F.lit(run_no).alias("run_no"), "*")

    save_graph(graph, graph_path)
    initial_metrics = publish(1)
    refresh.merge_edits(read_graph_binary(spark, graph_path), page_edits, graph_path)
    post_merge_metrics = publish(2)
    save_graph(pagerank_step(read_graph_binary(spark, graph_path)), graph_path)
    return initial_metrics.union(post_merge_metrics).union(publish(3))


PUBLISH_CURRENT_GRAPH_SQL = f"""
WITH {sql.VALID_EDITS}, {sql.graph("SELECT 0 AS part, * FROM merged")}, {sql.pagerank_ctes(1)},
published AS (
  SELECT 1 AS run_no, title, stored_rank AS rank, out_degree FROM graph_snapshot
  UNION ALL SELECT 2, title, rank, len(links) FROM merged
  UNION ALL SELECT 3, title, ranking.rank, out_degree FROM ranking JOIN nodes USING (title))
SELECT run_no, count(title) AS record_count, count(DISTINCT title) AS title_count,
       count(*) FILTER (out_degree = 0) AS dangling_count,
       coalesce(sum(out_degree), 0)::BIGINT AS link_count, coalesce(sum(rank), 0) AS total_rank
FROM (VALUES (1), (2), (3)) runs(run_no) LEFT JOIN published USING (run_no) GROUP BY run_no"""


def link_changes_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added and removed by the edits."""
    return edits.link_changes(*_read_graph_and_edits(spark, data_dir))


LINK_CHANGES_AFTER_EDITS_SQL = f"""
WITH {sql.VALID_EDITS},
before AS (SELECT title AS src, unnest(links) AS dst FROM graph_snapshot),
after AS (SELECT title AS src, unnest(links) AS dst FROM merged)
SELECT *, 'added' AS outcome FROM (FROM after EXCEPT FROM before)
UNION ALL SELECT *, 'removed' FROM (FROM before EXCEPT FROM after)"""


def rerank_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare old and new ranks and positions after five iterations on the edited graph."""
    return refresh.refresh_ranks(
        *_read_graph_and_edits(spark, data_dir), new_scratch_path(spark, "graph")
    )


RERANK_AFTER_EDITS_SQL = f"""
WITH {sql.VALID_EDITS}, {sql.graph("SELECT 0 AS part, * FROM merged")}, {sql.pagerank_ctes(5)},
{sql.ranking("(SELECT 0 AS part, title, stored_rank AS rank FROM graph_snapshot)", "stored")}
SELECT title, stored.rank AS old_rank, ranking.rank AS new_rank,
       stored.position AS old_position, ranking.position AS new_position
FROM stored FULL JOIN ranking USING (title)"""


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each link's validity intervals: when it was added and when it was removed."""
    intervals = edits.link_spells(*_read_graph_and_edits(spark, data_dir))
    return save_table(intervals, new_scratch_path(spark, "link-history"))


LINK_HISTORY_SQL = f"""
WITH {sql.VALID_EDITS},
states AS (
  SELECT *, row_number() OVER in_order AS state_no, lead(edited_at) OVER in_order AS next_at
  FROM (SELECT title, edited_at, edit_id, links FROM edits
        UNION ALL SELECT title, NULL, NULL, links FROM graph_snapshot)
  WINDOW in_order AS (PARTITION BY title ORDER BY edited_at NULLS FIRST, edit_id)),
held AS (
  SELECT *, state_no - row_number() OVER (PARTITION BY src, dst ORDER BY state_no) AS stretch
  FROM (SELECT title AS src, unnest(links) AS dst, state_no, edited_at, next_at FROM states))
SELECT src, dst, row_number() OVER (PARTITION BY src, dst ORDER BY stretch)::INT AS spell,
       first(edited_at ORDER BY state_no) AS added_at, last(next_at ORDER BY state_no) AS removed_at
FROM held GROUP BY src, dst, stretch"""


def weekly_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by PageRank in each end-of-week snapshot."""
    graphs = edits.weekly_graphs(*_read_graph_and_edits(spark, data_dir))
    return top_pages_by(
        quantize_ranks(pagerank(graphs, 10, by=["week_start"])), "week_start"
    )


_GRAPH_PER_WEEK = """
SELECT part, title, 1 AS rank, links
FROM (SELECT DISTINCT week AS part FROM versions WHERE week IS NOT NULL)
JOIN versions ON week IS NULL OR week <= part
QUALIFY NOT is_deleted AND 1 = row_number() OVER (
  PARTITION BY part, title ORDER BY edited_at DESC NULLS LAST, edit_id DESC)"""

WEEKLY_TOP_PAGES_SQL = f"""
WITH {sql.VALID_EDITS},
versions AS (
  SELECT *, date_trunc('week', edited_at AT TIME ZONE 'UTC')::DATE AS week FROM edits
  UNION ALL BY NAME SELECT title, links, false AS is_deleted FROM graph_snapshot),
{sql.graph(_GRAPH_PER_WEEK)}, {sql.pagerank_ctes(10)}
SELECT part AS week_start, position, title, rank_e5 FROM ranking WHERE position <= 10"""
