"""Plans that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.records import links_as_text
from linkloom.plans import sql
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.tables import read_snapshot, stream_table
from linkloom.streaming.campaigns import LinkBurstStream, TrendingTargetsStream
from linkloom.streaming.graphs import (
    DumpGraphStream,
    LatestPagesStream,
    LiveRanksStream,
)
from linkloom.streaming.monitoring import HourlyActivityStream, PageAlertStream


def stream_dump_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build each wiki's link graph from a stream of dump lines."""
    job = DumpGraphStream(spark, new_scratch_path(spark, "dump-graph"))
    return links_as_text(job.catch_up(stream_table(spark, data_dir, "dump_lines")))


STREAM_DUMP_LINK_GRAPH_SQL = f"""
WITH {sql.ARTICLES}
SELECT corpus, title, len(min(links))::INT AS out_degree, {sql.join_links("min(links)")} AS links,
       count(*) AS line_count
FROM article_lists GROUP BY corpus, title"""


def stream_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest links for each edited page, handling late and duplicate events."""
    job = LatestPagesStream(spark, new_scratch_path(spark, "latest-pages"))
    pages_df = links_as_text(job.catch_up(stream_table(spark, data_dir, "page_edits")))
    return pages_df.select(
        "title", "edit_id", "edited_at", "is_deleted", "out_degree", "links"
    )


STREAM_LATEST_PAGES_SQL = f"""
WITH {sql.VALID_EDITS}
SELECT title, edit_id, edited_at, is_deleted, len(links)::INT AS out_degree,
       {sql.join_links("links")} AS links
FROM last_edits"""


def stream_live_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each page's in-degree and single-iteration rank as links are added and removed."""
    job = LiveRanksStream(
        spark, new_scratch_path(spark, "live-ranks"), read_snapshot(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "page_edits"))


STREAM_LIVE_RANKS_SQL = f"""
WITH {sql.VALID_EDITS}, {sql.graph("SELECT 0 AS part, title, 1 AS rank, links FROM merged")},
{sql.pagerank_ctes(1)}
SELECT title, in_degree, ranking.rank FROM ranking JOIN nodes USING (title)"""


def stream_hourly_link_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's saves, deletes, pages, links written and late arrivals per hour."""
    job = HourlyActivityStream(spark, new_scratch_path(spark, "hourly-activity"))
    return job.catch_up(stream_table(spark, data_dir, "page_edits"))


STREAM_HOURLY_LINK_ACTIVITY_SQL = f"""
WITH {sql.VALID_EDITS}
SELECT to_timestamp(floor(epoch(edited_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (NOT is_deleted) AS saves, count(*) FILTER (is_deleted) AS deletes,
       count(DISTINCT title) AS page_count, sum(len(links))::BIGINT AS link_count,
       count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS late_edits
FROM edits GROUP BY hour_start"""

_NEW_LINKS = f"""
{sql.VALID_EDITS},
new_links AS (
  FROM (SELECT edit_id, edited_at, title, unnest(links) AS target FROM edits
        WHERE received_at <= edited_at + INTERVAL 24 HOUR)
  ANTI JOIN (SELECT title, unnest(links) AS target FROM graph_snapshot) USING (title, target))"""


def stream_trending_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten targets by number of newly linking pages per 24-hour sliding window."""
    job = TrendingTargetsStream(
        spark, new_scratch_path(spark, "trends"), read_snapshot(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "page_edits"))


STREAM_TRENDING_TARGETS_SQL = f"""
WITH {_NEW_LINKS},
counts AS (
  SELECT to_timestamp((floor(epoch(edited_at) / 21600) - back) * 21600) AS window_start, target,
         count(DISTINCT title) AS linking_pages
  FROM (SELECT *, unnest(range(4)) AS back FROM new_links) GROUP BY ALL)
SELECT window_start,
       row_number() OVER (
         PARTITION BY window_start ORDER BY linking_pages DESC, target)::INT AS position,
       target, linking_pages
FROM counts QUALIFY position <= 10"""


def stream_link_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect campaigns where five or more pages add a link to one target in a session window."""
    job = LinkBurstStream(
        spark, new_scratch_path(spark, "bursts"), read_snapshot(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "page_edits"))


STREAM_LINK_BURSTS_SQL = f"""
WITH {_NEW_LINKS},
gaps AS (
  SELECT *, edited_at > INTERVAL 30 MINUTE
              + lag(edited_at) OVER (PARTITION BY target ORDER BY edited_at) AS paused
  FROM new_links),
bursts AS (
  SELECT *, count(*) FILTER (paused) OVER (PARTITION BY target ORDER BY edited_at) AS burst
  FROM gaps)
SELECT target, min(edited_at) AS first_at, max(edited_at) AS last_at, count(*) AS edit_count,
       count(DISTINCT title) AS page_count
FROM bursts GROUP BY target, burst HAVING page_count >= 5"""


def stream_ranked_page_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each edit that deletes a high-ranking page or removes most of its links."""
    job = PageAlertStream(
        spark, new_scratch_path(spark, "alerts"), read_snapshot(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "page_edits"))


STREAM_RANKED_PAGE_ALERTS_SQL = f"""
WITH {sql.VALID_EDITS}
SELECT edit_id, edited_at, title, stored_rank, if(is_deleted, 'deleted', 'stripped') AS alert,
       out_degree AS stored_links, len(list_intersect(s.links, e.links))::INT AS kept_links
FROM edits e JOIN graph_snapshot s USING (title)
WHERE stored_rank >= 1 AND (is_deleted OR 2 * kept_links < stored_links)"""
