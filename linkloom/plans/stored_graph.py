"""Plans that update, analyze, report on and export a stored graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import records
from linkloom.functions.markup import substring_after
from linkloom.operators import graph as graphs
from linkloom.operators import rank_analysis, ranking, report
from linkloom.operators.rank_variants import sweep_damping
from linkloom.operators.records import find_record_problems, links_as_text
from linkloom.plans import sql
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.graph_binary import FORMATS, save_graph
from linkloom.sources.graph_text import (
    DATA_FILE_PREFIX,
    read_graph_records,
    write_graph_text,
)
from linkloom.sources.reports import write_report
from linkloom.sources.tables import read_snapshot, read_table


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration on the stored graph and save it for further iterations."""
    updated_df = ranking.pagerank_step(read_snapshot(spark, data_dir))
    saved_df = save_graph(updated_df, new_scratch_path(spark, "graph"))
    return links_as_text(saved_df.withColumn("links", F.sort_array("links")))


RANK_STEP_SQL = f"""
WITH {sql.STORED_GRAPH}, {sql.pagerank_ctes(1)}
SELECT title, ranking.rank, coalesce(len(links), 0)::INT AS out_degree,
       {sql.join_links("list_sort(links)")} AS links
FROM ranking LEFT JOIN graph USING (title)"""


def rank_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations, starting from the stored ranks."""
    return ranking.pagerank(read_snapshot(spark, data_dir), iterations=10)


RANK_ITERATIONS_SQL = (
    f"WITH {sql.STORED_GRAPH}, {sql.pagerank_ctes(10)} SELECT title, rank FROM ranking"
)


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages with four damping factors to measure sensitivity to damping."""
    return sweep_damping(read_snapshot(spark, data_dir))


_GRAPH_PER_DAMPING = """
SELECT unnest([50, 70, 85, 95]) AS part, title, 1 AS rank, links FROM graph_snapshot"""

DAMPING_SWEEP_SQL = f"""
WITH {sql.graph(_GRAPH_PER_DAMPING)}, {sql.pagerank_ctes(10, "(part / 100)")}
SELECT part AS damping_percent, title, rank, position FROM ranking"""


def sort_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored ranks as a report and return each line with its position."""
    ranks_df = report.quantize_ranks(graphs.graph_ranks(read_snapshot(spark, data_dir)))
    write_report(ranks_df, new_scratch_path(spark, "report"), single_file=False)
    lines_df = report.format_report(report.number_ranking(ranks_df))
    return lines_df.select("position", "title", "rank_e5", "report_line")


SORT_RANK_REPORT_SQL = f"""
WITH {sql.STORED_GRAPH}, {sql.ranking("graph")}
SELECT position, title, rank_e5, rank_text || chr(9) || title AS report_line FROM ranking"""


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page and link target with its degrees and inbound rank."""
    return graphs.graph_nodes(read_snapshot(spark, data_dir)).selectExpr(
        "title",
        "has_page",
        "out_degree > 0 AS has_links",
        "out_degree",
        "in_degree",
        "inbound",
    )


GRAPH_NODES_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT title, has_page, out_degree > 0 AS has_links, out_degree, in_degree,
       (SELECT coalesce(sum(share * g.rank), 0) FROM edges JOIN graph g ON g.title = src
        WHERE dst = nodes.title) AS inbound
FROM nodes"""


def edge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per edge with its rank contribution and its source and target ranks."""
    graph = read_snapshot(spark, data_dir)
    edges_df = ranking.edge_contributions(graphs.graph_edges(graph))
    return rank_analysis.with_target_rank(edges_df, graph).selectExpr(
        "src", "dst", "out_degree", "rank AS src_rank", "contribution", "dst_rank"
    )


EDGE_CONTRIBUTIONS_SQL = f"""
WITH {sql.CONTRIBUTIONS}
SELECT src, dst, c.out_degree, rank AS src_rank, contribution, stored_rank AS dst_rank
FROM contributions c LEFT JOIN graph_snapshot ON title = dst"""


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rank contributors for each page."""
    return rank_analysis.top_contributors(read_snapshot(spark, data_dir))


TOP_RANK_CONTRIBUTORS_SQL = f"""
WITH {sql.CONTRIBUTIONS}
SELECT dst, row_number() OVER (PARTITION BY dst ORDER BY contribution DESC, src)::INT AS position,
       src, contribution, contribution / sum(contribution) OVER (PARTITION BY dst) AS inbound_share
FROM contributions QUALIFY position <= 3"""


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of total rank by percentile bucket, highest ranks first."""
    return rank_analysis.summarize_rank_buckets(read_snapshot(spark, data_dir))


RANK_CONCENTRATION_SQL = """
WITH banded AS (
  SELECT stored_rank AS rank,
         100 * (row_number() OVER (ORDER BY stored_rank DESC, title) - 1) // count(*) OVER () AS low
  FROM graph_snapshot)
SELECT low::INT + 1 AS band, count(*) AS page_count, min(rank) AS min_rank, max(rank) AS max_rank,
       sum(rank) AS total_rank,
       sum(total_rank) OVER (ORDER BY low) / sum(total_rank) OVER () AS cumulative_share
FROM banded GROUP BY low"""


def export_graph_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph as text and return the records read back from the files."""
    export_dir = new_scratch_path(spark, "export")
    rejected_df = write_graph_text(
        read_snapshot(spark, data_dir), f"{export_dir}/records"
    )
    rejected_df.write.parquet(f"{export_dir}/rejected")
    value = substring_after(F.col("line"), records.TITLE_SEPARATOR)
    coded_links = substring_after(value, records.FIELD_SEPARATOR).alias("coded_links")
    return read_graph_records(spark, f"{export_dir}/records").select(
        "title", "rank", coded_links
    )


EXPORT_GRAPH_TEXT_SQL = f"""
SELECT title, stored_rank AS rank,
       {sql.join_links("list_prepend(out_degree::VARCHAR, links)")} AS coded_links
FROM graph_snapshot WHERE NOT contains(title, chr(9))"""


def graph_binary_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored graph through Parquet and SequenceFile, and union the results."""
    loaded_dfs = []
    for fmt in FORMATS:
        loaded_df = save_graph(
            read_snapshot(spark, data_dir), new_scratch_path(spark, fmt), fmt
        )
        loaded_dfs.append(loaded_df.select(F.lit(fmt).alias("file_format"), "*"))
    return links_as_text(reduce(DataFrame.union, loaded_dfs))


GRAPH_BINARY_ROUND_TRIP_SQL = f"""
SELECT unnest(['parquet', 'sequencefile']) AS file_format, title, stored_rank AS rank, out_degree,
       {sql.join_links("links")} AS links
FROM graph_snapshot"""


def validate_graph_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed, inconsistent or duplicate records in an exported text graph."""
    lines_df = read_table(spark, data_dir, "graph_lines")
    return find_record_problems(
        lines_df.filter(F.col("file_name").startswith(DATA_FILE_PREFIX))
    )


VALIDATE_GRAPH_TEXT_SQL = f"""
WITH {sql.RECORDS}
SELECT * FROM (
  SELECT line_id, file_name,
         CASE WHEN problem IS NOT NULL THEN problem
              WHEN out_degree <> len(links) THEN 'count_mismatch'
              WHEN len(list_distinct(links)) < len(links) THEN 'repeated_link'
              WHEN count(*) FILTER (problem IS NULL) OVER (PARTITION BY title) > 1
                THEN 'repeated_title' END AS problem
  FROM records)
WHERE problem IS NOT NULL"""
