"""Data quality reports for a dump, covering duplicate titles, missing pages and broken links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.arrays import computed_once
from linkloom.operators.graph import (
    extract_article_links,
    build_link_graph,
    graph_edges,
    graph_nodes,
)
from linkloom.operators.pages import filter_article_lines, extract_links
from linkloom.runtime.ordering import first_per_group, with_position
from linkloom.runtime.scratch import Scratch, materialize
from linkloom.runtime.skew import salted_join


def audit_repeated_titles(lines: DataFrame) -> DataFrame:
    """Report duplicate titles, the line that deduplication keeps and the number of targets lost."""
    versions = materialize(
        extract_article_links(lines)
        .groupBy("title", "corpus", "links")
        .agg(F.count("*").alias("copies"), F.min("line_id").alias("line_id"))
    )
    duplicates = (
        versions.groupBy("title")
        .agg(
            F.sum("copies").alias("line_count"),
            F.count_distinct("corpus").alias("corpus_count"),
            F.count_distinct("links").alias("list_count"),
            F.min(F.struct("links", "line_id")).alias("kept"),
        )
        .filter("line_count > 1")
    )
    target_counts = (
        versions.select("title", F.explode_outer("links").alias("target"))
        .groupBy("title")
        .agg(F.count_distinct("target").alias("targets"))
    )
    return duplicates.join(target_counts, "title").select(
        "title",
        "line_count",
        "corpus_count",
        "list_count",
        F.col("kept.line_id").alias("kept_line_id"),
        (F.col("targets") - F.size("kept.links")).alias("lost_targets"),
    )


def corpus_nodes(lines: DataFrame) -> DataFrame:
    """Build a separate graph for each corpus and return its ``graph_nodes``."""
    return graph_nodes(build_link_graph(lines, ["corpus"]), ["corpus"])


def summarize_corpora(lines: DataFrame) -> DataFrame:
    """Return graph size and quality metrics per corpus, with zeros for a corpus without pages."""
    has_page = F.col("has_page")
    metrics = (
        corpus_nodes(lines)
        .groupBy("corpus")
        .agg(
            F.count_if(has_page).alias("page_count"),
            F.count_if(has_page & (F.col("out_degree") == 0)).alias("dangling_pages"),
            F.sum("in_degree").alias("edge_count"),
            F.count_if("links_to_self").alias("self_links"),
            F.count_if(~has_page).alias("missing_targets"),
            F.max("in_degree").alias("max_in_degree"),
        )
    )
    line_counts = lines.groupBy("corpus").agg(F.count("*").alias("line_count"))
    return line_counts.join(metrics, "corpus", "left").fillna(0)


def find_wanted_pages(lines: DataFrame) -> DataFrame:
    """Rank each corpus's missing pages by in-degree and count the other corpora that have them."""
    nodes = materialize(
        corpus_nodes(lines).select("corpus", "title", "has_page", "in_degree")
    )
    corpus_counts = (
        nodes.filter("has_page")
        .groupBy("title")
        .agg(F.count("*").alias("found_elsewhere"))
    )
    missing_pages = (
        nodes.filter("NOT has_page")
        .join(corpus_counts, "title", "left")
        .select(
            "corpus",
            "title",
            F.col("in_degree").alias("linking_pages"),
            "found_elsewhere",
        )
        .fillna(0)
    )
    return with_position(
        missing_pages, [F.desc("linking_pages"), "title"], by=["corpus"]
    )


def find_orphans_and_dead_ends(lines: DataFrame) -> DataFrame:
    """Find pages with no links from, or no links to, other pages in the same corpus."""
    graph = materialize(build_link_graph(lines, ["corpus"]))
    edges = (
        graph_edges(graph, ["corpus"])
        .select("corpus", "src", "dst")
        .filter("src <> dst")
    )
    pages = graph.selectExpr("corpus", "title AS dst")
    valid_edges = salted_join(edges, pages, ["corpus", "dst"], "semi")
    page_flags = (
        valid_edges.select(
            "corpus", F.posexplode(F.array("src", "dst")).alias("end", "title")
        )
        .groupBy("corpus", "title")
        .agg(
            (F.max("end") == 0).alias("is_orphan"),
            (F.min("end") == 1).alias("is_dead_end"),
        )
    )
    return (
        graph.join(page_flags, ["corpus", "title"], "left")
        .select("corpus", "title", "is_orphan", "is_dead_end", "out_degree")
        .fillna(True)
        .filter("is_orphan OR is_dead_end")
    )


def find_near_misses(graph: DataFrame) -> DataFrame:
    """Suggest pages for missing targets that differ only in case, underscores or spacing."""
    nodes = materialize(
        graph_nodes(graph).select(
            "title",
            "has_page",
            "in_degree",
            markup.normalize_title(F.col("title")).alias("folded"),
        )
    )
    suggestions = (
        nodes.filter("has_page")
        .groupBy("folded")
        .agg(F.min("title").alias("suggestion"), F.count("*").alias("candidates"))
    )
    return salted_join(nodes.filter("NOT has_page"), suggestions, "folded").selectExpr(
        "title AS target", "suggestion", "candidates", "in_degree AS linking_pages"
    )


def _resolved_links(links: DataFrame) -> DataFrame:
    """Parse each raw link's ``target`` and drop links without one."""
    target = computed_once(markup.parse_link_target(F.col("link")))
    return links.withColumn("target", target).filter(F.col("target").isNotNull())


def index_anchor_texts(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each target's top ``k`` anchor texts by number of linking pages."""
    anchor = F.coalesce(markup.parse_link_label(F.col("link")), "target").alias(
        "anchor"
    )
    anchor_counts = (
        _resolved_links(extract_links(filter_article_lines(lines)))
        .groupBy("target", anchor)
        .agg(F.count_distinct("title").alias("linking_pages"))
    )
    top_anchors = first_per_group(
        anchor_counts, ["target"], [F.desc("linking_pages"), "anchor"], k
    )
    return top_anchors.select("target", "position", "anchor", "linking_pages")


def find_broken_section_links(lines: DataFrame) -> DataFrame:
    """Find links whose target page exists in the corpus but has no such section on any line."""
    articles = filter_article_lines(lines)
    link = F.col("link")
    section_links = materialize(
        _resolved_links(
            extract_links(articles).filter(link.contains(markup.SECTION_SEPARATOR))
        )
        .withColumn("section_name", markup.parse_link_section(link))
        .filter(F.col("section_name").isNotNull())
        .withColumnsRenamed({"title": "src", "target": "dst"})
        .groupBy("corpus", "src", "dst", "section_name")
        .agg(F.count("*").alias("occurrences"))
    )
    section_key = ["corpus", "dst", "section_name"]
    pages = articles.select("corpus", F.col("title").alias("dst"), "line")
    missing = _missing_sections(section_links.select(*section_key).distinct(), pages)
    return salted_join(section_links, missing, section_key, "semi").select(
        *section_links.columns
    )


def _missing_sections(sections: DataFrame, pages: DataFrame) -> DataFrame:
    """Anti-join sections with extracted headings. Only names with a ``=`` need a text search."""
    page_key = ["corpus", "dst"]
    section_name = F.col("section_name")
    heading = F.explode_outer(markup.extract_page_headings(F.col("line"))).alias(
        "section_name"
    )
    headings = materialize(pages.select(*page_key, heading).distinct())
    unmatched = materialize(
        sections.join(headings, [*page_key, "section_name"], "anti")
    )
    missing = salted_join(
        unmatched, headings.select(*page_key).distinct(), page_key, "semi"
    )
    sections_to_search = unmatched.filter(section_name.contains(markup.HEADING_MARKER))
    if sections_to_search.isEmpty():
        return missing
    with Scratch(pages.sparkSession) as scratch:
        # Saving the names gives Spark their size, so it can broadcast them if they are small
        # and avoid shuffling the page text.
        candidates = salted_join(pages, scratch.save(sections_to_search), page_key)
        matches = candidates.filter(
            markup.has_heading(F.col("line"), section_name)
        ).select(*page_key, section_name)
        return missing.join(
            scratch.keep(matches.distinct()), [*page_key, "section_name"], "anti"
        )
