"""Resolve redirect chains and collapse redirects into their target pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.operators.graph import (
    GRAPH_COLUMNS,
    build_adjacency_lists,
    extract_article_links,
    seed_ranks,
)
from linkloom.runtime.scratch import Scratch
from linkloom.runtime.skew import salted_join


def follow_redirects(lines: DataFrame) -> DataFrame:
    """Return each redirect's ``final_title``, ``hops`` and ``status`` (ok, broken or loop)."""
    with Scratch(lines.sparkSession) as scratch:
        pages = scratch.save(_pages_with_redirect_flag(lines))
        chains = _resolve_redirect_chains(pages, scratch)
        existing_pages = pages.selectExpr("title AS reached", "true AS has_page")
        is_resolved = F.col("ended")
        status = (
            F.when(~is_resolved, "loop")
            .when(F.col("has_page"), "ok")
            .otherwise("broken")
        )
        return scratch.keep(
            salted_join(chains, existing_pages, "reached", "left").select(
                "title",
                F.when(is_resolved, F.col("reached")).alias("final_title"),
                F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
                status.alias("status"),
            )
        )


def collapse_redirects(lines: DataFrame) -> DataFrame:
    """Build the link graph with redirects replaced by their final targets, dropping loops."""
    with Scratch(lines.sparkSession) as scratch:
        pages = scratch.save(_pages_with_redirect_flag(lines))
        chains = _resolve_redirect_chains(pages, scratch).selectExpr(
            "title AS link", "reached", "ended"
        )
        articles = pages.filter("NOT is_redirect")
        raw_links = articles.select("title", F.explode("links").alias("link"))
        links = (
            salted_join(raw_links, chains, "link", "left")
            .filter("ended IS NOT FALSE")
            .select("title", F.coalesce("reached", "link").alias("link"))
        )
        return scratch.keep(
            seed_ranks(build_adjacency_lists(articles, links)).select(*GRAPH_COLUMNS)
        )


def _pages_with_redirect_flag(lines: DataFrame) -> DataFrame:
    """Flag pages that have exactly one target in the graph and a redirect marker on any line."""
    selected_links = F.min("links")
    has_marker = F.bool_or(markup.has_redirect_marker(F.col("line")))
    return (
        extract_article_links(lines)
        .groupBy("title")
        .agg(
            selected_links.alias("links"),
            (has_marker & (F.size(selected_links) == 1)).alias("is_redirect"),
        )
    )


def _resolve_redirect_chains(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve all chains by pointer doubling and return ``title, reached, hops, ended``.

    Each iteration resolves the shortest unresolved chain, so once an iteration resolves none, only
    loops remain. The iteration count is about log2 of the longest chain's length.
    """
    redirects = pages.filter("is_redirect")
    first_hops = redirects.select("title", F.get("links", 0).alias("reached"))
    redirect_titles = redirects.selectExpr("title AS reached", "false AS ended")
    chains = scratch.save(
        salted_join(first_hops, redirect_titles, "reached", "left").selectExpr(
            "title", "reached", "1L AS hops", "ended IS NULL AS ended"
        )
    )
    previous_count = None
    while (unresolved_count := chains.filter("NOT ended").count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        suffixes = chains.toDF("reached", "rest_reached", "rest_hops", "rest_ended")
        extended = salted_join(
            chains.filter("NOT ended"), suffixes, "reached"
        ).selectExpr("title", "rest_reached", "hops + rest_hops", "rest_ended")
        chains = scratch.save(chains.filter("ended").union(extended), replacing=chains)
    return chains
