"""Parse dump lines into articles and their links, with one rule per operator.

Every operator passes its other input columns through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.arrays import computed_once


def extract_titles(lines: DataFrame) -> DataFrame:
    """Add each line's ``title``, null if it has none."""
    return lines.withColumn(
        "title", computed_once(markup.extract_page_title(F.col("line")))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``title`` and a ``status`` of article, namespace or untitled."""
    return extract_titles(lines).withColumn(
        "status", markup.classify_title(F.col("title"))
    )


def drop_untitled(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("title").isNotNull())


def drop_namespace_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(~markup.has_namespace(F.col("title")))


def filter_article_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that contain an article, with its ``title`` added."""
    return drop_namespace_pages(drop_untitled(extract_titles(lines)))


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode each line into one row per raw ``link``, numbered from 1 as ``link_no``."""
    exploded = F.posexplode(markup.extract_raw_links(F.col("line"))).alias(
        "link_no", "link"
    )
    return (
        pages.select("*", exploded)
        .drop("line")
        .withColumn("link_no", F.col("link_no") + 1)
    )


def drop_colon_links(links: DataFrame) -> DataFrame:
    """Drop links to other namespaces and wikis."""
    return links.filter(~markup.has_namespace(F.col("link")))


def drop_anchor_links(links: DataFrame) -> DataFrame:
    """Drop links to a section of the same page."""
    return links.filter(~markup.is_anchor(F.col("link")))


def strip_sections(links: DataFrame) -> DataFrame:
    return _transform_links(links, markup.without_section)


def strip_labels(links: DataFrame) -> DataFrame:
    return _transform_links(links, markup.without_label)


def capitalize_links(links: DataFrame) -> DataFrame:
    return _transform_links(links, markup.capitalized)


def trim_links(links: DataFrame) -> DataFrame:
    return _transform_links(links, markup.trimmed)


def drop_empty_links(links: DataFrame) -> DataFrame:
    return _transform_links(links, computed_once).filter(F.col("link") != "")


def _transform_links(
    links: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return links.withColumn("link", transform(F.col("link")))


# Order matters: a colon in a label drops the link, and leading whitespace prevents capitalization.
CLEANING_STEPS = (
    drop_colon_links,
    drop_anchor_links,
    strip_sections,
    strip_labels,
    capitalize_links,
    trim_links,
    drop_empty_links,
)


def clean_links(
    links: DataFrame, through: Callable[[DataFrame], DataFrame] = drop_empty_links
) -> DataFrame:
    """Normalize raw links into targets, or stop after step ``through`` to inspect its effect."""
    for step in CLEANING_STEPS[: CLEANING_STEPS.index(through) + 1]:
        links = step(links)
    return links


def audit_link_cleaning(lines: DataFrame) -> DataFrame:
    """Return each distinct raw link with its cleaned target, or the rule that drops it."""
    raw_link_counts = extract_links(filter_article_lines(lines)).groupBy("link").count()
    link = F.col("link")
    return raw_link_counts.select(
        link.alias("raw_link"),
        markup.classify_link(link).alias("outcome"),
        markup.parse_link_target(link).alias("target"),
        F.col("count").alias("occurrences"),
    )


def count_page_links(lines: DataFrame) -> DataFrame:
    """Count each article line's raw, cleaned and deduplicated links."""
    parsed = (
        filter_article_lines(lines)
        .withColumn("written", markup.extract_raw_links(F.col("line")))
        .withColumn("targets", markup.parse_link_targets(F.col("written")))
    )
    counts = {
        "raw_links": F.size("written"),
        "kept_links": F.size("targets"),
        "out_degree": F.size(F.array_distinct("targets")),
        "links_to_self": F.array_contains("targets", F.col("title")),
    }
    return parsed.withColumns(counts).drop("line", "written", "targets")
