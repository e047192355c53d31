"""Column expressions for parsing titles, links and sections from wiki markup.

Markup is matched as plain text. Entities aren't decoded, brackets don't nest, and page titles are
never normalized, so ``A b`` and ``A_b`` are different pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns and separators for the title and links in a dump line. A link matches \[\[(.+?)\]\].
# If a link is never closed, no later one is either, so the pattern consumes the rest of the line.
# Otherwise, a page full of opening brackets would take quadratic time.
TITLE_PATTERN = r"<title>(.+?)</title>"
LINK_PATTERN = r"\[\[(?:(.+?)\]\]|.*)"
NAMESPACE_SEPARATOR = ":"
SECTION_SEPARATOR = "#"
LABEL_SEPARATOR = "|"

CATEGORY_PREFIX = "Category:"
REDIRECT_PATTERN = r"(?i)#REDIRECT"
HEADING_MARKER = "="
# Matches linkable heading text. Parsed links never contain a pipe or a colon.
HEADING_PATTERN = r"==([^=|:]++)(?===)"

# Trimming removes every code point from U+0000 through U+0020 (space).
TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
# Only first characters in this range are upper-cased; those below it need no conversion.
CAPITALIZED_FROM = "a"
CAPITALIZED_BELOW = "\U00010000"


def extract_page_title(line: Column) -> Column:
    """Extract the line's first title verbatim, or null if there is none."""
    return F.nullif(F.regexp_extract(line, TITLE_PATTERN, 1), F.lit(""))


def classify_title(title: Column) -> Column:
    return (
        F.when(title.isNull(), "untitled")
        .when(has_namespace(title), "namespace")
        .otherwise("article")
    )


def extract_raw_links(text: Column) -> Column:
    """Extract the raw text of every link, in order of appearance."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(LINK_PATTERN), 1), "")


def has_namespace(text: Column) -> Column:
    return text.contains(NAMESPACE_SEPARATOR)


def is_anchor(link: Column) -> Column:
    return link.startswith(SECTION_SEPARATOR)


def without_section(link: Column) -> Column:
    return F.substring_index(link, SECTION_SEPARATOR, 1)


def without_label(link: Column) -> Column:
    return F.substring_index(link, LABEL_SEPARATOR, 1)


def capitalized(text: Column) -> Column:
    """Upper-case the first character only, unless it is above U+FFFF."""
    upper_first = F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))
    return F.when(
        (text >= CAPITALIZED_FROM) & (text < CAPITALIZED_BELOW), upper_first
    ).otherwise(text)


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def substring_after(text: Column, separator: str) -> Column:
    """Return the text after the first ``separator``, or an empty string if it is not found."""
    return F.substr(
        text, F.length(F.substring_index(text, separator, 1)) + len(separator) + 1
    )


def parse_link_target(link: Column) -> Column:
    """Return a raw link's target page, or null if the link is dropped.

    The namespace check includes the label, and capitalization is applied before trimming, so
    ``[[A|see: this]]`` is dropped and ``[[ alpha]]`` points to ``alpha``.
    """
    target = trimmed(capitalized(without_label(without_section(link))))
    return F.when(~has_namespace(link), F.nullif(target, F.lit("")))


def classify_link(link: Column) -> Column:
    """Return the reason a raw link is dropped, or ``kept``."""
    return (
        F.when(has_namespace(link), "colon")
        .when(is_anchor(link), "anchor")
        .when(parse_link_target(link).isNull(), "empty")
        .otherwise("kept")
    )


def parse_link_targets(links: Column) -> Column:
    """Parse an array of raw links as ``parse_link_target`` does, omitting dropped links.

    Uses two passes because Spark doesn't eliminate common subexpressions inside a lambda.
    """
    internal_links = F.filter(links, lambda link: ~has_namespace(link))
    names = F.transform(
        internal_links, lambda link: without_label(without_section(link))
    )
    targets = F.transform(names, lambda name: trimmed(capitalized(name)))
    return F.array_remove(targets, "")


def extract_page_links(text: Column) -> Column:
    """Extract distinct link targets in code point order. Null text yields an empty array."""
    targets = parse_link_targets(extract_raw_links(F.coalesce(text, F.lit(""))))
    return F.sort_array(F.array_distinct(targets))


def parse_link_label(link: Column) -> Column:
    """Return a raw link's display label, or null if there is none."""
    return F.nullif(trimmed(substring_after(link, LABEL_SEPARATOR)), F.lit(""))


def parse_link_section(link: Column) -> Column:
    """Return a raw link's target section, or null if there is none."""
    return F.nullif(
        trimmed(substring_after(without_label(link), SECTION_SEPARATOR)), F.lit("")
    )


def extract_page_categories(text: Column) -> Column:
    """Extract the distinct category names from a page's category links."""
    category_links = F.filter(
        extract_raw_links(text), lambda link: link.startswith(CATEGORY_PREFIX)
    )
    names = F.transform(
        category_links,
        lambda link: trimmed(without_label(substring_after(link, CATEGORY_PREFIX))),
    )
    return F.array_remove(F.array_distinct(names), "")


def extract_page_headings(text: Column) -> Column:
    """Extract the linkable section names that satisfy ``has_heading`` and contain no ``=``."""
    raw_headings = F.regexp_extract_all(text, F.lit(HEADING_PATTERN), 1)
    return F.transform(
        raw_headings, lambda name: F.regexp_replace(name, r"(?s)\A (.*) \z", "$1")
    )


def has_heading(text: Column, section: Column) -> Column:
    """Check whether the text contains ``==S==`` or ``== S ==`` for the section ``S``."""
    unpadded = F.format_string("==%s==", section)
    padded = F.format_string("== %s ==", section)
    return text.contains(unpadded) | text.contains(padded)


def has_redirect_marker(text: Column) -> Column:
    return text.rlike(REDIRECT_PATTERN)


def normalize_title(title: Column) -> Column:
    """Lower-case and trim a title, collapsing underscores, spaces and tabs to single spaces."""
    return F.lower(F.trim(F.regexp_replace(title, "[ _\t\u00a0]+", " ")))
