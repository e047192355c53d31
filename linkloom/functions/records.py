"""Serialize and parse graph text records: ``title TAB rank||count||link1||...||linkN``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record separators, and validation patterns for the rank and count fields.
TITLE_SEPARATOR = "\t"
FIELD_SEPARATOR = "||"
RANK_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([Ee][-+]?[0-9]+)?\z"
COUNT_PATTERN = r"\A[0-9]{1,9}\z"


def serialize_links(links: Column | str) -> Column:
    return F.array_join(links, FIELD_SEPARATOR)


def serialize_record_value(rank: Column, out_degree: Column, links: Column) -> Column:
    """Serialize all record fields except the title. The rank round-trips exactly."""
    return F.concat_ws(
        FIELD_SEPARATOR, rank.cast("string"), out_degree.cast("string"), links
    )


def split_record_value(value: Column) -> Column:
    return F.split(value, re.escape(FIELD_SEPARATOR))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def parse_rank_field(fields: Column) -> Column:
    """Parse the rank field, returning null unless it is a finite decimal number."""
    raw_rank = F.get(fields, 0)
    rank = raw_rank.try_cast("double")
    return F.when(raw_rank.rlike(RANK_PATTERN) & is_finite(rank), rank)


def parse_count_field(fields: Column) -> Column:
    """Parse the link count field, returning null unless it is one to nine digits."""
    raw_count = F.get(fields, 1)
    return F.when(raw_count.rlike(COUNT_PATTERN), raw_count.try_cast("int"))


def parse_link_fields(fields: Column) -> Column:
    """Return the record's non-empty links in stored order."""
    return F.array_remove(F.slice(fields, 3, F.size(fields)), "")


def is_title_serializable(title: Column) -> Column:
    return (title != "") & ~title.rlike("[\t\r\n]")


def are_links_serializable(links: Column) -> Column:
    """Return false if any link is empty or conflicts with the field separator."""
    has_pipe = F.array_join(links, "").contains(FIELD_SEPARATOR[0])
    round_trips = F.when(
        has_pipe, split_record_value(serialize_links(links)) == links
    ).otherwise(True)
    return round_trips & ~F.array_contains(links, "")
