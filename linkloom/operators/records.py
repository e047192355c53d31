"""Parse serialized text records into typed graph rows and validate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import records
from linkloom.functions.arrays import computed_once
from linkloom.functions.markup import substring_after
from linkloom.operators.graph import GRAPH_COLUMNS
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import salted_join


def links_as_text(df: DataFrame, column: str = "links") -> DataFrame:
    """Serialize an array of titles with the record separator, for readers without array support."""
    return df.withColumn(column, records.serialize_links(column))


def unpack_values(keyed: DataFrame) -> DataFrame:
    """Parse ``value`` into ``rank``, ``out_degree`` and ``links``; set ``problem`` if malformed.

    The stored count is trusted even where it differs from the number of links.
    """
    fields = F.col("fields")
    typed = F.struct(
        records.parse_rank_field(fields).alias("rank"),
        records.parse_count_field(fields).alias("out_degree"),
        records.parse_link_fields(fields).alias("links"),
    )
    unpacked = (
        keyed.withColumn("fields", records.split_record_value(F.col("value")))
        .withColumn("typed", computed_once(typed))
        .select(*keyed.columns, "fields", "typed.*")
    )
    out_degree = F.col("out_degree")
    problem = (
        F.when(F.size(fields) < 2, "no_separator")
        .when(F.col("rank").isNull(), "bad_rank")
        .when(
            out_degree.isNull() | ((out_degree == 0) & (F.size("links") > 0)),
            "bad_count",
        )
    )
    return unpacked.withColumn("problem", problem).drop("fields")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the graph columns plus ``problem``, which is null if it is valid."""
    line = F.coalesce("line", F.lit(""))
    keyed = lines.withColumns(
        {
            "title": F.substring_index(line, records.TITLE_SEPARATOR, 1),
            "value": substring_after(line, records.TITLE_SEPARATOR),
        }
    )
    problem = (
        F.when(~line.contains(records.TITLE_SEPARATOR), "no_tab")
        .when(F.col("title") == "", "no_title")
        .otherwise(F.col("problem"))
    )
    return unpack_values(keyed).withColumn("problem", problem).drop("value")


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("problem").isNull())


def malformed_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("problem").isNotNull()).drop(*GRAPH_COLUMNS)


def to_graph_or_fail(parsed: DataFrame, error_context: Column) -> DataFrame:
    """Select the graph columns; malformed records raise with ``error_context`` when evaluated."""
    failure = F.raise_error(
        F.format_string("malformed graph record (%s): %s", "problem", error_context)
    )
    validated = parsed.filter(
        F.when(F.col("problem").isNull(), True).otherwise(failure)
    )
    return validated.select(*GRAPH_COLUMNS)


def first_record_per_title(valid: DataFrame) -> DataFrame:
    """Deduplicate by title, keeping the record whose line sorts first in code point order."""
    record = F.min_by(F.struct("rank", "out_degree", "links"), "line")
    return (
        valid.groupBy("title").agg(record.alias("record")).select("title", "record.*")
    )


def find_record_problems(lines: DataFrame) -> DataFrame:
    """Return malformed or suspect input rows with their first ``problem``, omitting ``line``."""
    metadata_cols = [column for column in lines.columns if column != "line"]
    link_count = F.size("links")
    warning = F.when(F.col("out_degree") != link_count, "count_mismatch").when(
        F.size(F.array_distinct("links")) < link_count, "repeated_link"
    )
    validated = materialize(
        parse_records(lines).select(
            *metadata_cols,
            "title",
            F.col("problem").isNull().alias("is_valid"),
            F.coalesce("problem", warning).alias("problem"),
        )
    )
    duplicate_titles = (
        validated.filter("is_valid").groupBy("title").count().filter("count > 1")
    )
    duplicate_rows = salted_join(
        validated.filter(F.col("problem").isNull()), duplicate_titles, "title", "semi"
    )
    problem_rows = validated.filter(F.col("problem").isNotNull()).select(
        *metadata_cols, "problem"
    )
    return problem_rows.union(
        duplicate_rows.select(*metadata_cols, F.lit("repeated_title"))
    )
