"""Graphs stored as directories of text files with one serialized record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import records
from linkloom.operators.records import parse_records, to_graph_or_fail

# Only files with this prefix contain data; the rest are logs and leftover files.
DATA_FILE_PREFIX = "part-"

_BYTE_ORDER_MARK = "\ufeff"


def read_graph_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse each line of the data files in ``path``, with its ``file_name`` and ``problem``."""
    lines_df = spark.read.text(path, pathGlobFilter=f"{DATA_FILE_PREFIX}*")
    return parse_records(
        lines_df.select("_metadata.file_name", F.col("value").alias("line"))
    )


def read_graph_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text graph, failing with the file and the line if a record is malformed."""
    return to_graph_or_fail(
        read_graph_records(spark, path), F.concat_ws(": ", "file_name", "line")
    )


def write_graph_text(graph: DataFrame, path: str) -> DataFrame:
    """Write the graph, overwriting existing output, and return the rows that can't be serialized.

    The rejected rows include a ``problem`` column and are evaluated lazily.
    """
    validated_df = graph.withColumn("problem", _write_validation_error())
    value = records.serialize_record_value(
        F.col("rank"), F.col("out_degree"), F.col("links")
    )
    valid_df = validated_df.filter(F.col("problem").isNull())
    lines_df = valid_df.select(
        F.concat_ws(records.TITLE_SEPARATOR, _escape_title_bom(), value)
    )
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    return validated_df.filter(F.col("problem").isNotNull())


def _escape_title_bom() -> Column:
    """Double a title's leading byte order mark at the start of a file, since readers strip one."""
    title, ids_per_partition = F.col("title"), 2**33
    is_first_row = F.monotonically_increasing_id() % ids_per_partition == 0
    escaped_title = F.concat(F.lit(_BYTE_ORDER_MARK), title)
    return F.when(
        is_first_row & title.startswith(_BYTE_ORDER_MARK), escaped_title
    ).otherwise(title)


def _write_validation_error() -> Column:
    serialized_links = records.serialize_links("links")
    has_line_break = serialized_links.contains("\r") | serialized_links.contains("\n")
    return (
        F.when(~records.is_title_serializable(F.col("title")), "unwritable_title")
        .when(~records.is_finite(F.col("rank")), "unwritable_rank")
        .when(
            has_line_break | ~records.are_links_serializable(F.col("links")),
            "unwritable_link",
        )
    )
