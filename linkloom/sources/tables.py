"""Parquet tables in a wiki data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dump_lines": "line_id BIGINT, corpus STRING, line STRING",
    "graph_lines": "line_id BIGINT, file_name STRING, line STRING",
    "graph_snapshot": "title STRING, stored_rank DOUBLE, out_degree INT, links ARRAY<STRING>",
    "page_edits": (
        "edit_id BIGINT, edited_at TIMESTAMP, received_at TIMESTAMP,"
        " edit_kind STRING, title STRING, body STRING"
    ),
    "link_pairs": "src STRING, dst STRING",
    "page_reviews": "title STRING, subject STRING, is_spam BOOLEAN, held_out BOOLEAN",
    "topic_pages": "topic STRING, title STRING",
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the graph snapshot, renaming ``stored_rank`` to ``rank`` as the operators expect."""
    return read_table(spark, data_dir, "graph_snapshot").withColumnRenamed(
        "stored_rank", "rank"
    )


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, using a glob because a plain path can't point to a single file."""
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", name)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
