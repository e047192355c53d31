"""Ingest dump files into tables and summarize all lines by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.pages import classify_lines
from linkloom.runtime import files
from linkloom.runtime.scratch import Scratch
from linkloom.sources.dumps import (
    find_corpus_folders,
    read_dumps,
    overwrite_corpus_partitions,
)

ARTICLES, QUARANTINE = "articles", "quarantine"
LINE_SCHEMA = "corpus STRING, title STRING, status STRING, line STRING"


def ingest_dumps(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Ingest one dump directory per corpus into the ``articles`` and ``quarantine`` tables.

    Overwrites only the partitions of corpora under ``input_path``. Returns their line statistics.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    corpus_dirs = find_corpus_folders(spark, input_path)
    is_article = F.col("status") == "article"
    with Scratch(spark) as scratch:
        lines_df = scratch.save(classify_lines(read_dumps(spark, corpus_dirs)))
        overwrite_corpus_partitions(
            lines_df.filter(is_article), f"{output_path}/{ARTICLES}", corpus_dirs
        )
        overwrite_corpus_partitions(
            lines_df.filter(~is_article), f"{output_path}/{QUARANTINE}", corpus_dirs
        )
    return summarize_ingested_lines(spark, output_path).filter(
        F.col("corpus").isin(list(corpus_dirs))
    )


def summarize_ingested_lines(spark: SparkSession, path: str) -> DataFrame:
    """Count lines, distinct titles and bytes per corpus and status across both tables."""
    read_parquet = spark.read.schema(LINE_SCHEMA).parquet
    lines_df = read_parquet(f"{path}/{ARTICLES}").unionByName(
        read_parquet(f"{path}/{QUARANTINE}")
    )
    # Spark reads an empty partition value back as null.
    filled_df = lines_df.fillna({"corpus": ""})
    return filled_df.groupBy("corpus", "status").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("title").alias("title_count"),
        F.sum(F.octet_length("line")).alias("byte_count"),
    )
