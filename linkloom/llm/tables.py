"""Readers for the Parquet tables in a corpus directory, each stored as ``<name>.parquet``.

``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)``, ``embeddings(vec_id, embedding)`` and
``conversations(conv_id, turn, role, text)``. Any table may have additional columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.examples import is_held_out


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_folds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training documents and labels, excluding the 20% holdout set."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(~is_held_out()), labels.filter(~is_held_out())
