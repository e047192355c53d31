"""Selection of training examples for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.tasks import sanitize_text

NUM_FOLDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 20% evaluation split. Null ids are never held out."""
    fold = F.crc32(F.col(doc_id).cast("string")) % NUM_FOLDS
    return fold.eqNullSafe(0)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, invalid values and conflicting ids."""
    parsed = labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
    parsed = parsed.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = parsed.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.filter("label = top").drop("top")


def sample_texts(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``candidates`` (unique by ``doc_id``) and add their ``text``.

    Selects the ids with the lowest hashes among those present in ``docs``, so the sample is
    deterministic across partitionings and retries. Only the sampled rows are broadcast, and only
    their texts are shuffled. If an id has multiple texts, the lexicographically smallest is used.
    """
    matched = candidates.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    sampled_texts = texts.join(F.broadcast(sampled), "doc_id")
    return sampled_texts.groupBy(*candidates.columns).agg(F.min("text").alias("text"))
