"""Queries that run each operator on a corpus directory and report auditable sizes and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.byte_pairs import encode_texts
from linkloom.llm.chat import digest_conversations, format_conversations
from linkloom.llm.decontamination import find_benchmark_windows, is_contaminated
from linkloom.llm.examples import is_held_out
from linkloom.llm.linear_models import TextClassifier
from linkloom.llm.near_duplicates import label_near_duplicates
from linkloom.llm.quality import QUALITY_THRESHOLD, fit_quality
from linkloom.llm.repeats import find_repeats
from linkloom.llm.sharding import hilbert_shards, write_shards
from linkloom.llm.tables import read_corpus, read_training_folds
from linkloom.llm.token_counts import count_tokens
from linkloom.llm.top_k import quantize_vectors, top_inner_products
from linkloom.llm.toxicity import TOXIC_FROM, fit_toxicity
from linkloom.llm.vocabulary import read_json_file, read_rank_file
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.tables import save_table

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
CONTEXT_TOKENS = 1024


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards clustered by language, source and length, and return each document's shard."""
    docs = read_corpus(spark, data_dir)
    sharded = hilbert_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS, size="n_chars")
    return write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (_byte_count() + 8).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing all repeated 200-byte substrings."""
    return find_repeats(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        (_byte_count() - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's toxicity probability, excluding held-out ones from training."""
    model = fit_toxicity(*read_training_folds(spark, data_dir))
    return _predict(read_corpus(spark, data_dir), model, TOXIC_FROM)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest document id."""
    labelled = label_near_duplicates(read_corpus(spark, data_dir))
    return labelled.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding."""
    vectors = quantize_vectors(read_corpus(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with benchmark text and the items it matches."""
    items = read_corpus(spark, data_dir, "benchmark")
    item_ids_str = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_benchmark_windows(read_corpus(spark, data_dir), items).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_str, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Write the conversations as token sequences, read them back and return a digest of each."""
    vocabulary = read_rank_file()
    output_dir = new_scratch_path(turns.sparkSession, "chat")
    parts = save_table(format_conversations(turns, vocabulary), output_dir)
    return digest_conversations(parts, vocabulary)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_texts(
        read_corpus(spark, data_dir), read_rank_file(), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's probability of being good, excluding held-out ones from training."""
    model = fit_quality(*read_training_folds(spark, data_dir))
    return _predict(read_corpus(spark, data_dir), model, QUALITY_THRESHOLD)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(read_corpus(spark, data_dir), read_json_file()).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _byte_count() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _predict(docs: DataFrame, model: TextClassifier, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
