"""A five-stage pipeline that cleans and tokenizes raw documents.

Each stage consumes the output of the previous one. ``sf_dir`` is the corpus directory, which also
contains the labels and the benchmark. Every stage preserves all columns regardless of their names,
returns an empty DataFrame for empty input, and processes full texts of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.byte_pairs import encode_texts
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.near_duplicates import drop_near_duplicates
from linkloom.llm.repeats import remove_repeats
from linkloom.llm.tables import read_corpus, read_training_folds
from linkloom.llm.tasks import working_tables
from linkloom.llm.toxicity import TOXIC_FROM, fit_toxicity
from linkloom.llm.vocabulary import read_rank_file
from linkloom.runtime.scratch import new_scratch_path
from linkloom.sources.tables import save_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Null text is treated as empty."""
    model = fit_toxicity(*read_training_folds(spark, sf_dir))
    return docs.filter(model.score() < TOXIC_FROM)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group and all rows with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte spans and recompute ``n_chars``. No rows are dropped."""
    cleaned_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Rows with no words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Overwrites columns with these names and drops any ``decoded`` column. Null text has no tokens.
    """
    encoded_df = encode_texts(docs, read_rank_file(), decode=True)
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
    }
    return encoded_df.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", filter_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared directory.

    Each intermediate table is deleted once the next one is written. The final table is kept.
    """
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as stage_tables:
        for _, stage in intermediate_stages:
            with working_tables(spark):
                docs = stage_tables.save(stage(spark, docs, sf_dir), replacing=docs)
        return save_table(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, "corpus")
        )
