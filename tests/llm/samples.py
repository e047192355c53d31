"""Sample data helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = (
    "row key id_hash text_hash digest node label edges cut bytes start position range cells words"
    " window coded _range a.b"
).split()


def table(spark, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *names))
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    column_data = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns).to_pydict()
    )
    return list(zip(*column_data.values()))


def random_text(num_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def multiset(rows, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)
