"""Helpers for joining results back to their source rows, regardless of the input schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["id_hash", "text_hash"]


def row_key(doc_id: str, text: str) -> list[Column]:
    """Return a non-null composite join key shared only by rows with the same id and text."""
    return [
        F.xxhash64(column).alias(name) for column, name in zip((doc_id, text), ROW_KEY)
    ]


def packed(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``extra_columns`` to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unpacked(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and add ``results``, replacing any columns of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): column.alias(name) for name, column in results.items()}
    return df.select(*columns.values())
