"""Helpers for short arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """Return ``value`` behind a predicate pushdown barrier so later filters don't recompute it."""
    return F.explode(F.array(value))


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into all element pairs ``(a, b)`` where ``a`` precedes ``b``.

    Output size is quadratic in the array length, so the caller must bound that length.
    """
    exploded_df = df.select("*", F.posexplode(array_col).alias("_index", "a"))
    remaining_items = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    return exploded_df.withColumn("b", F.explode(remaining_items)).drop(
        array_col, "_index"
    )
