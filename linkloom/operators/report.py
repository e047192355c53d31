"""Sort rankings and format them as reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.ranks import quantize_rank, format_rank
from linkloom.runtime.ordering import first_per_group, with_position


def report_order() -> list[Column]:
    """Return the report sort keys: rank descending, then title in code point order."""
    return [F.desc("rank_e5"), F.asc("title")]


def quantize_ranks(ranks: DataFrame) -> DataFrame:
    """Replace ``rank`` with ``rank_e5``, the rank truncated to five decimal places."""
    return with_rank_e5(ranks).drop("rank")


def with_rank_e5(ranks: DataFrame) -> DataFrame:
    return ranks.withColumn("rank_e5", quantize_rank(F.col("rank")))


def sort_ranking(ranking: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return ranking.orderBy(*by, *report_order())


def number_ranking(ranking: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each page's ``position`` in its report."""
    return with_position(ranking, report_order(), by)


def top_pages(ranking: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pages with their ``position``, avoiding a full sort."""
    top_k = sort_ranking(ranking).limit(k)
    position = F.row_number().over(Window.orderBy(*report_order()))
    return top_k.withColumn("position", position.cast("long"))


def top_pages_by(ranking: DataFrame, by: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` pages of each group with their ``position``."""
    top_k = first_per_group(ranking, [by], report_order(), k)
    return top_k.select(by, F.col("position").cast("long"), "title", "rank_e5")


def format_report(ranking: DataFrame) -> DataFrame:
    """Add the formatted ``rank_text`` and the tab-separated ``report_line``."""
    formatted = ranking.withColumn("rank_text", format_rank(F.col("rank_e5")))
    return formatted.withColumn("report_line", F.concat_ws("\t", "rank_text", "title"))
