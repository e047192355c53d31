"""Build an inverted index of a dump's articles and find the top-ranked pages for each word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.graph import build_link_graph
from linkloom.operators.pages import filter_article_lines
from linkloom.operators.ranking import pagerank
from linkloom.operators.report import quantize_ranks, report_order
from linkloom.runtime.ordering import first_per_group
from linkloom.runtime.scratch import materialize

# A truncated line has no closing tag.
BODY_PATTERN = r"(?s)<text[^>]*>(.*?)(?:</text>|\z)"
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# Number of most frequent words for which pages that can't reach the top k are pruned before sorting.
COMMON_WORDS = 100_000


def build_inverted_index(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Return one ``word, title, rank_e5`` row per distinct word in an article's title or bodies.

    Words are lowercased, and markup isn't parsed. Each line's distinct words are shuffled as a
    single row. Individual postings are shuffled only to deduplicate titles with multiple lines.
    """
    ranking = quantize_ranks(pagerank(build_link_graph(lines), iterations))
    text = F.concat_ws(" ", "title", F.regexp_extract("line", BODY_PATTERN, 1))
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)
    articles = filter_article_lines(lines)
    pages = materialize(ranking.join(articles.groupBy("title").count(), "title"))
    line_words = articles.select(
        "title", F.array_join(F.array_distinct(words), " ").alias("words")
    )
    postings = (
        line_words.join(pages.hint("merge"), "title")
        .select(
            F.explode(F.split("words", " ")).alias("word"), "title", "rank_e5", "count"
        )
        .filter("word <> ''")
    )
    return (
        postings.filter("count = 1")
        .union(postings.filter("count > 1").distinct())
        .drop("count")
    )


def top_pages_per_word(index: DataFrame, k: int = 10) -> DataFrame:
    """Return each word's top ``k`` pages and its ``page_count``.

    Pages are counted in logarithmic rank buckets. Buckets below the one containing a word's
    ``k``-th page are pruned before sorting, which removes nearly all pages of a frequent word.
    """
    bucketed = index.withColumn(
        "band", F.floor(F.log2(F.greatest("rank_e5", F.lit(1))))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("word").orderBy(F.desc("band"))
    )
    buckets = (
        bucketed.groupBy("word", "band")
        .count()
        .withColumn("filled", running_count >= k)
    )
    word_stats = materialize(
        buckets.groupBy("word").agg(
            F.sum("count").alias("page_count"),
            F.expr("max(band) FILTER (WHERE filled) AS lowest"),
        )
    )
    cutoffs = (
        word_stats.orderBy(F.desc("page_count"), "word")
        .limit(COMMON_WORDS)
        .drop("page_count")
    )
    with_cutoffs = bucketed.join(F.broadcast(cutoffs), "word", "left")
    candidates = with_cutoffs.filter("lowest IS NULL OR band >= lowest").select(
        *index.columns
    )
    top_k = first_per_group(candidates, ["word"], report_order(), k).join(
        word_stats, "word"
    )
    return top_k.select("word", "position", "title", "rank_e5", "page_count")
