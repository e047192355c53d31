"""Approximate aggregates from mergeable sketches, which shuffle per-task summaries, not rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import extract_article_links, drop_incomplete_pairs

# A HyperLogLog sketch with 2 ** bits registers has a standard error of 1.04 / sqrt(2 ** bits).
CORPUS_SKETCH_BITS = 14
TARGET_SKETCH_BITS = 12


def _approx_count_distinct(hashes: Column, bits: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashes, bits))


def estimate_corpus_sizes(lines: DataFrame) -> DataFrame:
    """Estimate distinct page, node and edge counts per corpus, to within about one percent."""
    endpoints = extract_article_links(lines).select(
        "corpus",
        "title",
        F.posexplode(F.concat(F.array("title"), "links")).alias("slot", "node"),
    )
    is_page = F.col("slot") == 0
    node_hash = F.xxhash64("node")
    edge_hash = F.xxhash64("title", "node")
    return endpoints.groupBy("corpus").agg(
        _approx_count_distinct(F.when(is_page, node_hash), CORPUS_SKETCH_BITS).alias(
            "page_count"
        ),
        _approx_count_distinct(node_hash, CORPUS_SKETCH_BITS).alias("node_count"),
        _approx_count_distinct(F.when(~is_page, edge_hash), CORPUS_SKETCH_BITS).alias(
            "edge_count"
        ),
    )


def estimate_in_degrees(pairs: DataFrame) -> DataFrame:
    """Return each target's exact ``mentions`` count and approximate number of distinct sources."""
    mentions = F.count("*")
    in_degree = F.least(
        _approx_count_distinct(F.xxhash64("src"), TARGET_SKETCH_BITS), mentions
    )
    by_target = drop_incomplete_pairs(pairs).groupBy("dst")
    return by_target.agg(mentions.alias("mentions"), in_degree.alias("in_degree"))


def estimate_rank_quantiles(
    ranks: DataFrame,
    per_mille: Sequence[int] = (100, 250, 500, 750, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate rank quantiles with a relative position error of at most ``1 / accuracy``."""
    percentiles = F.percentile_approx(
        "rank", [level / 1000 for level in per_mille], accuracy
    )
    quantiles = ranks.agg(
        F.map_from_arrays(F.lit(list(per_mille)), percentiles).alias("quantiles")
    )
    return quantiles.select(F.explode("quantiles").alias("per_mille", "rank"))


def find_frequent_targets(pairs: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return the targets with at least a ``min_support`` fraction of all mentions, with counts.

    A frequent-items pass yields at most ``2 / min_support`` candidates. A second pass counts those
    and aggregates the rest into one group, so the long tail of targets is never shuffled.
    """
    mentions = pairs.select("dst").filter(F.col("dst").isNotNull())
    frequent_items = mentions.freqItems(["dst"], min_support / 2)
    candidates = frequent_items.select(F.explode("dst_freqItems").alias("heavy"))
    counts = (
        mentions.join(F.broadcast(candidates), F.col("dst") == F.col("heavy"), "left")
        .groupBy(F.col("heavy").alias("dst"))
        .agg(F.count("*").alias("mentions"))
        .withColumn("total", F.expr("sum(mentions) OVER ()"))
    )
    is_frequent = F.col("dst").isNotNull() & (
        F.col("mentions") / F.col("total") >= min_support
    )
    return counts.filter(is_frequent).select("dst", "mentions")
