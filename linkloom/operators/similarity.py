"""Find pages with near-duplicate link targets, such as template families and link farms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators import sets
from linkloom.operators.components import merge_connected
from linkloom.operators.network import Network, relabel_members
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import HotKeys, salted_join

# Tolerance that prevents floating-point error from pruning valid candidates.
_EPSILON = 1e-9


def similar_link_sets(
    pairs: DataFrame, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Return page pairs whose target sets have a Jaccard ``similarity`` of at least ``threshold``.

    Identical sets are deduplicated first. Prefix filtering (Xiao et al., 2008) joins only on each
    set's rarest targets, since similar sets must share one of them. There are no false negatives,
    and a high in-degree target generates no candidates unless a page has nothing rarer.
    """
    with Network.from_pairs(pairs) as network:
        pages, similar_pairs = _similar_classes(network, threshold, min_targets)
        duplicate_labels = pages.filter("id <> label").select("label").distinct()
        class_pairs = materialize(
            similar_pairs.union(duplicate_labels.select("label", "label", F.lit(1.0)))
        )
        members = materialize(network.titled(pages).select("label", "title"))
        return network.scratch.keep(_expand_to_page_pairs(class_pairs, members))


def group_similar_pages(
    pairs: DataFrame, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Assign each page a ``family``: its connected component in the similarity graph.

    Families are named by their first title, and singletons are omitted. Identical pages are never
    expanded into pairs, so the cost of a large family stays linear in its size.
    """
    with Network.from_pairs(pairs) as network:
        pages, similar_pairs = _similar_classes(network, threshold, min_targets)
        components = merge_connected(
            materialize(similar_pairs.select("src", "dst")), network.scratch
        )
        families = network.name_groups(relabel_members(pages, components), "family")
        return network.scratch.keep(families.filter("family_size > 1"))


def _similar_classes(
    network: Network, threshold: float, min_targets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pages with one ``label`` per distinct target set, and the similar label pairs."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, got {threshold}"
        )
    targets = network.edges.selectExpr("src AS id", "dst AS item")
    pages = sets.group_identical_sets(targets).filter(F.col("size") >= min_targets)
    candidates = materialize(
        _prefix_filter_candidates(
            sets.order_items_by_frequency(targets, pages), threshold
        )
    )
    scored = sets.count_shared_items(candidates, targets).selectExpr(
        "src", "dst", "shared / (sizes - shared) AS similarity"
    )
    return pages, scored.filter(F.col("similarity") >= threshold)


def _prefix_filter_candidates(ordered: DataFrame, threshold: float) -> DataFrame:
    """Return candidate set pairs, pruned by set size and the position of their first shared item.

    ``rest`` counts an item and the more frequent ones after it, which bounds the remaining overlap.
    """
    bound = threshold - _EPSILON
    min_overlap_ratio = bound / (1 + bound)
    ordered = ordered.withColumn("rest", F.col("size") - F.col("position") + 1)
    src_prefixes = ordered.filter(
        F.col("rest") >= 2 * min_overlap_ratio * F.col("size")
    )
    dst_prefixes = ordered.filter(F.col("rest") >= bound * F.col("size"))
    return (
        sets.join_on_item(src_prefixes, dst_prefixes)
        .withColumn("sizes", F.col("src_size") + F.col("dst_size"))
        .filter(F.least("src_rest", "dst_rest") >= min_overlap_ratio * F.col("sizes"))
        .select("src", "dst", "sizes")
        .distinct()
    )


def _expand_to_page_pairs(class_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand class pairs into page pairs, salting large classes across all tasks."""
    src_expanded = materialize(
        salted_join(class_pairs, members.toDF("src", "one"), "src")
    )
    hot_keys = HotKeys.find_paired(src_expanded, ["dst"])
    return (
        salted_join(src_expanded, members.toDF("dst", "other"), "dst", hot=hot_keys)
        .filter("src <> dst OR one < other")
        .selectExpr(
            "least(one, other) AS title_a",
            "greatest(one, other) AS title_b",
            "similarity",
        )
    )
