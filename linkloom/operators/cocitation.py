"""Co-citation analysis: two pages are related when other pages link to both."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.arrays import explode_pairs
from linkloom.operators import sets
from linkloom.operators.network import (
    Network,
    join_endpoint_values,
    symmetrize_edges,
    degrees,
    orient_edges,
)
from linkloom.runtime.ordering import first_per_group
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import HotKeys, choose_num_partitions, salted_join

# A source with more targets than this is a list page, whose targets are never exploded into pairs.
LIST_PAGE_SIZE = 200

_RELATED_CONDITION = "shared >= 2"


@dataclass(frozen=True)
class _Hubs:
    """Hot keys for high-degree pages, used to salt joins on any subset of the links."""

    sources: HotKeys
    targets: HotKeys


def most_cocited(
    pairs: DataFrame, k: int = 5, list_page_size: int = LIST_PAGE_SIZE
) -> DataFrame:
    """Return each page's top ``k`` co-cited pages, requiring at least two shared sources.

    Every source is counted; ``list_page_size`` only affects the execution strategy. Targets of
    regular sources are exploded into pairs, and list pages are looked up for those pairs. Pairs
    co-cited only by list pages are computed between equivalence classes of targets.
    """
    with Network.from_pairs(pairs) as network:
        links = network.links_between_pages()
        page_degrees = materialize(_compute_degrees(links))
        eligible_targets = page_degrees.filter("in_degree >= 2").selectExpr("id AS dst")
        large_pages = materialize(
            page_degrees.filter(F.col("out_degree") > list_page_size)
        )
        hubs = _Hubs(
            sources=HotKeys.find(large_pages, ["id"], size="out_degree"),
            targets=HotKeys.find(page_degrees, ["id"], size="in_degree"),
        )
        regular_links, list_links = _split_list_pages(
            links, large_pages, eligible_targets, list_page_size, hubs
        )
        num_partitions = choose_num_partitions(page_degrees, size="out_degree")
        counts = materialize(
            _count_pairs(
                regular_links, eligible_targets, list_links, num_partitions, hubs
            )
        )
        pair_hot_keys = HotKeys.find(
            degrees(symmetrize_edges(counts)), ["id"], size="degree"
        )
        if list_links.isEmpty():
            related = _add_related_titles(network, counts, pair_hot_keys)
        else:
            related = _add_list_pages(
                network, counts, list_links, k, hubs, pair_hot_keys
            )
        top_k = first_per_group(
            related, ["src"], [F.desc("shared"), "related_title"], k
        )
        return network.scratch.keep(
            network.titled(top_k.withColumnRenamed("src", "id")).selectExpr(
                "title", "position", "related_title", "shared AS shared_sources"
            )
        )


def _compute_degrees(links: DataFrame) -> DataFrame:
    """Compute the ``out_degree`` and ``in_degree`` of each ``id`` in one pass."""
    by_node = symmetrize_edges(links, "outgoing").groupBy(F.col("src").alias("id"))
    return by_node.agg(
        F.count_if("outgoing").alias("out_degree"),
        F.count_if(~F.col("outgoing")).alias("in_degree"),
    )


def _split_list_pages(
    links: DataFrame,
    large_pages: DataFrame,
    eligible_targets: DataFrame,
    threshold: int,
    hubs: _Hubs,
) -> tuple[DataFrame, DataFrame]:
    """Split links into regular links and list-page links (target ``id``, list page ``item``).

    A large page is a list page only if more than ``threshold`` of its targets have in-degree >= 2.
    """
    sources = large_pages.selectExpr("id AS src")
    small_page_links = salted_join(links, sources, "src", "anti", hubs.sources)
    large_page_links = salted_join(links, sources, "src", "semi", hubs.sources)
    large_page_links = materialize(
        salted_join(large_page_links, eligible_targets, "dst", "semi", hubs.targets)
    )
    large_page_links = materialize(
        sets.with_count(large_page_links, "src", hubs.sources)
    )
    is_list = F.col("count") > threshold
    return (
        small_page_links.unionByName(large_page_links.filter(~is_list).drop("count")),
        large_page_links.filter(is_list).selectExpr("dst AS id", "src AS item"),
    )


def _count_pairs(
    links: DataFrame,
    eligible_targets: DataFrame,
    list_links: DataFrame,
    num_partitions: int,
    hubs: _Hubs,
) -> DataFrame:
    """Count the ``shared`` sources of each pair of targets, returned as ``src`` and ``dst``.

    Most pairs share a single source. These are filtered out unless both targets are ``listed``, in
    which case list pages may still increase the count.
    """
    listed = list_links.selectExpr("id AS dst", "true AS listed").distinct()
    flagged = salted_join(
        links, eligible_targets.join(listed, "dst", "left"), "dst", hot=hubs.targets
    )
    targets = F.sort_array(F.collect_list(F.struct("dst", "listed"))).alias("targets")
    adjacency = flagged.repartition(num_partitions, "src").groupBy("src").agg(targets)
    target_pairs = explode_pairs(adjacency, "targets").selectExpr(
        "a.dst AS src", "b.dst AS dst", "a.listed AND b.listed AS listed"
    )
    counts = target_pairs.groupBy(*target_pairs.columns).agg(
        F.count("*").alias("shared")
    )
    return counts.filter(f"listed OR {_RELATED_CONDITION}")


def _add_related_titles(
    network: Network, counts: DataFrame, pair_hot_keys: HotKeys
) -> DataFrame:
    """Symmetrize the pairs and add the title of ``dst`` as ``related_title``."""
    related = symmetrize_edges(counts.select("src", "dst", "shared"))
    return network.with_title(related, "dst", "related_title", pair_hot_keys)


def _add_list_pages(
    network: Network,
    counts: DataFrame,
    list_links: DataFrame,
    k: int,
    hubs: _Hubs,
    pair_hot_keys: HotKeys,
) -> DataFrame:
    """Add list-page co-citations to ``counts``, returning the top-k candidates for each ``src``."""
    classes = sets.group_identical_sets(list_links)
    listed_pairs = join_endpoint_values(
        counts.filter("listed").select("src", "dst"),
        classes.select("id", "size"),
        pair_hot_keys,
    )
    lookup_pairs = materialize(
        orient_edges(listed_pairs, F.expr("src_size <= dst_size"))
    )
    totals = (
        counts.drop("listed")
        .union(sets.count_shared_items(lookup_pairs, list_links))
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.sum("shared").alias("shared"))
        .filter(_RELATED_CONDITION)
    )
    members = materialize(network.titled(classes.filter("size >= 2")))
    # Exclude the lookup pairs: the totals already cover them, including their regular sources.
    list_only_pairs = _top_partners_from_lists(members, list_links, k, hubs).join(
        symmetrize_edges(lookup_pairs).hint("merge"), ["src", "dst"], "anti"
    )
    return _add_related_titles(network, totals, pair_hot_keys).unionByName(
        list_only_pairs
    )


def _top_partners_from_lists(
    members: DataFrame, list_links: DataFrame, k: int, hubs: _Hubs
) -> DataFrame:
    """Return candidates for each target's top ``k`` co-cited pages, counting only list pages.

    Targets on the same list pages form an equivalence class and share their candidates. Each class
    keeps its top ``k + 1``, so that every member still has enough after self-pairs are removed.
    """
    self_overlaps = members.filter("id = label").select("id", "label", "size")
    overlaps = symmetrize_edges(
        _compute_class_overlaps(members, list_links, hubs)
    ).union(self_overlaps)
    top_members = first_per_group(members, ["label"], ["title"], k + 1).select(
        "label", "id", "title"
    )
    candidate_classes = _prune_candidate_classes(
        overlaps.toDF("owner", "label", "shared"), k + 1
    )
    candidates = salted_join(materialize(candidate_classes), top_members, "label")
    top_per_class = first_per_group(
        candidates, ["owner"], [F.desc("shared"), "title"], k + 1
    )
    related = top_per_class.selectExpr(
        "owner AS label", "id AS dst", "shared", "title AS related_title"
    )
    member_pairs = salted_join(
        members.selectExpr("label", "id AS src"), related, "label"
    )
    return member_pairs.filter("src <> dst").drop("label")


def _prune_candidate_classes(overlaps: DataFrame, max_rank: int) -> DataFrame:
    """Keep the top ``max_rank`` classes per ``owner`` by ``shared`` count, including ties.

    Every class has a member, so lower-ranked classes cannot reach the result. Ties are broken later
    by title. Spark also applies the limit within each task, before anything is shuffled or saved.
    """
    rank = F.rank().over(Window.partitionBy("owner").orderBy(F.desc("shared")))
    ranked = overlaps.withColumn("standing", rank)
    return ranked.filter(F.col("standing") <= max_rank).drop("standing")


def _compute_class_overlaps(
    members: DataFrame, list_links: DataFrame, hubs: _Hubs
) -> DataFrame:
    """Find the class pairs with at least two ``shared`` list pages, using prefix filtering.

    Such classes share a list that is the longest of neither, so each one's longest is excluded from
    the self-join. Only the shorter of the two excluded lists can also be shared; one lookup checks it.
    """
    ordered = sets.order_items_by_frequency(
        list_links, members, hubs.targets, hubs.sources
    )
    longest = ordered.filter("position = size").selectExpr(
        "id", "struct(count, item) AS longest"
    )
    prefix_items = ordered.filter("position < size")
    prefix_index = materialize(
        salted_join(prefix_items, longest, "id", hot=hubs.targets)
    )
    return (
        sets.join_on_item(prefix_index, prefix_index)
        .groupBy(
            "src",
            "dst",
            F.expr("if(src_longest < dst_longest, dst, src)").alias("id"),
            F.expr("least(src_longest, dst_longest).item").alias("item"),
        )
        .count()
        .join(list_links.withColumn("found", F.lit(1)), ["id", "item"], "left")
        .selectExpr("src", "dst", "count + coalesce(found, 0) AS shared")
        .filter(_RELATED_CONDITION)
    )
