"""Compare sets stored as ``id, item`` rows, so that no set has to fit in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.runtime.ordering import with_position
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import HotKeys, salted_join


def with_count(df: DataFrame, key: str, hot_keys: HotKeys | None = None) -> DataFrame:
    """Add a ``count`` column with the number of rows that have the same key."""
    return salted_join(df, df.groupBy(key).count(), key, hot=hot_keys)


def group_identical_sets(elements: DataFrame) -> DataFrame:
    """Return each set's ``id``, ``size`` and ``label`` (the minimum ID among identical sets).

    Sets are compared by their size and a 128-bit digest.
    """
    fingerprints = materialize(
        elements.groupBy("id").agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("high_digest"),
            F.bit_xor(F.xxhash64(F.lit(2), "item")).alias("low_digest"),
        )
    )
    fingerprint_cols = ["size", "high_digest", "low_digest"]
    labels = fingerprints.groupBy(*fingerprint_cols).agg(F.min("id").alias("label"))
    return materialize(
        salted_join(fingerprints, labels, fingerprint_cols).select(
            "id", "size", "label"
        )
    )


def order_items_by_frequency(
    elements: DataFrame,
    sets: DataFrame,
    hot_ids: HotKeys | None = None,
    hot_items: HotKeys | None = None,
) -> DataFrame:
    """Return the items of one set per label, with their ``position`` by ascending frequency.

    Rows also include the set's ``size`` and the item's ``count``. Items unique to one set count
    toward positions but are filtered out, since they can't be shared.
    """
    representatives = materialize(
        salted_join(elements, sets.filter("id = label"), "id", "semi", hot_ids)
    )
    counted = with_count(representatives, "item", hot_items)
    ordered = with_position(counted, ["count", "item"], ["id"], size="size")
    return materialize(ordered.filter("count > 1"))


def join_on_item(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Join on ``item``, with the smaller set as ``src`` and the larger one as ``dst``.

    Any other column ``c`` appears as ``src_c`` and ``dst_c``.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        renames = {"id": prefix, "item": "item"}
        return df.toDF(
            *(renames.get(column, f"{prefix}_{column}") for column in df.columns)
        )

    hot_keys = HotKeys.find_paired(larger, ["item"])
    joined = salted_join(
        prefix_columns(larger, "dst"),
        prefix_columns(smaller, "src"),
        "item",
        hot=hot_keys,
    )
    return joined.filter("src_size < dst_size OR (src_size = dst_size AND src < dst)")


def count_shared_items(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Add the intersection size of each pair of sets as ``shared``, dropping disjoint pairs.

    The items of ``src`` are looked up in ``dst``, so ``src`` should be the smaller set. Both sides
    of the join come directly from a shuffle, which lets adaptive execution split a hot key.
    Pairs are replicated only for large sets; a small set's many pairs are salted instead.
    """
    items = elements.selectExpr("id AS src", "item")
    large_set_keys = HotKeys.find_paired(items, ["src"])
    hot_pair_keys = HotKeys.find_paired(pairs, ["src"])
    # Force a sort-merge join: pairs of few sets compress so well that file size understates row count.
    pairs = pairs.hint("merge")
    is_large = large_set_keys.is_hot(["src"])
    probes = salted_join(
        pairs.filter(~is_large), items.filter(~is_large), "src", hot=hot_pair_keys
    )
    if large_set_keys.hashes:
        large_set_probes = salted_join(
            items.filter(is_large), pairs.filter(is_large), "src", hot=large_set_keys
        )
        probes = probes.unionByName(large_set_probes)
    matches = probes.join(
        elements.selectExpr("id AS dst", "item"), ["dst", "item"], "semi"
    )
    return matches.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))
