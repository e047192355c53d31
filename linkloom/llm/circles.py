"""Clustering of matching nodes in candidate buckets, without materializing all pairs.

A bucket (the ``circle`` column) is a set of nodes in which any two might match. Buckets can be
heavily skewed, so each is split into chunks of bounded size. A task compares a pair of chunks (a
tile) and returns only the links needed to connect the matching nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.linked_groups import label_groups
from linkloom.llm.ragged import run_starts
from linkloom.llm.tasks import Batches, rebatch_by_key
from linkloom.runtime.scratch import Scratch

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the payload size, which limits rows per chunk when payloads are small.
ROW_BYTES = 512

# Takes a tile's rows and their current cluster labels; returns links as pairs of row indices.
CompareFn = Callable[[pa.RecordBatch, np.ndarray], Iterable[tuple[int, int]]]


def cluster_candidate_buckets(
    members: DataFrame, payload_col: str, compare: CompareFn, scratch: Scratch
) -> DataFrame:
    """Return the cluster ``label`` of each ``node`` that matches another node in any bucket.

    The first pass fully resolves small buckets and connects the dominant cluster of a large bucket
    at linear cost. The second pass compares the nodes outside that cluster against their entire
    bucket, so no match is missed.
    """
    row_size = F.octet_length(payload_col) + ROW_BYTES
    chunk_counts = scratch.save(
        members.groupBy("circle").agg(_chunk_count(F.sum(row_size)).alias("chunks"))
    )
    adjacent_tiles = _build_adjacent_tiles(
        members.withColumn("label", F.col("node")).join(chunk_counts, "circle")
    )
    links = scratch.save(_find_matches_in_tiles(adjacent_tiles, payload_col, compare))
    labels = label_groups(links, scratch)
    large_buckets = chunk_counts.filter("chunks > 3").select("circle")
    if large_buckets.isEmpty():
        return labels
    unresolved = scratch.save(with_label(members.join(large_buckets, "circle"), labels))
    new_links = scratch.save(
        _find_matches_in_tiles(
            _build_remaining_tiles(unresolved, row_size, scratch), payload_col, compare
        )
    )
    return (
        labels
        if new_links.isEmpty()
        else label_groups(scratch.together([links, new_links]), scratch)
    )


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each ``node``'s cluster label. Unlabelled nodes become singleton clusters."""
    return df.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _chunk_count(total_bytes: Column) -> Column:
    return F.ceil(total_bytes / CHUNK_BYTES)


def _chunk_id(chunk_count_col: str) -> Column:
    return F.pmod(F.xxhash64("circle", "node"), chunk_count_col)


def _tile_id(chunk: Column | str, other_chunk: Column | str) -> Column:
    return F.xxhash64(
        "circle", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
    )


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Pair each chunk with the next in a ring. This covers all pairs for up to three chunks."""
    chunk = _chunk_id("chunks")
    tiles = F.array(
        *(_tile_id(chunk, F.pmod(chunk + step, "chunks")) for step in (-1, 1))
    )
    return members.withColumn("tile", F.explode(F.array_distinct(tiles)))


def _build_remaining_tiles(
    members: DataFrame, row_size: Column, scratch: Scratch
) -> DataFrame:
    """Pair each chunk outside a bucket's largest cluster with every other chunk in that bucket."""
    cluster_sizes = members.groupBy("circle", "label").agg(
        F.sum(row_size).alias("weight")
    )
    bucket_stats = cluster_sizes.groupBy("circle").agg(
        F.max_by("label", "weight").alias("bulk"),
        _chunk_count(F.max("weight")).alias("inner"),
        _chunk_count(F.sum("weight") - F.max("weight")).alias("outer"),
    )
    in_largest_cluster = F.col("label") == F.col("bulk")
    n_outer_chunks = F.col("outer")
    chunk = F.when(in_largest_cluster, n_outer_chunks + _chunk_id("inner")).otherwise(
        _chunk_id("outer")
    )
    n_candidate_chunks = F.when(in_largest_cluster, n_outer_chunks).otherwise(
        n_outer_chunks + F.col("inner")
    )
    return (
        members.join(scratch.save(bucket_stats.filter(n_outer_chunks > 0)), "circle")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_candidate_chunks - 1)))
        .filter(F.col("other") != chunk)
        .withColumn("tile", _tile_id(chunk, "other"))
    )


def _find_matches_in_tiles(
    tiles: DataFrame, payload_col: str, compare: CompareFn
) -> DataFrame:
    def find_matches(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile", payload_col):
            tile_ids, nodes, labels = (
                batch[name].to_numpy() for name in ("tile", "node", "label")
            )
            pairs = [
                (start + left, start + right)
                for start, end in pairwise([*run_starts(tile_ids), len(batch)])
                for left, right in compare(batch[start:end], labels[start:end])
            ]
            if pairs:
                yield pa.record_batch(list(nodes[np.transpose(pairs)]), ["src", "dst"])

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(find_matches, "src BIGINT, dst BIGINT")
