"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Graph jobs mostly join edges with an aggregate or a cached table, so they salt hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many rows per key, a single task is faster than salting.
MIN_HOT_ROWS = 50_000
# The equivalent threshold for self-joins, where work is quadratic in the rows per key.
MIN_HOT_PAIRED_ROWS = 1_000

# Rows are first counted in this many hash buckets, since only a large bucket can hold a hot key.
KEY_BUCKETS = 1 << 14

ROWS_PER_PARTITION = 500_000
SALT = "_salt"


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(df: DataFrame, size: str | None = None) -> int:
    """Return the shuffle partition count, reduced for small tables but not below the core count.

    If ``df`` holds pre-aggregated counts per key, pass the count column's name as ``size``.
    """
    max_partitions = shuffle_partitions(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    total_rows = (df.agg(F.sum(size)).first()[0] or 0) if size else df.count()
    return min(max_partitions, max(cores, math.ceil(total_rows / ROWS_PER_PARTITION)))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out step, since AQE can't anticipate the growth in rows."""
    return df.repartition(choose_num_partitions(df), *keys)


@dataclass(frozen=True)
class HotKeys:
    """The hashes of skewed keys and the number of salt buckets to split each key into."""

    hashes: tuple[int, ...] = ()
    pieces: int = 1
    paired: bool = False

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], size: str | None = None
    ) -> HotKeys:
        """Find keys whose row count exceeds both ``MIN_HOT_ROWS`` and half an average partition.

        This scans ``df`` up to three times. If it holds pre-aggregated counts per key, pass the
        count column's name as ``size``; the counts are scanned only once.
        """
        if size:
            key_counts, total_rows = _collect_top_counts(df, keys, size)
        else:
            key_counts, total_rows = _count_top_keys(df, keys, MIN_HOT_ROWS), None
        if not key_counts:
            return cls()
        threshold = max(
            MIN_HOT_ROWS, (total_rows or df.count()) / (2 * shuffle_partitions(df))
        )
        hashes = tuple(key for key, count in key_counts.items() if count > threshold)
        return cls(hashes, math.ceil(max(key_counts.values()) / threshold))

    @classmethod
    def find_paired(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Find the keys to salt across all shuffle partitions in a many-to-many join."""
        hashes = tuple(_count_top_keys(df, keys, MIN_HOT_PAIRED_ROWS))
        return cls(hashes, shuffle_partitions(df), paired=True)

    def join_columns(self, keys: Sequence[str]) -> list[str]:
        return [*keys, SALT] if self.hashes else list(keys)

    def split(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Salt hot-key rows by content hash, so that task retries are deterministic."""
        if not self.hashes:
            return df
        # Spark can't hash map types, even when they are nested.
        hashable_cols = [column for column, dtype in df.dtypes if "map<" not in dtype]
        return df.withColumn(
            SALT, F.pmod(F.hash(*hashable_cols), self._pieces_of(keys))
        )

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate hot-key rows once per salt bucket."""
        if not self.hashes:
            return df
        replicated_df = df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._pieces_of(keys) - 1))
        )
        # Size estimates ignore replication, so Spark would collect this on the driver to broadcast.
        return replicated_df.hint("merge") if self.paired else replicated_df

    def is_hot(self, keys: Sequence[str]) -> Column:
        return F.xxhash64(*keys).isin(list(self.hashes))

    def _pieces_of(self, keys: Sequence[str]) -> Column:
        return F.when(self.is_hot(keys), self.pieces).otherwise(1)


def _count_top_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> dict[int, int]:
    """Return top row counts by key hash, capped at two keys per partition as no more can be hot."""
    hashes_df, bucket = df.select(F.xxhash64(*keys).alias("key")), F.pmod(
        "key", F.lit(KEY_BUCKETS)
    )
    is_large = F.col("count") > threshold
    large_buckets = [
        bucket_id
        for bucket_id, _ in hashes_df.groupBy(bucket).count().filter(is_large).collect()
    ]
    if not large_buckets:
        return {}
    if len(large_buckets) < KEY_BUCKETS // 16:
        hashes_df = hashes_df.filter(bucket.isin(large_buckets))
    counts_df = hashes_df.groupBy("key").count().filter(is_large)
    return dict(counts_df.orderBy(F.desc("count")).take(2 * shuffle_partitions(df)))


def _collect_top_counts(
    counts: DataFrame, keys: Sequence[str], size: str
) -> tuple[dict[int, int], int]:
    """Like ``_count_top_keys``, but for pre-aggregated counts; also return the total row count."""
    large_key = F.when(F.col(size) > MIN_HOT_ROWS, F.xxhash64(*keys)).alias("key")
    rollup_df = (
        counts.select(large_key, size).rollup("key").agg(F.sum(size).alias("rows"))
    )
    # Two rows have a null key: the subtotal of small keys, and the grand total, which sorts first.
    top_rows = rollup_df.orderBy(F.desc("rows")).take(
        2 * shuffle_partitions(counts) + 2
    )
    key_counts = {key: count for key, count in top_rows if key is not None}
    return key_counts, top_rows[0].rows if top_rows else 0


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a table with many distinct rows per key to one with few, salting the hot keys.

    ``how`` must be inner, left, semi or anti. Unless ``hot`` is given, the join keys of
    ``skewed_df`` are scanned eagerly to detect hot keys, so it should be cheap to read.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would return the copies made for salting")
    keys = [on] if isinstance(on, str) else list(on)
    hot = hot or HotKeys.find(skewed_df, keys)
    joined_df = hot.split(skewed_df, keys).join(
        hot.replicate(lookup_df, keys), hot.join_columns(keys), how
    )
    return joined_df.drop(SALT)
