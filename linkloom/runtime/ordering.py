"""Ordered row numbering that avoids shuffling a whole table or large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import HotKeys

Order = Sequence[Column | str]


def first_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows per group with a 1-based ``position``.

    Spark also applies the limit map-side, so a hot group shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def with_position(
    rows: DataFrame, order: Order, by: Sequence[str] = (), size: str | None = None
) -> DataFrame:
    """Add ``position``, the 1-based row number in ``order``, per ``by`` group or globally.

    ``size`` optionally names an extra column for the group's row count. Regular groups are
    numbered with a window function; hot groups and ungrouped tables use a distributed sort.
    """
    if by:
        rows = materialize(rows)
        hot_keys = HotKeys.find(rows, by)
        numbered_df = _number_by_window(rows.filter(~hot_keys.is_hot(by)), order, by)
        if hot_keys.hashes:
            numbered_df = numbered_df.union(
                _number_by_ranges(rows.filter(hot_keys.is_hot(by)), order, by)
            )
    else:
        numbered_df = _number_by_ranges(
            rows.withColumn("_all", F.lit(0)), order, ["_all"]
        )
    size_cols = [F.col("_size").alias(size)] if size else []
    return numbered_df.select(*rows.columns, "position", *size_cols)


def with_running_total(rows: DataFrame, order: Order, value_col: str) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``value_col`` in ``order``, and its ``total``.

    Range partitions are summed in parallel, and only one row per shuffle partition is broadcast.
    ``order`` must have no ties.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_sums_df = partitioned_df.groupBy("_range").agg(
        F.sum(value_col).alias("amount")
    )
    global_window = Window.partitionBy(F.col("_range") >= 0)
    offset = F.sum("amount").over(global_window.orderBy("_range")) - F.col("amount")
    offsets_df = partition_sums_df.select(
        "_range",
        offset.alias("_shift"),
        F.sum("amount").over(global_window).alias("total"),
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order)
    ) - F.col(value_col)
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.select(
        *rows.columns, (F.col("_shift") + local_sum).alias("before"), "total"
    )


def _number_by_window(rows: DataFrame, order: Order, by: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*by)
    position = F.row_number().over(group_window.orderBy(*order)).cast("long")
    return rows.withColumns(
        {"position": position, "_size": F.count("*").over(group_window)}
    )


def _number_by_ranges(rows: DataFrame, order: Order, by: Sequence[str]) -> DataFrame:
    """Number rows within sorted range partitions, offset by the group's rows in earlier partitions.

    A segment is a group's rows within one partition. With at most two hot groups per shuffle
    partition there are at most three segments per partition, which bounds the broadcast size.
    """
    numbered_df = materialize(
        rows.orderBy(*by, *order).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    segments_df = numbered_df.groupBy(*by, "_range").agg(
        F.min("_row").alias("first_row"), F.count("*").alias("length")
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("length").over(group_window.orderBy("_range")) - F.col(
        "length"
    )
    offsets_df = segments_df.select(
        *by,
        "_range",
        (preceding_count - F.col("first_row")).alias("_shift"),
        F.sum("length").over(group_window).alias("_size"),
    )
    joined_df = numbered_df.join(F.broadcast(offsets_df), [*by, "_range"])
    return joined_df.select(
        *rows.columns, F.expr("_row + _shift + 1 AS position"), "_size"
    )
