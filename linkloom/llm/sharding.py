"""Sharding along a Hilbert curve, so that a filter on any of several columns skips most files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from linkloom.functions.arrays import computed_once
from linkloom.llm.rows import packed, unpacked
from linkloom.runtime.ordering import with_running_total
from linkloom.runtime.scratch import Scratch
from linkloom.runtime.skew import shuffle_partitions

# Per-row overhead added to ``size``, so that many empty rows can't skew a partition.
ROW_BYTES = 64


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_break_col: str = "doc_id",
    bits: int = 8,
    size: Column | str | None = None,
) -> DataFrame:
    """Add zero-based ``curve`` (Hilbert index), ``shard`` and ``slot`` (row number in the shard).

    Each dimension is quantised into ``2 ** bits`` cells by exact row counts, so any orderable type
    works and a hot value occupies one cell. Rows are ordered by curve index and ``tie_break_col``,
    then split into shards whose row counts differ by at most one. Only keys are sorted to find the
    boundaries; full rows are shuffled once, and a hot cell can span multiple tasks and shards.

    ``size`` estimates each row's size in bytes. Large rows cluster on the curve, so passing it
    balances tasks by bytes instead of row count. It doesn't affect the result, and null or negative
    sizes count as 0.

    Nulls sort first. Rows that tie on all keys, such as duplicates, get consecutive slots. With
    fewer rows than shards, some shards are empty. Text content is not inspected.
    """
    if num_shards < 1 or bits < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "sharding needs a shard, and between 1 and 63 bits over all dimensions"
        )
    coordinates = []
    for name in dimensions:
        value = F.struct(F.col(name).alias("value"))
        quantiles = _compute_weighted_ranges(
            docs.select(value.alias("key"), F.lit(1).alias("weight")), 2**bits
        )
        coordinates.append(
            _lookup_by_index(
                [row.run for row in quantiles], _find_range_index(value, quantiles)
            )
        )
    key = F.struct(
        hilbert_index(coordinates, bits).alias("curve"),
        F.col(tie_break_col).alias("tie"),
    )
    payload_bytes = (
        F.lit(0) if size is None else F.greatest(size, F.lit(0)).cast("long")
    )
    keyed_df = packed(
        docs,
        computed_once(key).alias("key"),
        (ROW_BYTES + payload_bytes).alias("weight"),
    )

    ranges = _compute_weighted_ranges(keyed_df, shuffle_partitions(docs))
    *range_offsets, total_rows = accumulate((row.rows for row in ranges), initial=0)
    bucketed_df = keyed_df.withColumn("range", _find_range_index(F.col("key"), ranges))
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key.curve", "key.tie"))
        - 1
    )
    sharded_df = (
        bucketed_df.repartitionById(max(1, len(ranges)), "range")
        .withColumn(
            "position", _lookup_by_index(range_offsets, F.col("range")) + index_in_range
        )
        .withColumn(
            "shard", F.expr(f"position * {num_shards} DIV {max(1, total_rows)}")
        )
    )
    slot = F.expr(
        f"position - (shard * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    return unpacked(
        sharded_df,
        {
            "curve": F.col("key.curve"),
            "shard": F.col("shard").cast("int"),
            "slot": slot,
        },
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write a new Parquet dataset, partitioned by shard and in curve order, and read it back."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates have ``bits`` bits each.

    Uses Skilling's transform ("Programming the Hilbert curve", 2004). From the most significant bit
    down, each axis appends a Gray-decoded bit to the index, and then inverts the first axis or
    swaps with it in the remaining bits.
    """
    axes = [f"axis{axis_index}" for axis_index in range(len(coordinates))]

    def build_state(index: Column, point: Sequence[Column]) -> Column:
        fields = zip((index, *point), ("index", *axes))
        return F.struct(*(value.cast("long").alias(name) for value, name in fields))

    def apply_step(state: Column, step: Column) -> Column:
        # Processed bits are never read again, so it is safe to invert or swap whole values.
        next_state = state
        for axis_index, axis in enumerate(axes):
            inverted = [state[name] for name in axes]
            swapped = [state[name] for name in axes]
            inverted[0] = F.bitwise_not(inverted[0])
            swapped[0], swapped[axis_index] = swapped[axis_index], swapped[0]
            last_bit = state["index"].bitwiseAND(1)
            updated = F.when(
                F.getbit(state[axis], step["level"]) == 1,
                build_state(state["index"] * 2 + 1 - last_bit, inverted),
            ).otherwise(build_state(state["index"] * 2 + last_bit, swapped))
            next_state = F.when(step["axis"] == axis_index, updated).otherwise(
                next_state
            )
        return next_state

    levels, axis_indices = zip(*product(reversed(range(bits)), range(len(coordinates))))
    steps = F.arrays_zip(
        F.lit(list(levels)).alias("level"), F.lit(list(axis_indices)).alias("axis")
    )
    return F.aggregate(steps, build_state(F.lit(0), coordinates), apply_step)["index"]


def _compute_weighted_ranges(keys_df: DataFrame, max_ranges: int) -> list[Row]:
    """Split the sorted ``key`` column into at most ``max_ranges`` ranges of similar ``weight``.

    Returns one row per range, with its id (``run``), minimum ``key`` and row count (``rows``).
    """
    key_totals_df = keys_df.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum("weight").alias("weight")
    )
    # Use DECIMAL because corpus bytes times the task count can overflow 64 bits.
    range_id = F.expr(f"CAST(before AS DECIMAL(20)) * {max_ranges} DIV total AS run")
    with Scratch(keys_df.sparkSession):
        cumulative_df = with_running_total(key_totals_df, ["key"], "weight")
        ranges_df = cumulative_df.groupBy(range_id).agg(
            F.min("key").alias("key"), F.sum("rows").alias("rows")
        )
        return sorted(ranges_df.collect(), key=lambda row: row.run)


def _find_range_index(key: Column, ranges: list[Row]) -> Column:
    """Find the index of the range containing ``key`` by binary search."""
    if len(ranges) < 2:
        return F.lit(0)
    key_fields = ranges[0].key.asDict()
    lower_bounds = F.arrays_zip(
        *(F.lit([row.key[name] for row in ranges]).alias(name) for name in key_fields)
    )
    steps = [1 << power for power in reversed(range(len(ranges).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(lower_bounds, index + step) <= key, index + step
        ).otherwise(index),
    )


def _lookup_by_index(values: list[int], index: Column) -> Column:
    return F.get(F.expr(f"array({', '.join(map(str, values or [0]))})"), index).cast(
        "long"
    )
