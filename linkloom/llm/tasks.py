"""Run NumPy code on size-bounded batches in Spark tasks, and manage intermediate tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.ragged import lengths_to_bounds, run_starts
from linkloom.runtime.scratch import Scratch

# Intermediate arrays are about 50x the size of the input text, so this determines worker memory.
BATCH_BYTES = 1 << 20
# Vectors aggregated across tasks are split into this many chunks and summed in parallel.
NUM_SUM_CHUNKS = 64
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
Texts = Iterator[pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def batch_udf(func: Callable, schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that iterates over all batches of a task."""
    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since Spark copies batches off-heap."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * BATCH_BYTES)


def map_texts(
    text: Column | str, func: Callable[[Texts], Texts], schema: str
) -> Column:
    """Compute a column by passing each task's sanitized texts to ``func`` in small batches."""

    def apply_in_batches(batches: Texts) -> Texts:
        return func(
            texts[row_slice] for texts in batches for row_slice in slice_by_bytes(texts)
        )

    return batch_udf(apply_in_batches, schema)(sanitize_text(text))


def slice_by_bytes(payload: pa.Array) -> list[slice]:
    """Split an array into slices of about ``BATCH_BYTES``. Oversized rows are never split."""
    split_points = run_starts(_byte_bounds(payload)[:-1] // BATCH_BYTES)
    return [slice(start, end) for start, end in pairwise([*split_points, len(payload)])]


def rebatch_by_bytes(batches: Batches, payload_col: str) -> Batches:
    """Split batches so that ``payload_col`` holds about ``BATCH_BYTES`` in each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[payload_col])
    )


def rebatch_by_key(batches: Batches, key_col: str, payload_col: str) -> Batches:
    """Like ``rebatch_by_bytes``, but never splits a key. Input must be sorted by ``key_col``."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        group_starts = run_starts(combined[key_col].to_numpy(zero_copy_only=False))
        split_points = group_starts[
            run_starts(_byte_bounds(combined[payload_col])[group_starts] // BATCH_BYTES)
        ]
        yield from (combined[start:end] for start, end in pairwise(split_points))
        carryover = [combined[split_points[-1] :]]
    yield from carryover


def _byte_bounds(payload: pa.Array) -> np.ndarray:
    if pa.types.is_list(payload.type):
        return (
            lengths_to_bounds(payload.value_lengths().fill_null(0))
            * payload.type.value_type.byte_width
        )
    return lengths_to_bounds(pc.binary_length(payload))


def count_slots(
    texts: DataFrame, get_slots: Callable[[pa.Array], np.ndarray], num_slots: int
) -> np.ndarray:
    """Count how often ``get_slots`` returns each index below ``num_slots`` over column ``text``."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_slots, np.int64)
        for batch in rebatch_by_bytes(batches, "text"):
            np.add.at(counts, get_slots(batch["text"]), 1)
        if counts.any():
            yield _build_counts_batch(
                dict(enumerate(np.array_split(counts, NUM_SUM_CHUNKS)))
            )

    def merge_counts(batches: Batches) -> Batches:
        sums = defaultdict(int)
        for batch in batches:
            for chunk_id, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
                sums[chunk_id] += np.frombuffer(counts.as_buffer(), np.int64)
        if sums:
            yield _build_counts_batch(sums)

    schema = "piece BIGINT, counts BINARY"
    partial_counts_df = texts.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition, schema
    )
    chunks = sorted(
        partial_counts_df.repartition("piece")
        .mapInArrow(merge_counts, schema)
        .collect()
    )
    return np.frombuffer(
        b"".join(row.counts for row in chunks) or bytes(8 * num_slots), np.int64
    )


def _build_counts_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = [chunk.tobytes() for chunk in chunks.values()]
    return pa.record_batch({"piece": list(chunks), "counts": counts})


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a ``Scratch`` whose shuffle files are deleted as soon as each table is written.

    The tables are durable, so those files are never read again. Peak shuffle disk usage is then
    that of the largest step rather than the sum of all steps.
    """
    _limit_arrow_batch_size(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
