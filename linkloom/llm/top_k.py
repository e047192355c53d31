"""Exact top-k inner product search, using the threshold algorithm of Fagin, Lotem and Naor.

Vectors and queries are hash-partitioned into blocks of bounded size. A task searches one vector
block for one query block and emits only the top ``k`` per query. Nothing is broadcast.
"""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.ragged import flatten_lists, owners
from linkloom.runtime.ordering import first_per_group
from linkloom.runtime.skew import shuffle_partitions

# Target number of components per vector block and per query block.
VECTOR_BLOCK = 1 << 20
QUERY_BLOCK = 1 << 18
# The scan depth in the sorted lists grows by this factor each round.
DEEPENING = 4
# Components and returned scores are 64-bit integers in [-LONG_LIMIT, LONG_LIMIT).
LONG_LIMIT = 1 << 63
# Score with arbitrary-precision integers when the product of two vectors' norms reaches this.
WIDE_FROM = 2.0**62
SCORE_OVERFLOW = "query %s has a score beyond 64 bits among its best; lower the scale"


def quantize_vectors(
    df: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Quantise embeddings to integers ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. A finite
    component that overflows 64 bits raises an error; use a smaller ``scale`` to avoid it.
    """
    error_message = F.format_string(
        "vector %s has a component beyond 64 bits; lower the scale", id_col
    )

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= -float(LONG_LIMIT)) & (scaled < float(LONG_LIMIT))
        return F.when(in_range, F.floor(scaled)).otherwise(F.raise_error(error_message))

    is_finite = F.forall(embedding_col, lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = df.filter(F.col(id_col).isNotNull() & is_finite)
    vector = F.transform(embedding_col, quantize)
    return valid_df.select(
        F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantize_vectors``. Ties go to the smaller id, and a
    query never matches its own id. If there are fewer than ``k`` candidates, all are returned; a
    query with none produces no rows. Shorter vectors are zero-padded. Duplicate vectors are
    separate candidates, duplicate queries count once, and different queries with the same id share
    one ranking. Scores are exact for vectors of any length; a top-``k`` score that overflows 64
    bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = vectors.select("vec_id", "vector")
    queries = queries.select("vec_id", "vector").distinct()
    # Collapse duplicates into one row with a count, so that they can't skew a block.
    deduped_df = vectors.groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))
    num_vector_blocks = _blocks(vectors, VECTOR_BLOCK)
    num_query_blocks = _blocks(queries, QUERY_BLOCK)
    num_partitions = min(
        num_vector_blocks * num_query_blocks, shuffle_partitions(vectors)
    )

    def group_by_cell(df: DataFrame, vector_block: Column, query_block: Column):
        bucketed_df = df.select(
            "*", vector_block.alias("block"), query_block.alias("batch")
        )
        cell = (F.col("block") * num_query_blocks + F.col("batch")).cast("long")
        return (
            bucketed_df.withColumn("cell", cell)
            .repartition(num_partitions, "cell")
            .groupBy("cell")
        )

    def search(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        return _search_cell(query_batch, block, k)

    candidates_df = (
        group_by_cell(
            queries, _explode_blocks(num_vector_blocks), _assign_block(num_query_blocks)
        )
        .cogroup(
            group_by_cell(
                deduped_df,
                _assign_block(num_vector_blocks),
                _explode_blocks(num_query_blocks),
            )
        )
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    top_k_df = first_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    overflow_error = F.raise_error(F.format_string(SCORE_OVERFLOW, "query_id"))
    score = F.coalesce("score", overflow_error).alias("score")
    return top_k_df.select("query_id", F.col("position").alias("rank"), "vec_id", score)


def _blocks(df: DataFrame, size: int) -> int:
    num_rows, max_dimensions = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(num_rows * (max_dimensions or 1) / size))


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_cell(query_batch: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches within one vector block.

    Scores below the 64-bit range become null and sort last, since other blocks may outrank them.
    """
    results = [np.empty((3, 0), np.int64)]
    underflow_masks = [np.empty(0, bool)]
    if len(query_batch) and len(block):
        matrix = _to_padded_matrix(
            pa.concat_arrays([*query_batch["vector"].chunks, *block["vector"].chunks])
        )
        ids = block["vec_id"].to_numpy()
        copies = np.minimum(block["copies"].to_numpy(), k)
        index = SortedLists(ids, matrix[len(query_batch) :])
        for query_id, query in zip(query_batch["vec_id"].to_pylist(), matrix):
            rows, scores, _ = index.search(query, k, query_id)
            rows, scores = (
                np.repeat(values, copies[rows])[:k] for values in (rows, scores)
            )
            if np.any(scores >= LONG_LIMIT):
                raise OverflowError(SCORE_OVERFLOW % query_id)
            underflow_masks.append(scores < -LONG_LIMIT)
            scores = np.where(underflow_masks[-1], 0, scores).astype(np.int64)
            results.append(np.stack([np.full(len(rows), query_id), ids[rows], scores]))
    query_ids, vec_ids, scores = np.hstack(results)
    scores = pa.array(scores, mask=np.concatenate(underflow_masks))
    return pa.table([query_ids, vec_ids, scores], ["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    values, bounds = flatten_lists(vectors)
    row_ids = owners(bounds)
    matrix = np.zeros((len(vectors), np.diff(bounds).max(initial=1)), np.int64)
    matrix[row_ids, np.arange(len(values)) - bounds[row_ids]] = values
    return matrix


class SortedLists:
    """Index over a vector block, storing the ascending and descending row order per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._longest = np.linalg.norm(vectors, axis=1).max(initial=0)
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` row indices, their scores, and the number of rows scored.

        Each list is scanned from the end that contributes most to the score, and each new row is
        scored in full. The last values read give an upper bound on any unseen row's score, so the
        search stops once that bound is below the ``k``-th score. The comparison is strict because
        an equal score could still win the tie-break on id.
        """
        dimensions = np.arange(len(query))
        directions = (query > 0).astype(np.intp)
        if np.linalg.norm(query) * self._longest >= WIDE_FROM:
            query = query.astype(object)
        seen = self._ids == exclude_id
        top_rows = np.empty(0, np.intp)
        scores = np.empty(0, np.int64)
        depth = num_scored = 0
        while not seen.all():
            next_depth = max(k, DEEPENING * depth)
            scanned_rows = self._lists[directions, dimensions, depth:next_depth]
            depth = next_depth
            seen_before = seen.copy()
            seen[scanned_rows] = True
            new_rows = np.flatnonzero(seen & ~seen_before)
            num_scored += len(new_rows)
            top_rows = np.concatenate([top_rows, new_rows])
            scores = np.concatenate(
                [scores, self._vectors.take(new_rows, axis=0) @ query]
            )
            top_rows, scores = self._highest(top_rows, scores, k)
            frontier = self._vectors[scanned_rows[:, -1], dimensions]
            if (
                len(top_rows) == k
                and sum(map(mul, query.tolist(), frontier.tolist())) < scores[-1]
            ):
                break
        return top_rows, scores, num_scored

    def _highest(self, rows: np.ndarray, scores: np.ndarray, k: int):
        if len(rows) > k:
            top_mask = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[top_mask], scores[top_mask]
        order = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[order], scores[order]
