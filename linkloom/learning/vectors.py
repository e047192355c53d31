"""Low-dimensional node embeddings that place linked pages close together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.chance import uniform
from linkloom.operators.network import EdgeLayout, Network, add_self_loops
from linkloom.operators.ranking import validate_settings
from linkloom.runtime.scratch import freeing_shuffles

# Propagate only this many dimensions per pass to limit the shuffle files that exist at once.
AXES_PER_PASS = 8


def compute_page_embeddings(
    pairs: DataFrame, dimensions: int = 32, iterations: int = 4, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each node.

    Uses iterative random projection (Chen et al., 2019): vectors are initialized randomly, and each
    iteration replaces a vector with the normalized sum of itself and its neighbours. Nodes are
    weighted by the inverse square root of their degree so that hubs don't dominate the embeddings.
    """
    validate_settings(iterations)
    if dimensions < 1:
        raise ValueError(f"dimensions must be at least 1, got {dimensions}")
    axes = [f"x{axis}" for axis in range(dimensions)]
    axis_groups = [
        axes[start : start + AXES_PER_PASS]
        for start in range(0, dimensions, AXES_PER_PASS)
    ]
    with freeing_shuffles(pairs.sparkSession), Network.from_pairs(pairs) as network:
        scratch = network.scratch
        layout = network.moves(add_self_loops(network.neighbours(), network.nodes))
        parts = [
            network.nodes.select("id", *(_random_component(x, seed) for x in group))
            for group in axis_groups
        ]
        sums, norms = [None] * len(axis_groups), None
        for _ in range(iterations):
            sums = [
                scratch.save(_sum_neighbour_vectors(layout, part), replacing=previous)
                for part, previous in zip(parts, sums)
            ]
            norms = scratch.save(_compute_norms(sums), replacing=norms)
            parts = [_normalize_vectors(part, norms) for part in sums]
        full_vectors = reduce(lambda left, right: left.join(right, "id"), sums)
        embeddings = network.titled(_normalize_vectors(full_vectors, norms))
        return scratch.keep(
            embeddings.select("title", F.array(*axes).alias("embedding"))
        )


def _random_component(axis: str, seed: int) -> Column:
    return (uniform("id", F.lit(axis), F.lit(seed)) - 0.5).alias(axis)


def _sum_neighbour_vectors(layout: EdgeLayout, vectors: DataFrame) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum(sqrt(share) * {axis}) AS {axis}") for axis in vectors.columns[1:]
    )
    return layout.send(vectors).groupBy("id").agg(*sum_exprs)


def _compute_norms(parts: list[DataFrame]) -> DataFrame:
    """Compute the L2 norm (``length``) of vectors whose dimensions are split across ``parts``."""
    partial_squared_norms = (
        part.selectExpr(
            "id", " + ".join(f"{axis} * {axis}" for axis in part.columns[1:])
        )
        for part in parts
    )
    combined = reduce(DataFrame.union, partial_squared_norms).toDF("id", "squares")
    return combined.groupBy("id").agg(F.sqrt(F.sum("squares")).alias("length"))


def _normalize_vectors(vectors: DataFrame, norms: DataFrame) -> DataFrame:
    normalized_exprs = (f"{axis} / length AS {axis}" for axis in vectors.columns[1:])
    return vectors.join(norms.hint("merge"), "id").selectExpr("id", *normalized_exprs)
