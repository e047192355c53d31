"""Connected components of a sparse edge list, such as links between near-duplicates."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.tasks import Batches
from linkloom.runtime.scratch import Scratch

LINKS_PER_BLOCK = 500_000


def label_groups(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` in ``src`` or ``dst`` with its component's minimum node id as ``label``.

    Blocks of edges are labelled in parallel. When blocks assign a node different labels, the
    conflicting labels form a smaller graph that is solved recursively. Partitioning by edge rather
    than by node avoids skew from high-degree nodes.
    """
    n_blocks = math.ceil(links.count() / LINKS_PER_BLOCK)
    partitioned = links.repartitionByRange(max(1, n_blocks), "src", "dst")
    local_labels = scratch.save(
        partitioned.mapInArrow(_label_block, "node BIGINT, label BIGINT")
    )
    if n_blocks <= 1:
        return local_labels
    min_labels = scratch.save(
        local_labels.groupBy("node").agg(F.min("label").alias("dst"))
    )
    conflicts = (
        local_labels.withColumnRenamed("label", "src")
        .join(min_labels, "node")
        .filter("src <> dst")
    )
    conflicts = scratch.save(
        conflicts.select("src", "dst").distinct(), replacing=local_labels
    )
    resolved = min_labels.join(
        label_groups(conflicts, scratch).toDF("dst", "label"), "dst", "left"
    )
    labels = resolved.select("node", F.coalesce("label", "dst").alias("label"))
    return scratch.save(labels, replacing=min_labels)


def _label_block(batches: Batches) -> Batches:
    """Run union-find, attaching each root to its smallest adjacent root until convergence."""
    edge_arrays = [np.column_stack([batch["src"], batch["dst"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
