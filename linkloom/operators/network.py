"""A graph with numeric node ids in place of titles, partitioned for iterative algorithms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import (
    drop_incomplete_pairs,
    graph_edges,
    graph_nodes,
    dedupe_graph_records,
)
from linkloom.runtime.scratch import Scratch
from linkloom.runtime.skew import (
    SALT,
    HotKeys,
    choose_num_partitions,
    salted_join,
    shuffle_partitions,
)

# Among a hundred billion titles, about 540 are expected to have a 64-bit hash collision.
MAX_CLASHING_TITLES = 10_000


def name_hash(*name: Column | str) -> Column:
    return F.xxhash64(*name)


@dataclass(frozen=True)
class NodeIds:
    """Maps each title to a unique id without a join, and therefore without skew.

    The id is the title's hash. The few titles with hash collisions are listed in ``rehashed`` and
    hashed again, salted with their position in that list.
    """

    by: tuple[str, ...] = ()
    rehashed: tuple[str, ...] = ()

    def of(self, title: str) -> Column:
        base_hash = name_hash(*self.by, title)
        if not self.rehashed:
            return base_hash
        position = F.array_position(F.lit(list(self.rehashed)), F.col(title))
        salted_hash = F.xxhash64(*self.by, title, position)
        return F.when(F.col(title).isin(*self.rehashed), salted_hash).otherwise(
            base_hash
        )

    @classmethod
    def assign(cls, nodes: DataFrame, by: Sequence[str] = ()) -> NodeIds:
        """Assign ids for a table with one row per node, rehashing until they are unique."""
        ids = cls(tuple(by))
        while collisions := ids._clashing_titles(nodes):
            ids = cls(ids.by, (*collisions, *ids.rehashed))
            if len(ids.rehashed) > MAX_CLASHING_TITLES:
                raise RuntimeError("too many titles share a hash to number this graph")
        return ids

    def _clashing_titles(self, nodes: DataFrame) -> list[str]:
        hashed = nodes.select(self.of("title").alias("id"), "title")
        duplicate_ids = hashed.groupBy("id").count().filter("count > 1")
        if duplicate_ids.isEmpty():
            return []
        collisions = hashed.join(duplicate_ids, "id", "semi").take(
            MAX_CLASHING_TITLES + 1
        )
        return sorted(node.title for node in collisions)


class EdgeLayout:
    """Edges partitioned, sorted and cached once by ``src``, for repeated joins with node values.

    Each join then shuffles only the values. The edges of a hot source are salted across several
    partitions, and only that source's values are replicated to each.
    """

    def __init__(self, edges: DataFrame, scratch: Scratch, hot: HotKeys | None = None):
        self._hot = hot or HotKeys.find(edges, ["src"])
        self._on = self._hot.join_columns(["src"])
        self._partitions = choose_num_partitions(edges)
        partitioned = self._hot.split(edges, ["src"]).repartition(
            self._partitions, *self._on
        )
        self._edges = scratch.cache(partitioned.sortWithinPartitions(*self._on))

    def send(self, values: DataFrame) -> DataFrame:
        """Send each row of ``values`` along the outgoing edges of its ``id``.

        In the result ``id`` is the receiver and ``src`` the sender; edge columns are preserved.
        """
        messages = self._hot.replicate(values.withColumnRenamed("id", "src"), ["src"])
        if self._partitions != shuffle_partitions(values):
            # Otherwise Spark would reshuffle the edges to match the values' partitioning.
            messages = messages.repartition(self._partitions, *self._on)
        joined = self._edges.join(messages.hint("merge"), self._on)
        return joined.drop(SALT).withColumnRenamed("dst", "id")


@dataclass(frozen=True)
class Network:
    """Saved ``nodes(id, title, ...)`` and ``edges(src, dst, ...)`` with the job's scratch space."""

    nodes: DataFrame
    edges: DataFrame
    scratch: Scratch

    @classmethod
    @contextmanager
    def from_pairs(cls, pairs: DataFrame, save_edges: bool = True) -> Iterator[Network]:
        """Build a network from a link table's distinct links, counting occurrences as ``mentions``.

        Jobs that read the edges only once can disable ``save_edges``.
        """
        pairs = drop_incomplete_pairs(pairs)
        with Scratch(pairs.sparkSession) as scratch:
            endpoints = pairs.select(F.explode(F.array("src", "dst")).alias("title"))
            nodes = scratch.save(endpoints.distinct())
            ids = NodeIds.assign(nodes)
            grouped = pairs.groupBy(
                ids.of("src").alias("src"), ids.of("dst").alias("dst")
            )
            edges = grouped.agg(F.count("*").alias("mentions"))
            if save_edges:
                edges = scratch.save(edges)
            yield cls(nodes.withColumn("id", ids.of("title")), edges, scratch)

    @classmethod
    @contextmanager
    def from_graph(cls, graph: DataFrame, by: Sequence[str] = ()) -> Iterator[Network]:
        """Build a network from a graph, weighting each edge by its ``share`` of the source's rank.

        Nodes have the columns of ``graph_nodes``. Each ``by`` group becomes a disjoint subgraph of
        one network, so a large group is partitioned like any other data. If a title has duplicate
        records, all contribute to ``inbound`` but only one contributes edges.
        """
        with Scratch(graph.sparkSession) as scratch:
            graph = scratch.save(graph)
            nodes = scratch.save(graph_nodes(graph, by))
            ids = NodeIds.assign(nodes, by)
            if not nodes.filter("records > 1").isEmpty():
                graph = scratch.save(dedupe_graph_records(graph, by), replacing=graph)
            edges = graph_edges(graph, by).select(
                ids.of("src").alias("src"),
                ids.of("dst").alias("dst"),
                (1 / F.col("out_degree")).alias("share"),
            )
            yield cls(nodes.withColumn("id", ids.of("title")), edges, scratch)

    def layout(self, edges: DataFrame) -> EdgeLayout:
        return EdgeLayout(edges, self.scratch)

    def moves(
        self, edges: DataFrame | None = None, weight: Column | None = None
    ) -> EdgeLayout:
        """Build a layout of ``edges``, or the network's own, with normalized ``share`` weights."""
        edges = self.edges if edges is None else edges
        hot = HotKeys.find(edges, ["src"])
        return EdgeLayout(normalize_edge_weights(edges, weight, hot), self.scratch, hot)

    def constant(self, *columns: str, value: float = 1.0) -> DataFrame:
        """Return every node's ``id`` with each of ``columns`` set to ``value``."""
        return self.nodes.select(
            "id", *(F.lit(value).alias(column) for column in columns)
        )

    def links_between_pages(self) -> DataFrame:
        """Return the edges, excluding self-loops."""
        return self.edges.select("src", "dst").filter("src <> dst")

    def neighbours(self) -> DataFrame:
        """Save and return the distinct symmetrized edges, excluding self-loops."""
        return self.scratch.save(
            symmetrize_edges(self.links_between_pages()).distinct()
        )

    def couples(self) -> DataFrame:
        """Save and return one original edge per pair of adjacent nodes, excluding self-loops."""
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        links = self.links_between_pages().select(
            *endpoints, F.expr("src < dst AS rising")
        )
        undirected_edges = links.groupBy("src", "dst").agg(
            F.bool_or("rising").alias("rising")
        )
        return self.scratch.save(orient_edges(undirected_edges, F.col("rising")))

    def identify(self, df: DataFrame) -> DataFrame:
        """Replace ``title`` with ``id``, dropping rows that match no node."""
        return df.join(self.nodes.select("title", "id"), "title").drop("title")

    def entry_pages(self, topic_pages: DataFrame) -> DataFrame:
        """Return distinct ``topic, id`` rows for the topic pages that exist in the network."""
        return self.identify(topic_pages.select("topic", "title").dropna().distinct())

    def titled(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``title`` by joining on ``id``; a left join keeps nodes missing from ``values``."""
        return self.nodes.select("id", "title").join(values, "id", how)

    def with_title(
        self,
        df: DataFrame,
        id_column: str,
        title_column: str,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Look up titles for a potentially skewed id column, using a salted join."""
        titles = self.nodes.select(
            F.col("id").alias(id_column), F.col("title").alias(title_column)
        )
        return salted_join(df, titles, id_column, hot=hot)

    def name_groups(
        self, members: DataFrame, name: str, group_attrs: DataFrame | None = None
    ) -> DataFrame:
        """Return each ``title`` with its ``label`` group's minimum title, size and attributes."""
        members = self.scratch.save(self.titled(members))
        groups = members.groupBy("label").agg(
            F.min("title").alias(name), F.count("*").alias(f"{name}_size")
        )
        if group_attrs is not None:
            groups = groups.join(group_attrs, "label", "left")
        return salted_join(members, groups, "label").drop("label", "id")


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def orient_edges(
    edges: DataFrame, is_forward: Column, *kept: Column | str
) -> DataFrame:
    """Select ``src``, ``dst`` and ``kept``, swapping the endpoints unless ``is_forward``."""
    src, dst = F.col("src"), F.col("dst")
    return edges.select(
        F.when(is_forward, src).otherwise(dst).alias("src"),
        F.when(is_forward, dst).otherwise(src).alias("dst"),
        *kept,
    )


def symmetrize_edges(edges: DataFrame, direction_col: str | None = None) -> DataFrame:
    """Return each edge and its reverse. The optional ``direction_col`` is true for the original."""
    is_forward = F.col("_forward")
    extra_cols = [
        F.col(column) for column in edges.columns if column not in ("src", "dst")
    ]
    if direction_col:
        extra_cols.append(is_forward.alias(direction_col))
    exploded = edges.withColumn("_forward", F.explode(F.lit([True, False])))
    return orient_edges(exploded, is_forward, *extra_cols)


def add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add an edge from each ``id`` to itself, with nulls in the other edge columns.

    A node then receives its own state along with its messages, so a step reads the state only
    once and several steps can share one query plan.
    """
    return edges.unionByName(
        nodes.selectExpr("id AS src", "id AS dst"), allowMissingColumns=True
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree of each source node as ``id, degree``."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


def join_endpoint_values(
    edges: DataFrame, values: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add each column ``c`` of ``values`` (one row per ``id``) as ``src_c`` and ``dst_c``."""
    hot = hot or HotKeys.find(
        edges.select(F.explode(F.array("src", "dst")).alias("id")), ["id"]
    )
    for endpoint in ("src", "dst"):
        names = [
            endpoint if column == "id" else f"{endpoint}_{column}"
            for column in values.columns
        ]
        edges = salted_join(edges, values.toDF(*names), endpoint, hot=hot)
    return edges


def relabel_members(members: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap labels using an ``id, label`` (old, new) table, leaving unmatched labels unchanged."""
    joined = salted_join(
        members, label_mapping.toDF("label", "merged"), "label", "left"
    )
    return joined.select("id", F.coalesce("merged", "label").alias("label"))


def normalize_edge_weights(
    edges: DataFrame, weight: Column | None = None, hot: HotKeys | None = None
) -> DataFrame:
    """Compute each edge's ``share`` of its source's total weight; weights default to 1."""
    weighted = edges.select(
        "src", "dst", (F.lit(1) if weight is None else weight).alias("weight")
    )
    totals = weighted.groupBy("src").agg(F.sum("weight").alias("total"))
    joined = salted_join(weighted, totals, "src", hot=hot)
    return joined.selectExpr("src", "dst", "weight / total AS share")
