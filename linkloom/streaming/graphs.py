"""Streaming jobs that incrementally update link graphs and ranks.

These jobs use no Spark streaming state. Each batch is merged by key with the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.ranks import DAMPING, damped
from linkloom.operators.edits import last_edits, valid_edits
from linkloom.operators.graph import extract_article_links
from linkloom.runtime.scratch import materialize
from linkloom.sources.upserts import REMOVED
from linkloom.streaming.job import StreamJob

_PAGE_SCHEMA = "title STRING, edit_id BIGINT, edited_at TIMESTAMP, is_deleted BOOLEAN, links ARRAY<STRING>"


class DumpGraphStream(StreamJob):
    """Builds a link graph per corpus from dump lines that may arrive out of order."""

    input_table = "dump_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._graph = self.table(
            "graph",
            "corpus STRING, title STRING, out_degree INT, links ARRAY<STRING>, line_count BIGINT",
            ["corpus", "title"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_article_links(stream).select("corpus", "title", "links")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        existing_pages = self._graph.look_up(df).drop("out_degree")
        pages = (
            existing_pages.unionByName(df.withColumn("line_count", F.lit(1)))
            .groupBy("corpus", "title")
            .agg(F.min("links").alias("links"), F.sum("line_count").alias("line_count"))
        )
        self._graph.upsert(pages.withColumn("out_degree", F.size("links")), batch_id)

    def result(self) -> DataFrame:
        return self._graph.read()


class LatestPagesStream(StreamJob):
    """Tracks the latest edit per page. Tombstones stop late saves from restoring deleted pages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pages = self.table("pages", _PAGE_SCHEMA, ["title"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_edits(stream).drop("received_at")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self._pages.upsert(
            last_edits(self._pages.look_up(df).unionByName(df)), batch_id
        )

    def result(self) -> DataFrame:
        return self._pages.read().withColumn("out_degree", F.size("links"))


class LiveRanksStream(StreamJob):
    """Maintains each node's in-degree and single-iteration PageRank, starting from a stored graph.

    Each batch retracts the old contributions of its pages and adds the new ones, so only affected
    nodes are rewritten. Contributions are decimals, so retractions cancel exactly.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        graph: DataFrame,
        damping: float = DAMPING,
    ):
        super().__init__(spark, folder)
        self._stored = graph.selectExpr(
            "title",
            "bigint(NULL) AS edit_id",
            "timestamp(NULL) AS edited_at",
            "false AS is_deleted",
            "links",
        )
        self._damping = damping
        self._pages = self.table("pages", _PAGE_SCHEMA, ["title"])
        self._nodes = self.table(
            "ranks",
            "title STRING, pages BIGINT, in_degree BIGINT, inbound DECIMAL(38, 18), rank DOUBLE",
            ["title"],
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Load the stored graph as batch 0 if it is not already loaded, then start the query."""
        self._nodes.upsert(self._summed(_node_deltas(self._stored, 1)), 0)
        self._pages.upsert(self._stored, 0)
        return super().start(stream, every)

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_edits(stream)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ranks before pages: a retry needs the old page state until the ranks commit."""
        edits = materialize(last_edits(df))
        old = materialize(self._pages.look_up(edits))
        new = materialize(last_edits(old.unionByName(edits)))
        deltas = materialize(
            self._summed(_node_deltas(new, 1).union(_node_deltas(old, -1)))
        )
        nodes = self._summed(self._nodes.look_up(deltas).unionByName(deltas))
        self._nodes.upsert(
            nodes.withColumn(REMOVED, F.expr("pages = 0 AND in_degree = 0")), batch_id
        )
        self._pages.upsert(new, batch_id)

    def result(self) -> DataFrame:
        return self._nodes.read().select("title", "in_degree", "rank")

    def _summed(self, contributions: DataFrame) -> DataFrame:
        totals = contributions.groupBy("title").agg(
            F.sum("pages").alias("pages"),
            F.sum("in_degree").alias("in_degree"),
            F.sum("inbound").alias("inbound"),
        )
        return totals.withColumn(
            "rank", damped(F.col("inbound").cast("double"), self._damping)
        )


def _node_deltas(pages: DataFrame, sign: int) -> DataFrame:
    """Return the node contributions of non-deleted pages. A negative ``sign`` retracts them."""
    endpoints = pages.filter("NOT is_deleted").select(
        F.try_divide(F.lit(sign), F.size("links"))
        .cast("decimal(38, 18)")
        .alias("share"),
        F.posexplode(F.concat(F.array("title"), "links")).alias("slot", "title"),
    )
    is_link = F.col("slot") > 0
    return endpoints.select(
        "title",
        F.when(is_link, 0).otherwise(sign).alias("pages"),
        F.when(is_link, sign).otherwise(0).alias("in_degree"),
        F.when(is_link, F.col("share")).otherwise(0).alias("inbound"),
    )
