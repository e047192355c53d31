"""Streaming jobs that monitor hourly edit volume and destructive edits to highly ranked pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import periods
from linkloom.operators.edits import valid_edits
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import salted_join
from linkloom.streaming.edit_log import EditLog
from linkloom.streaming.job import StreamJob

HOUR = timedelta(hours=1)


class HourlyActivityStream(StreamJob):
    """Counts saves, deletes, pages, links and late arrivals per UTC hour of event time.

    Edits are included regardless of how late they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after: timedelta = HOUR):
        super().__init__(spark, folder)
        self._late_after = late_after
        self._log = EditLog(
            spark,
            f"{folder}/edits",
            "edit_id BIGINT, edited_at TIMESTAMP, hour_start TIMESTAMP, title STRING,"
            " is_deleted BOOLEAN, link_count INT, is_late BOOLEAN",
        )
        self._hours = self.table(
            "hours",
            "hour_start TIMESTAMP, saves BIGINT, deletes BIGINT,"
            " page_count BIGINT, link_count BIGINT, late_edits BIGINT",
            ["hour_start"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        edited_at = F.col("edited_at")
        received_at = F.col("received_at")
        return valid_edits(stream).select(
            "edit_id",
            edited_at,
            periods.period_start(edited_at, HOUR).alias("hour_start"),
            "title",
            "is_deleted",
            F.size("links").alias("link_count"),
            periods.lags_by_more_than(received_at, edited_at, self._late_after).alias(
                "is_late"
            ),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Recompute the affected hours, as distinct page counts are not additive across batches."""
        self._log.append(df)
        hours = materialize(df.select("hour_start").distinct())
        logged = self._log.during(
            hours.selectExpr("hour_start AS since", "hour_start AS until")
        )
        # Safe to broadcast: there are at most 24 rows per day, regardless of feed volume.
        edits = logged.join(F.broadcast(hours), "hour_start", "semi").distinct()
        hourly_counts = edits.groupBy("hour_start").agg(
            F.count_if(~F.col("is_deleted")).alias("saves"),
            F.count_if("is_deleted").alias("deletes"),
            F.count_distinct("title").alias("page_count"),
            F.sum("link_count").alias("link_count"),
            F.count_if("is_late").alias("late_edits"),
        )
        self._hours.upsert(hourly_counts, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


class PageAlertStream(StreamJob):
    """Emits an alert when an edit deletes a highly ranked page or removes most of its links."""

    def __init__(
        self, spark: SparkSession, folder: str, graph: DataFrame, min_rank: float = 1.0
    ):
        super().__init__(spark, folder)
        self._watched = graph.filter(F.col("rank") >= min_rank).selectExpr(
            "title",
            "rank AS stored_rank",
            "out_degree AS stored_links",
            "links AS stored",
        )
        self._alerts = self.table(
            "alerts",
            "edit_id BIGINT, edited_at TIMESTAMP, title STRING, stored_rank DOUBLE,"
            " alert STRING, stored_links INT, kept_links INT",
            ["edit_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_edits(stream)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Insert only new alerts, so a redelivered edit does not raise a duplicate."""
        edited_pages = self._watched.join(df.select("title"), "title", "semi")
        alerts = materialize(
            salted_join(materialize(df.distinct()), edited_pages, "title")
            .withColumn("kept_links", F.size(F.array_intersect("links", "stored")))
            .filter("is_deleted OR 2 * kept_links < stored_links")
            .withColumn(
                "alert", F.when(F.col("is_deleted"), "deleted").otherwise("stripped")
            )
        )
        self._alerts.upsert(
            alerts.join(self._alerts.look_up(alerts), "edit_id", "anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
