"""Streaming jobs that detect trending link targets and link bursts."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import periods
from linkloom.operators import campaigns
from linkloom.operators.edits import valid_edits
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import salted_join
from linkloom.sources.upserts import REMOVED
from linkloom.streaming.edit_log import EditLog
from linkloom.streaming.job import StreamJob

MAX_DELAY = timedelta(hours=24)


class NewLinkStream(StreamJob):
    """Logs links added by on-time edits and quarantines edits received over a day late."""

    def __init__(self, spark: SparkSession, folder: str, graph: DataFrame):
        super().__init__(spark, folder)
        self._graph = graph
        self._log = EditLog(
            spark,
            f"{folder}/new_links",
            "edit_id BIGINT, edited_at TIMESTAMP, title STRING, target STRING",
        )
        self._set_aside = self.table(
            "set_aside",
            "edit_id BIGINT, edited_at TIMESTAMP, received_at TIMESTAMP,"
            " title STRING, is_deleted BOOLEAN, links ARRAY<STRING>",
            ["edit_id"],
        )

    @abstractmethod
    def revise(self, new_links: DataFrame, batch_id: int) -> None:
        """Update the result with ``new_links``, which have already been appended to the log."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_edits(stream)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        is_late = periods.lags_by_more_than(
            F.col("received_at"), F.col("edited_at"), MAX_DELAY
        )
        edits = materialize(df.distinct())
        self._set_aside.upsert(edits.filter(is_late), batch_id)
        new_links = materialize(
            campaigns.find_new_links(edits.filter(~is_late), self._graph)
        )
        self._log.append(new_links)
        self.revise(new_links, batch_id)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated edits that were quarantined for arriving too late."""
        return self._set_aside.read()


class TrendingTargetsStream(NewLinkStream):
    """Tracks the top ten targets by newly linking pages per 24-hour window (6-hour slide)."""

    def __init__(self, spark: SparkSession, folder: str, graph: DataFrame):
        super().__init__(spark, folder, graph)
        self._trends = self.table(
            "trends",
            "window_start TIMESTAMP, position INT, target STRING, linking_pages BIGINT",
            ["window_start", "position"],
        )

    def revise(self, new_links: DataFrame, batch_id: int) -> None:
        start = F.col("window_start")
        windows = materialize(
            campaigns.assign_trend_windows(new_links).select(start).distinct()
        )
        end = periods.shift_timestamp(start, campaigns.TREND_WINDOW)
        intervals = windows.select(start.alias("since"), end.alias("until"))
        windowed_links = campaigns.assign_trend_windows(self._log.during(intervals))
        # Safe to broadcast: there are only four windows per day, regardless of feed volume.
        affected_links = windowed_links.join(
            F.broadcast(windows), "window_start", "semi"
        )
        self._trends.upsert(campaigns.trending_targets(affected_links), batch_id)

    def result(self) -> DataFrame:
        return self._trends.read()


class LinkBurstStream(NewLinkStream):
    """Sessionizes new links by target and reports bursts involving at least ``min_pages`` pages."""

    def __init__(
        self, spark: SparkSession, folder: str, graph: DataFrame, min_pages: int = 5
    ):
        super().__init__(spark, folder, graph)
        self._min_pages = min_pages
        self._bursts = self.table(
            "bursts",
            "target STRING, first_at TIMESTAMP, last_at TIMESTAMP,"
            " edit_count BIGINT, page_count BIGINT",
            ["target", "first_at"],
        )

    def revise(self, new_links: DataFrame, batch_id: int) -> None:
        """Recompute bursts near the new links and delete any that merge into an earlier burst."""
        gap = campaigns.BURST_GAP
        new_intervals = _merge_intervals(
            new_links.selectExpr("target", "edited_at", "edited_at")
        )
        existing_bursts = materialize(
            self._bursts.read()
            .join(new_intervals, "target")
            .filter(~periods.lags_by_more_than(F.col("since"), F.col("last_at"), gap))
            .filter(~periods.lags_by_more_than(F.col("first_at"), F.col("until"), gap))
            .select("target", "first_at", "last_at")
        )
        intervals = materialize(_merge_intervals(new_intervals.union(existing_bursts)))
        logged = salted_join(self._log.during(intervals), intervals, "target")
        in_range = logged.filter("edited_at BETWEEN since AND until").select(
            *new_links.columns
        )
        changes = campaigns.link_bursts(in_range.distinct()).join(
            existing_bursts.drop("last_at"), ["target", "first_at"], "full"
        )
        self._bursts.upsert(
            changes.withColumn(REMOVED, F.col("last_at").isNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self._bursts.read().filter(F.col("page_count") >= self._min_pages)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Aggregate (target, start, end) rows into the earliest start and latest end per target."""
    by_target = intervals.toDF("target", "since", "until").groupBy("target")
    return by_target.agg(F.min("since").alias("since"), F.max("until").alias("until"))
