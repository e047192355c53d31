"""Detection of targets that gain links quickly: daily trends and bursts within minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions import periods
from linkloom.operators.graph import empty_links
from linkloom.runtime.ordering import first_per_group
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import salted_join

TREND_WINDOW = timedelta(hours=24)
TREND_SLIDE = timedelta(hours=6)
BURST_GAP = timedelta(minutes=30)


def find_new_links(edits: DataFrame, graph: DataFrame) -> DataFrame:
    """Return one ``target`` row per link in an edit that is not among the page's stored links."""
    # Spark can broadcast a small batch's titles here to avoid shuffling the adjacency lists.
    edited = graph.join(edits.select("title"), "title", "semi")
    joined = salted_join(
        edits, edited.selectExpr("title", "links AS stored"), "title", "left"
    )
    new_links = F.array_except("links", F.coalesce("stored", empty_links()))
    return joined.select(
        "edit_id", "edited_at", "title", F.explode(new_links).alias("target")
    )


def assign_trend_windows(new_links: DataFrame) -> DataFrame:
    """Emit each row once per sliding window that contains it, identified by ``window_start``."""
    durations = (
        f"{delta.total_seconds():.0f} seconds" for delta in (TREND_WINDOW, TREND_SLIDE)
    )
    windowed = new_links.withColumn("window", F.window("edited_at", *durations))
    return windowed.withColumn("window_start", F.col("window.start")).drop("window")


def trending_targets(windowed: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` targets per window by number of distinct pages adding a link."""
    counts = windowed.groupBy("window_start", "target").agg(
        F.count_distinct("title").alias("linking_pages")
    )
    return first_per_group(
        counts, ["window_start"], [F.desc("linking_pages"), "target"], k
    )


def link_bursts(new_links: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each target's distinct link additions, splitting on inactivity over ``gap``.

    Additions in the same time slot of length ``gap`` always belong to one burst. Sessionization
    therefore runs on slots, so a target's window partition has one row per slot regardless of its
    edit count.
    """
    slot_keys = ["target", "slot"]
    page_stats = materialize(
        new_links.withColumn("slot", periods.period_start(F.col("edited_at"), gap))
        .groupBy(*slot_keys, "title")
        .agg(
            F.min("edited_at").alias("first_at"),
            F.max("edited_at").alias("last_at"),
            F.count("*").alias("edit_count"),
        )
    )
    time_range_aggs = F.min("first_at").alias("first_at"), F.max("last_at").alias(
        "last_at"
    )
    window = Window.partitionBy("target").orderBy("slot")
    exceeds_gap = periods.lags_by_more_than(
        F.col("first_at"), F.lag("last_at").over(window), gap
    )
    bursts = (
        page_stats.groupBy(*slot_keys)
        .agg(*time_range_aggs)
        .withColumn("paused", exceeds_gap)
        .select(*slot_keys, F.count_if("paused").over(window).alias("burst"))
    )
    return (
        salted_join(page_stats, bursts, slot_keys)
        .groupBy("target", "burst")
        .agg(
            *time_range_aggs,
            F.sum("edit_count").alias("edit_count"),
            F.count_distinct("title").alias("page_count"),
        )
        .drop("burst")
    )
