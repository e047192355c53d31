"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkloom.operators.records import links_as_text
from linkloom.plans import streams
from linkloom.sources.tables import read_snapshot, stream_files
from linkloom.sources.upserts import UpsertTable
from linkloom.streaming.campaigns import LinkBurstStream, TrendingTargetsStream
from linkloom.streaming.graphs import (
    DumpGraphStream,
    LatestPagesStream,
    LiveRanksStream,
)
from linkloom.streaming.monitoring import HourlyActivityStream, PageAlertStream
from tests.builders import arrow_table, at, edit, make_graph, collect_rows, table
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

WITHOUT_GRAPH = {
    DumpGraphStream: streams.STREAM_DUMP_LINK_GRAPH_SQL,
    LatestPagesStream: streams.STREAM_LATEST_PAGES_SQL,
    HourlyActivityStream: streams.STREAM_HOURLY_LINK_ACTIVITY_SQL,
}
WITH_GRAPH = {
    LiveRanksStream: streams.STREAM_LIVE_RANKS_SQL,
    TrendingTargetsStream: streams.STREAM_TRENDING_TARGETS_SQL,
    LinkBurstStream: streams.STREAM_LINK_BURSTS_SQL,
    PageAlertStream: streams.STREAM_RANKED_PAGE_ALERTS_SQL,
}


class StreamHarness:
    """Writes files to an input directory and restarts the streaming job after each delivery."""

    def __init__(self, spark, folder: Path, job_type, *args):
        self._spark, self._inbox = spark, folder / "inbox"
        self._inbox.mkdir()
        self.new_job = lambda: job_type(spark, str(folder / "job"), *args)

    def deliver(self, *batches):
        for rows in batches:
            batch_table = (
                arrow_table(rows, "page_edits") if isinstance(rows, list) else rows
            )
            pq.write_table(
                batch_table, self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet"
            )
        job = self.new_job()
        return job.catch_up(
            stream_files(self._spark, str(self._inbox), job.input_table, 1)
        )


@pytest.fixture
def crash_after_next_upsert(monkeypatch):
    """Return a callable that injects one failure between a batch's first upsert and its commit."""
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(self, df, batch):
        original_upsert(self, df, batch)
        if batch:
            monkeypatch.setattr(UpsertTable, "upsert", original_upsert)
            raise InterruptedError("stopped")

    return lambda: monkeypatch.setattr(UpsertTable, "upsert", upsert_and_crash)


@pytest.mark.parametrize("job_type", [*WITHOUT_GRAPH, *WITH_GRAPH])
def test_out_of_order_stream_matches_batch_after_restart(
    spark, small_dir, tmp_path, job_type
):
    rows = pq.read_table(f"{small_dir}/{job_type.input_table}.parquet")
    indices = random.Random(0).sample(range(len(rows)), len(rows))
    job_args = [read_snapshot(spark, small_dir)] if job_type in WITH_GRAPH else []
    harness = StreamHarness(spark, tmp_path, job_type, *job_args)
    harness.deliver(rows.take(indices[0::3]))
    replayed_indices = [] if job_type is DumpGraphStream else indices[0::3]
    result_df = harness.deliver(
        rows.take(indices[1::3]), rows.take(indices[2::3] + replayed_indices)
    )
    reference_sql = (WITHOUT_GRAPH | WITH_GRAPH)[job_type]
    result_df = links_as_text(result_df) if "links" in result_df.columns else result_df
    columns = run_sql(reference_sql, small_dir).column_names
    assert_matches_sql(result_df.select(columns), reference_sql, small_dir)


def test_live_ranks_recover_from_crash_between_upserts(
    spark, tmp_path, crash_after_next_upsert
):
    graph = make_graph(spark, {"A": ["X", "Y", "Z"], "B": ["X"]})
    harness = StreamHarness(spark, tmp_path, LiveRanksStream, graph)
    crash_after_next_upsert()
    with pytest.raises(StreamingQueryException, match="stopped"):
        harness.deliver([edit(2, 5, "A", ["X"]), edit(3, 5, "B", kind="delete")])
    result_df = harness.deliver([edit(1, 0, "B", ["Late"])])
    assert_same_rows(collect_rows(result_df), [("A", 0, 0.15), ("X", 1, 1.0)])


def test_replayed_batch_is_counted_once(spark, tmp_path, crash_after_next_upsert):
    harness = StreamHarness(spark, tmp_path, HourlyActivityStream)
    crash_after_next_upsert()
    with pytest.raises(StreamingQueryException, match="stopped"):
        harness.deliver([edit(1, 0, "A", ["X", "Y"], delay=60)])
    result_df = harness.deliver([edit(2, 59, "A", kind="delete", delay=61)])
    assert collect_rows(result_df) == [(at(0), 1, 1, 1, 2, 1)]


def test_late_edit_merges_two_bursts_across_midnight(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, LinkBurstStream, make_graph(spark, {"Has it": ["Spam"]})
    )
    first_burst = [edit(n, -150 + 30 * n, f"Early{n}", ["Spam"]) for n in range(5)]
    second_burst = [edit(10 + n, 30 + n, f"Later{n}", ["Spam"]) for n in range(5)]
    excluded_edits = [
        edit(20, 0, "Has it", ["Spam"]),
        edit(21, 0, "Too late", ["Spam"], delay=1441),
    ]
    assert sorted(
        collect_rows(harness.deliver(first_burst + second_burst + excluded_edits))
    ) == [
        ("Spam", at(-150), at(-30), 5, 5),
        ("Spam", at(30), at(34), 5, 5),
    ]
    merged_df = harness.deliver(
        [edit(22, 0, "Early0", ["Spam"], delay=1440)], excluded_edits
    )
    assert collect_rows(merged_df) == [("Spam", at(-150), at(34), 11, 10)]
    assert collect_rows(harness.new_job().set_aside().select("edit_id")) == [(21,)]


def test_running_job_picks_up_files_as_they_arrive(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    job = LatestPagesStream(spark, str(tmp_path / "job"))
    query = job.start(
        stream_files(spark, str(tmp_path / "feed"), "page_edits"), every="1 second"
    )
    try:
        for event in [edit(2, 5, "A", kind="delete"), edit(1, 0, "A", ["X"], delay=60)]:
            table(spark, [event], "page_edits").write.parquet(
                str(tmp_path / "feed"), "append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result()) == [("A", 2, at(5), True, [], 0)]
