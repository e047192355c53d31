"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkloom.runtime import skew
from linkloom.runtime.scratch import Scratch
from linkloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "linkloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture
def saved_tables(monkeypatch) -> list:
    """Record every scratch table written, so tests can count iterations."""
    tables, original_save = [], Scratch.save

    def save_and_record(*args, **kwargs):
        tables.append(original_save(*args, **kwargs))
        return tables[-1]

    monkeypatch.setattr(Scratch, "save", save_and_record)
    return tables


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows read from scratch tables."""
    row_count = spark.sparkContext.accumulator(0)
    original_save = Scratch.save
    count_row_udf = F.udf(
        lambda: row_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def save_and_count_reads(*args, **kwargs):
        return original_save(*args, **kwargs).filter(count_row_udf())

    monkeypatch.setattr(Scratch, "save", save_and_count_reads)
    return row_count


@pytest.fixture
def salting(monkeypatch):
    """Lower the hot-key thresholds so that small tables exercise the salted code paths."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "MIN_HOT_PAIRED_ROWS", 2)
