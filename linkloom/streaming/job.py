"""Base class for streaming jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.runtime.scratch import Scratch
from linkloom.sources.upserts import UpsertTable

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its tables and Spark checkpoint in one directory.

    Restarting with the same directory resumes from the checkpoint without data loss or duplicates.
    """

    input_table = "page_edits"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose updated rows form each micro-batch."""

    @abstractmethod
    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Batch IDs start at 1; failed batches are replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current persisted output."""

    def table(self, name: str, schema: str, key: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, key)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, e.g. ``1 minute``.

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _on_batch(self, df: DataFrame, epoch_id: int) -> None:
        """Materialize and apply a micro-batch, so repeated reads do not reparse its input."""
        with Scratch(self.spark) as scratch:
            self.apply(scratch.save(df), epoch_id + 1)
        log.info("applied batch %d to %s", epoch_id + 1, self.folder)
