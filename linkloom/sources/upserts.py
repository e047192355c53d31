"""A Parquet table that supports exactly-once upserts from streaming micro-batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.sources.versions import Version, VersionStore

REMOVED = "_removed"
ROWS_PER_BUCKET = 1_000_000
_BATCH = "_batch"
_BUCKET = "key_bucket"


class UpsertTable:
    """A merge-on-read table with one row per ``key``, stored as a full snapshot plus deltas.

    Each batch writes only its changed rows. After ``merge_every`` deltas, the next batch compacts
    them into a new snapshot. Snapshots are bucketed by key, so a lookup reads only the buckets
    that contain the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge_every: int = 20,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._merge_every = merge_every

    def holds(self, batch_id: int) -> bool:
        latest = self._versions.latest()
        return latest is not None and latest.number >= batch_id

    def read(self) -> DataFrame:
        return self._combine(self._live_versions())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``, which should be cheap to evaluate."""
        return self._combine(self._live_versions(), only=keys_df.select(*self._key))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key, unless this batch is already committed.

        ``df`` must have one row per key. Rows where ``_removed`` is true delete their key.
        """
        live_versions = self._live_versions()
        if live_versions and live_versions[0].number >= batch_id:
            return
        removed = (
            F.col(REMOVED) if REMOVED in df.columns else F.lit(False).alias(REMOVED)
        )
        changes = df.select(
            *self._columns, removed, F.lit(batch_id).cast("long").alias(_BATCH)
        )
        if 0 < len(live_versions) <= self._merge_every:
            self._versions.add(batch_id, changes.write.parquet, full=False)
        elif live_versions:
            self._add_full(self._combine(live_versions, changes), batch_id)
            # Retain the compacted versions until the next compaction for in-flight readers.
            self._versions.discard_before(live_versions[-1].number)
        else:
            self._add_full(self._remaining(changes), batch_id)

    def _add_full(self, df: DataFrame, batch_id: int) -> None:
        buckets = math.ceil(df.count() / ROWS_PER_BUCKET)
        writer = df.write
        if buckets > 1:
            bucketed = df.withColumn(_BUCKET, self._bucket(buckets)).hint(
                "rebalance", _BUCKET
            )
            writer = bucketed.write.partitionBy(_BUCKET)
        self._versions.add(batch_id, writer.parquet, full=True, buckets=buckets)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(buckets))

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot and all subsequent deltas, newest first."""
        live_versions = []
        for version in self._versions.newest_first():
            live_versions.append(version)
            if version.details["full"]:
                break
        return live_versions

    def _combine(
        self,
        live_versions: Sequence[Version],
        changes: DataFrame | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        if not live_versions:
            null_row = F.lit(None).cast(StructType.fromDDL(self._schema)).alias("row")
            return self._spark.range(0).select(null_row).select("row.*").limit(0)
        *deltas, snapshot = live_versions
        table = self._spark.read.schema(self._schema).parquet(snapshot.path)
        if only is not None:
            if (buckets := snapshot.details.get("buckets", 1)) > 1:
                bucket_rows = only.select(self._bucket(buckets)).distinct().collect()
                table = table.filter(
                    F.col(_BUCKET).isin([bucket for (bucket,) in bucket_rows])
                )
            table = table.join(only, self._key, "semi")
        table = table.select(*self._columns)
        if deltas:
            reader = self._spark.read.schema(
                f"{self._schema}, {REMOVED} BOOLEAN, {_BATCH} BIGINT"
            )
            stored_changes = reader.parquet(*(version.path for version in deltas))
            if only is not None:
                stored_changes = stored_changes.join(only, self._key, "semi")
            changes = (
                stored_changes if changes is None else stored_changes.union(changes)
            )
        if changes is None:
            return table
        latest_row = F.max_by(F.struct(*self._columns, REMOVED), _BATCH).alias("last")
        latest_changes = changes.groupBy(*self._key).agg(latest_row).select("last.*")
        unchanged = table.join(changes.select(*self._key), self._key, "anti")
        return self._remaining(latest_changes).unionByName(unchanged)

    def _remaining(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col(REMOVED)).select(*self._columns)
