"""An edit log partitioned by day, used to recompute results when late edits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.periods import epoch_day


class EditLog:
    """An append-only log partitioned by the UTC day of ``edited_at``.

    Replaces streaming state, which could never be evicted. Each batch reads only the partitions
    it affects. Replayed batches append duplicate rows, so readers must deduplicate.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, day INT"

    def append(self, df: DataFrame) -> None:
        by_day = df.withColumn("day", epoch_day(F.col("edited_at"))).hint(
            "rebalance", "day"
        )
        by_day.write.mode("append").partitionBy("day").parquet(self._path)

    def during(self, intervals: DataFrame) -> DataFrame:
        """Read all rows from the day partitions that overlap any ``[since, until]`` interval."""
        day_range = F.sequence(epoch_day(F.col("since")), epoch_day(F.col("until")))
        days = [
            day
            for (day,) in intervals.select(F.explode(day_range)).distinct().collect()
        ]
        log_df = self._spark.read.schema(self._schema).parquet(self._path)
        return log_df.filter(F.col("day").isin(days)).drop("day")
