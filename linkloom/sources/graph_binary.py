"""Graph snapshots stored as typed Parquet or as MapReduce-compatible SequenceFiles."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import records
from linkloom.operators.graph import GRAPH_COLUMNS
from linkloom.operators.records import to_graph_or_fail, unpack_values
from linkloom.runtime import files
from linkloom.sources.versions import VersionStore

FORMATS = ("parquet", "sequencefile")

_SEQUENCE_FILE_FORMAT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"
_TEXT = "org.apache.hadoop.io.Text"
_VALIDATE_OUTPUT_SPECS = "spark.hadoop.validateOutputSpecs"


def write_graph_binary(
    graph: DataFrame, path: str, file_format: str = "parquet"
) -> str:
    """Write the graph as part files directly under ``path``, overwriting it, and return ``path``.

    ``graph`` may derive from the existing snapshot, which stays intact until ``graph`` is computed.
    """
    _check_format(file_format)
    write = _write_parquet if file_format == "parquet" else _write_sequence_files
    write(graph.select(*GRAPH_COLUMNS), path)
    return path


def read_graph_binary(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the snapshot at ``path``, or its backup if a Parquet overwrite was interrupted."""
    _check_format(file_format)
    if file_format == "parquet":
        backup = _backup_versions(spark, path).latest()
        read_path = backup.path if backup and backup.details["needed"] else path
        return spark.read.parquet(read_path).select(*GRAPH_COLUMNS)
    keyed_df = spark.createDataFrame(
        spark.sparkContext.sequenceFile(path),
        "title STRING, value STRING",
        verifySchema=False,
    )
    return to_graph_or_fail(
        unpack_values(keyed_df), F.concat_ws(" -> ", "title", "value")
    )


def save_graph(graph: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a graph snapshot and read it back."""
    write_graph_binary(graph, path, file_format)
    return read_graph_binary(graph.sparkSession, path, file_format)


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, got {file_format!r}")


def _backup_versions(spark: SparkSession, path: str) -> VersionStore:
    return VersionStore(spark, f"{path.rstrip('/')}.spare")


def _write_parquet(graph: DataFrame, path: str) -> None:
    """Write Parquet, keeping a full backup next to ``path`` during the non-atomic overwrite."""
    spark = graph.sparkSession
    backups = _backup_versions(spark, path)
    version = backups.next_number()
    if version == 0 and not files.exists(spark, path):
        graph.write.parquet(path)
        return
    backup = backups.add(version, graph.write.parquet, needed=True)
    spark.read.schema(graph.schema).parquet(backup.path).write.mode(
        "overwrite"
    ).parquet(path)
    if version > 0:
        # This run can't delete a backup left by an interrupted run, so mark it as stale instead.
        backups.add(version + 1, lambda _: None, needed=False)
    backups.discard_before(version + 1)


def _write_sequence_files(graph: DataFrame, path: str) -> None:
    """Overwrite every existing part file, padding with empty partitions if necessary."""
    sc = graph.sparkSession.sparkContext
    existing_files = files.list_visible_names(graph.sparkSession, path)
    if not all(re.fullmatch(r"part-\d{5,}", name) for name in existing_files):
        raise ValueError(
            f"{path} holds other files than SequenceFiles, so it can't be replaced"
        )
    pair_rdd = _pack_records(graph).rdd.map(tuple)
    min_partitions = max(
        (int(name.removeprefix("part-")) + 1 for name in existing_files), default=0
    )
    if min_partitions > pair_rdd.getNumPartitions():
        pair_rdd = pair_rdd.union(
            sc.parallelize([], min_partitions - pair_rdd.getNumPartitions())
        )
    conf = sc._jsc.sc().conf()
    previous_value = conf.get(_VALIDATE_OUTPUT_SPECS, "true")
    conf.set(_VALIDATE_OUTPUT_SPECS, "false")
    try:
        pair_rdd.saveAsHadoopFile(path, _SEQUENCE_FILE_FORMAT, _TEXT, _TEXT)
    finally:
        conf.set(_VALIDATE_OUTPUT_SPECS, previous_value)


def _pack_records(graph: DataFrame) -> DataFrame:
    """Serialize records with column expressions; only the SequenceFile write needs an RDD."""
    links = F.col("links")
    serialized = records.serialize_record_value(
        F.col("rank"), F.col("out_degree"), links
    )
    error = F.raise_error(
        F.format_string("the links of %s can't be packed as text", "title")
    )
    value = F.when(records.are_links_serializable(links), serialized).otherwise(error)
    return graph.select("title", value)
