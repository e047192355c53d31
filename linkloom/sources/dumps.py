"""Dump files: UTF-8 text with one whole page per line."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.runtime import files

_PARTITION_PREFIX = "corpus="
_HIVE_DEFAULT_PARTITION = "corpus=__HIVE_DEFAULT_PARTITION__"
# A URI may start with either file:/// or file:/.
_EMPTY_HOST, _NO_HOST = ":///", ":/"


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as one row per ``line``."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("value").alias("line")
    )


def read_dumps(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one dump per corpus as ``corpus, line``, using a single scan for all corpora.

    Lines are joined to corpora on URI prefix, with one lookup per root depth instead of per corpus.
    """
    roots = [
        (corpus, uri.replace(_EMPTY_HOST, _NO_HOST).rstrip("/"))
        for corpus, path in paths.items()
        for uri in files.glob_uris(spark, path)
    ]
    columns = (F.lit([root[i] for root in roots]).cast("array<string>") for i in (0, 1))
    roots_df = spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*columns)))
    file_uri = F.replace(
        F.col("_metadata.file_path"), F.lit(_EMPTY_HOST), F.lit(_NO_HOST)
    )
    depths = sorted({uri.count("/") + 1 for _, uri in roots})
    prefixes = [F.substring_index(file_uri, "/", depth) for depth in depths or [0]]
    # Deduplicate, since any depth beyond the file's own yields its full URI again.
    ancestors = F.array_distinct(F.array(*prefixes))
    lines_df = spark.read.text(sorted(set(paths.values())), recursiveFileLookup=True)
    keyed_df = lines_df.select(
        F.explode(ancestors).alias("root"), F.col("value").alias("line")
    )
    # The lookup table is safe to broadcast: one row per matched path, regardless of data volume.
    return keyed_df.join(F.broadcast(roots_df.toDF("corpus", "root")), "root").select(
        "corpus", "line"
    )


def find_corpus_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Find each corpus's directory under ``root``, named ``<corpus>`` or ``corpus=<corpus>``."""
    names = [
        name
        for name in files.list_folder_names(spark, root)
        if not name.startswith(("_", "."))
    ]
    return {_parse_corpus_name(name): f"{root}/{name}" for name in names}


def overwrite_corpus_partitions(
    df: DataFrame, root: str, corpora: Collection[str], file_format: str = "parquet"
) -> None:
    """Overwrite the ``corpus`` partitions that appear in ``df`` or are listed in ``corpora``.

    Dynamic partition overwrite skips partitions with no new rows, so those are emptied explicitly.
    """
    existing_dirs = find_corpus_folders(df.sparkSession, root)
    dirs_to_clear = {
        corpus: path for corpus, path in existing_dirs.items() if corpus in corpora
    }
    if dirs_to_clear:
        for (corpus,) in df.select("corpus").distinct().collect():
            dirs_to_clear.pop(corpus, None)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("corpus").save(root, file_format)
    for path in dirs_to_clear.values():
        df.drop("corpus").limit(0).write.mode("overwrite").save(path, file_format)


def _parse_corpus_name(dir_name: str) -> str:
    if dir_name == _HIVE_DEFAULT_PARTITION:
        return ""
    if dir_name.startswith(_PARTITION_PREFIX):
        return unquote(dir_name.removeprefix(_PARTITION_PREFIX))
    return dir_name
