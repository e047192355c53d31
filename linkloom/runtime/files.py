"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder_names(spark: SparkSession, path: str) -> list[str]:
    """Return sorted names of direct subdirectories, or an empty list if ``path`` doesn't exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """Return sorted entry names in ``path``, excluding hidden ones (``_`` or ``.`` prefix)."""
    fs, hadoop_path = resolve_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified, encoded URIs of files and directories matching a path or glob."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [
        entry.getPath().toUri().toString() for entry in fs.globStatus(hadoop_path) or []
    ]


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_disjoint_paths(spark: SparkSession, output: str, *others: str) -> None:
    """Raise ``ValueError`` if any path is empty or ``output`` overlaps one of the other paths."""
    if not all((output, *others)):
        raise ValueError("input and output paths are required")
    qualified_output = _qualify_path(spark, output)
    for other in others:
        qualified_other = _qualify_path(spark, other)
        if qualified_output.startswith(qualified_other) or qualified_other.startswith(
            qualified_output
        ):
            raise ValueError(f"the output path {output} overlaps {other}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
