"""Report files: one unquoted ``rank TAB title`` line per page, highest rank first."""

from __future__ import annotations

import re
from collections.abc import Collection
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.report import format_report, sort_ranking
from linkloom.runtime import files
from linkloom.sources.dumps import overwrite_corpus_partitions


def write_report(ranking_df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write the report to the directory ``path``, overwriting any existing report.

    Rows are sorted, formatted and written in parallel, as part files whose names follow the sort
    order. With ``single_file``, the parts are then concatenated, which requires a single writer.
    """
    format_report(sort_ranking(ranking_df)).select("report_line").write.mode(
        "overwrite"
    ).text(path)
    if single_file:
        _merge_part_files(ranking_df.sparkSession, path)


def write_corpus_reports(
    ranking_df: DataFrame, path: str, corpora: Collection[str] = ()
) -> None:
    """Write each corpus's report as ordered part files in ``path/corpus=<name>``.

    Only corpora present in ``ranking_df`` or listed in ``corpora`` are overwritten. Listed corpora
    are overwritten even if they have no pages left.
    """
    lines_df = format_report(sort_ranking(ranking_df, ["corpus"])).select(
        "corpus", "report_line"
    )
    overwrite_corpus_partitions(lines_df, path, corpora, "text")


def _merge_part_files(spark: SparkSession, path: str) -> None:
    """Concatenate the part files in ``path`` into a single file that replaces them."""
    names = files.list_visible_names(spark, path)
    if len(names) < 2:
        return
    names.sort(key=lambda name: int(re.match(r"part-(\d+)", name)[1]))
    part_paths = [files.resolve_path(spark, f"{path}/{name}")[1] for name in names]
    fs, merged_path = files.resolve_path(spark, f"{path}/_joined")
    with closing(fs.create(merged_path, False)) as output_stream:
        for part_path in part_paths:
            with closing(fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)
    for part_path in part_paths:
        fs.delete(part_path, False)
    if not fs.rename(merged_path, part_paths[0]):
        raise OSError(f"the report is complete, but is still named {path}/_joined")
