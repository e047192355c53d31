"""Helpers for building small test DataFrames and files."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources.tables import SCHEMAS

MONDAY = datetime(2024, 3, 4, tzinfo=timezone.utc)

# Covers a duplicate link (A), a duplicate title (B), a missing target page (Ghost), a dangling
# page (D), a self-link (E), a namespace page and a line without a title.
SMALL_DUMP = [
    "<page><title>A</title><text>[[B]] [[c|label]] [[B#Part]]</text></page>",
    "<page><title>B</title><text>[[C]] [[Category:X]]</text></page>",
    "<page><title>B</title><text>[[E]]</text></page>",
    "<page><title>C</title><text>[[A]] [[Ghost]]</text></page>",
    "<page><title>D</title><text>[[#Top]]</text></page>",
    "<page><title>E</title><text>[[E]] [[a]]</text></page>",
    "<page><title>Talk:A</title><text>[[D]]</text></page>",
    "<siteinfo>[[D]]</siteinfo>",
]
SMALL_REPORT = [
    "      1.4250\tC",
    "      1.0000\tA",
    "      0.5750\tB",
    "      0.5750\tE",
    "      0.5750\tGhost",
    "      0.1500\tD",
]


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or a wiki table name."""
    return spark.createDataFrame(arrow_table(rows, schema))


def make_dump_lines(
    spark: SparkSession, lines: Iterable[str | None], corpus: str = "wiki"
) -> DataFrame:
    return table(
        spark,
        [(number, corpus, line) for number, line in enumerate(lines)],
        "dump_lines",
    )


def make_graph(
    spark: SparkSession,
    links: Mapping[str, list[str]],
    ranks: Mapping[str, float] | None = None,
) -> DataFrame:
    rows = [
        (title, (ranks or {}).get(title, 1.0), len(out), out)
        for title, out in links.items()
    ]
    return table(
        spark, rows, "title STRING, rank DOUBLE, out_degree INT, links ARRAY<STRING>"
    )


def page(title: str, text: str = "") -> str:
    return f"<page><title>{title}</title><text>{text}</text></page>"


def at(minute: float) -> datetime:
    return MONDAY + timedelta(minutes=minute)


def edit(
    edit_id: int,
    minute: float,
    title: str | None,
    links: Iterable[str] = (),
    kind="save",
    delay=0,
) -> tuple:
    """Build a feed row edited ``minute`` minutes after ``MONDAY`` and ``delay`` minutes late."""
    body = " ".join(f"[[{link}]]" for link in links)
    return edit_id, at(minute), at(minute + delay), kind, title, body


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def part_files(folder: Path) -> list[Path]:
    return sorted(folder.glob("part-*"))


def read_lines(folder: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    return "".join(part.read_bytes().decode() for part in part_files(folder)).split(
        "\n"
    )[:-1]


def make_edge_case_pairs(seed: int = 1) -> list[tuple[str | None, str | None]]:
    """Generate link pairs that cover graph edge cases.

    Includes a hub, list pages, a link farm, near-duplicate pages, cycles, chains, duplicate edges
    and nulls.
    """
    rng = random.Random(seed)
    core = [f"P{n}" for n in range(40)] + ["", " p1", "P\t1", "ｚ", "𐐨"]
    pairs = [(src, rng.choice(core)) for src in core for _ in range(rng.randrange(5))]
    pairs += [(src, "Hub") for src in core] + [("Hub", "P0"), ("Hub", "List0")]
    pairs += [
        (f"List{n}", dst) for n in range(4) for dst in rng.sample(core, 38 - 7 * n)
    ]
    pairs += [(f"Farm{a}", f"Farm{b}") for a in range(6) for b in range(6)] + [
        ("Farm0", "P3")
    ]
    pairs += [(f"Copy{n}", dst) for n in range(6) for dst in core[: 8 + max(n - 3, 0)]]
    pairs += [(f"Ring{n}", f"Ring{(n + 1) % 7}") for n in range(7)] + [("P0", "Ring0")]
    pairs += [(f"Chain{n}", f"Chain{n + 1}") for n in range(5)] + [("P0", "Chain0")]
    pairs += [
        ("Side", "Chain3"),
        ("Isle0", "Isle1"),
        ("Isle1", "Isle0"),
        ("Alone", "Alone"),
    ]
    return pairs + pairs[:15] + [(None, "P1"), ("Blank", None), (None, None)]
