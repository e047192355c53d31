"""Removing passages that occur more than once in a corpus, found with suffix arrays.

No task could hold the suffix array of a whole corpus, and arrays of arbitrary parts of it would
miss repeats between the parts. So shards are chosen by content: stretches of text go to the shard
of their anchor, where every copy of their windows also goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.ragged import flatten_bytes, flatten_lists, owners
from linkloom.llm.rows import ROW_KEY, packed, row_key, unpacked
from linkloom.llm.stretches import find_anchored_spans
from linkloom.llm.suffix_arrays import compute_permuted_lcp, suffix_array
from linkloom.llm.tasks import (
    Batches,
    batch_udf,
    rebatch_by_bytes,
    slice_by_bytes,
    rebatch_by_key,
    working_tables,
)
from linkloom.runtime.scratch import Scratch

# An anchor with more different stretches than this is split by longer anchors.
MAX_STRETCHES_PER_ANCHOR = 4_000
# Each split leaves a window this many times fewer substrings to choose its anchor from.
NARROWING = 8
# Symbols of a shard's text: 0 ends it, 1 ends a stretch, and the bytes follow.
SEPARATOR = 1

PLACE = "id_hash BIGINT, text_hash BIGINT, start INT"
ANCHORED = f"{PLACE}, windows INT, key BIGINT, anchors INT"
CUT_OUT = f"{PLACE}, key BIGINT, bytes BINARY, copies BIGINT"
REMOVAL = "removed_spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find_repeats(
    docs: DataFrame,
    width: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
    whole_characters: bool = False,
) -> DataFrame:
    """Add ``removed_spans``, the maximal byte ranges that repeat, and the ``kept`` other bytes.

    A byte repeats if it lies in ``width`` bytes that also start anywhere else in the input, in the
    same text or another. Overlapping occurrences count, none crosses the end of a text, and all
    are removed. With ``whole_characters``, ``kept`` also loses the rest of a cut character.

    A null text is empty, and a text shorter than ``width`` loses nothing. Repeated rows are copies
    of each other. Ids only help to spread the work, so they may be null or repeated. Texts of any
    length are cut into short stretches, and an empty table gives an empty one.
    """
    if width < 1:
        raise ValueError("width must be at least one byte")
    as_bytes = F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("bytes")
    keyed = packed(docs, *row_key(doc_id, text))
    texts = docs.select(*row_key(doc_id, text), as_bytes)
    with working_tables(docs.sparkSession) as scratch:
        anchor_width = (width + 2) // 3
        suspects = _find_candidate_spans(texts, width, anchor_width, scratch)
        stretches = _split_hot_keys(
            _extract_candidate_spans(texts, suspects, width),
            width,
            anchor_width,
            scratch,
        )
        ranges = suspects.select(*ROW_KEY, F.inline("places")).drop("key")
        ranges = ranges.unionByName(_find_unique_windows(stretches, width))
        edges = ranges.select(
            *ROW_KEY, F.expr("explode(array(start, start + windows)) AS edge")
        )
        edges = scratch.keep(
            edges.groupBy(*ROW_KEY).agg(F.collect_list("edge").alias("edges"))
        )

    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for contents, found in batches:
            for rows in slice_by_bytes(contents):
                yield _remove_spans(
                    contents[rows], found[rows], width, whole_characters
                )

    removal = batch_udf(remove, REMOVAL)
    contents = F.coalesce(F.col("row")[text].cast("binary"), F.lit(b""))
    cut = keyed.join(edges, ROW_KEY, "left").withColumn(
        "cut", removal(contents, "edges")
    )
    return unpacked(
        cut, {name: F.col("cut")[name] for name in ("removed_spans", "kept")}
    )


def remove_repeats(
    docs: DataFrame, width: int = 200, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The same rows and columns, with the repeats cut out of the text. A null text stays null."""
    bare = packed(docs, F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    cut = find_repeats(bare, width, whole_characters=True)
    return unpacked(
        cut, {text: F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))}
    )


def _find_candidate_spans(
    texts: DataFrame, width: int, anchor_width: int, scratch: Scratch
) -> DataFrame:
    """Per row, the ``places`` of the stretches whose anchor occurs again; others can't repeat."""

    def anchor(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "bytes"):
            columns = find_anchored_spans(batch["bytes"], width, anchor_width)._asdict()
            owner = columns.pop("owner")
            yield pa.record_batch(
                {name: batch[name].take(owner) for name in ROW_KEY} | columns
            )

    anchored = scratch.save(texts.mapInArrow(anchor, ANCHORED))
    counts = anchored.groupBy("key").agg(F.sum("anchors").alias("anchors"))
    repeated = scratch.save(counts.filter("anchors > 1").select("key"))
    # Repeated rows have one key, so their stretches are listed once.
    places = F.collect_set(F.struct("start", "windows", "key"))
    suspects = anchored.join(repeated, "key", "semi").groupBy(*ROW_KEY)
    return scratch.save(
        suspects.agg(F.sort_array(places).alias("places")), replacing=anchored
    )


def _extract_candidate_spans(
    texts: DataFrame, suspects: DataFrame, width: int
) -> DataFrame:
    """The bytes of the stretches at the suspects' places."""

    def cut(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "bytes"):
            start, windows, key = (
                part.to_numpy() for part in batch["places"].flatten().flatten()
            )
            owner = batch["places"].value_parent_indices().to_numpy()
            yield _build_span_batch(batch, owner, start, windows + width - 1, key)

    whole = texts.withColumns({"start": F.lit(0), "copies": F.lit(1).cast("long")})
    return whole.join(suspects, ROW_KEY).mapInArrow(cut, CUT_OUT)


def _split_hot_keys(
    stretches: DataFrame, width: int, anchor_width: int, scratch: Scratch
) -> DataFrame:
    """Merge equal stretches, and anchor those of a crowded key anew until no key is crowded.

    A merged stretch keeps one of its places, which matters only if it has no copy. All copies of a
    window leave a crowded key together, so they still meet. At the latest when the anchor is the
    whole window, a key has a single stretch.
    """
    place = [F.first(name).alias(name) for name in (*ROW_KEY, "start")]
    merged = stretches.groupBy("key", "bytes").agg(
        *place, F.sum("copies").alias("copies")
    )
    merged = scratch.save(merged)
    sizes = merged.groupBy("key").count()
    crowded = scratch.save(
        sizes.filter(F.col("count") > MAX_STRETCHES_PER_ANCHOR).select("key")
    )
    if anchor_width == width or crowded.isEmpty():
        return merged
    longer = width - (width - anchor_width) // NARROWING

    def anchor_anew(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "bytes"):
            new = find_anchored_spans(batch["bytes"], width, longer)
            yield _build_span_batch(
                batch, new.owner, new.start, new.windows + width - 1, new.key
            )

    finer = merged.join(crowded, "key", "semi").mapInArrow(anchor_anew, CUT_OUT)
    settled = merged.join(crowded, "key", "anti")
    return settled.unionByName(_split_hot_keys(finer, width, longer, scratch))


def _build_span_batch(
    pieces: pa.RecordBatch,
    owner: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
    key: np.ndarray,
) -> pa.RecordBatch:
    """Rows of ``CUT_OUT`` for parts of whole texts or of longer stretches."""
    data, bounds = flatten_bytes(pieces["bytes"])
    data, firsts = data.tobytes(), bounds[owner] + start
    contents = [
        data[first:last]
        for first, last in zip(firsts.tolist(), (firsts + size).tolist())
    ]
    return pa.record_batch(
        {
            **{name: pieces[name].take(owner) for name in ROW_KEY},
            "start": pieces["start"].to_numpy()[owner] + start,
            "key": key,
            "bytes": pa.array(contents, pa.binary()),
            "copies": pieces["copies"].take(owner),
        }
    )


def _find_unique_windows(stretches: DataFrame, width: int) -> DataFrame:
    """The runs of windows in these stretches that occur nowhere else."""

    def search(batches: Batches) -> Batches:
        return (
            _find_unique_windows_in_shard(shard, width)
            for shard in rebatch_by_key(batches, "key", "bytes")
        )

    shards = stretches.repartition("key").sortWithinPartitions("key")
    return shards.mapInArrow(search, f"{PLACE}, windows INT")


def _find_unique_windows_in_shard(shard: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """A window is unique if it shares ``width`` bytes with neither suffix array neighbour."""
    data, byte_bounds = flatten_bytes(shard["bytes"])
    symbols = np.insert(
        data.astype(np.uint16) + SEPARATOR + 1, byte_bounds[1:], SEPARATOR
    )
    symbols[-1] = 0
    order = suffix_array(symbols)
    repeats = compute_permuted_lcp(symbols, order) >= width
    repeats[order[:-1][repeats[order[1:]]]] = True

    bounds = byte_bounds + np.arange(len(byte_bounds))
    owner = owners(bounds)
    is_window = np.arange(len(symbols)) + width < bounds[1:][owner]
    unique = is_window & ~repeats & (shard["copies"].to_numpy() == 1)[owner]
    firsts, ends = np.flatnonzero(np.diff(unique, prepend=False)).reshape(-1, 2).T
    owner = owner[firsts]
    return pa.record_batch(
        {
            **{name: shard[name].take(owner) for name in ROW_KEY},
            "start": (shard["start"].to_numpy()[owner] + firsts - bounds[owner]).astype(
                np.int32
            ),
            "windows": (ends - firsts).astype(np.int32),
        }
    )


def _remove_spans(
    contents: pa.Array, found: pa.Array, width: int, whole_characters: bool
) -> pa.Array:
    edges, bounds = flatten_lists(found)
    removed, kept = [], []
    for content, first, last in zip(contents.to_pylist(), bounds, bounds[1:]):
        spans = _compute_repeated_spans(sorted(edges[first:last].tolist()), width)
        cuts = [0, *(edge for span in spans for edge in span), len(content)]
        pieces = [content[start:end] for start, end in zip(cuts[::2], cuts[1::2])]
        if whole_characters:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        removed.append(spans)
        kept.append(b"".join(pieces))
    columns = [pa.array(removed, SPANS), pa.array(kept, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed_spans", "kept"])


def _compute_repeated_spans(edges: list[int], width: int) -> list[tuple[int, int]]:
    """The bytes under the repeated windows, from the sorted edges of suspect and unique runs.

    Unique runs lie within suspect ones, so each edge switches between repeated and not repeated.
    """
    spans = []
    for start, end in zip(edges[::2], edges[1::2]):
        if start < end:
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end + width - 1))
    return spans
