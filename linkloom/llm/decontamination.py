"""Benchmark contamination detection in training documents using a prefix-filtered containment join.

A document can contain a window of a benchmark item only if it contains all of the window's
shingles. One shingle therefore suffices as the join key, and the rarest yields the fewest candidates.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.arrays import computed_once
from linkloom.llm.rows import ROW_KEY, packed, row_key, unpacked
from linkloom.llm.tasks import working_tables

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Like ``WORD`` but also matches A-Z, so words can be counted without lowercasing the text.
WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 4
# Narrow numeric tables are broadcast up to this many rows; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 5_000_000


def find_benchmark_windows(
    docs: DataFrame,
    items: DataFrame,
    width: int = 13,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted 0-based matched positions) and sorted ``item_ids``.

    ``items`` must have ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. A window is ``width`` consecutive words of an item, or the whole
    item if it is shorter. A document word is a hit if it falls within any occurrence of a window.

    Null texts have no words, and items without words have no windows. Items with a null id produce
    hits but are omitted from ``item_ids``; duplicate ids are listed once. Each document row is
    evaluated on its own full text, so document ids may be null or duplicated. Empty ``items``
    produces no hits, and empty ``docs`` produces an empty result.
    """
    joined = packed(
        docs, *row_key(doc_id, text), _word_count(text).alias("n_words")
    ).join(
        _find_hits(docs, items, width, doc_id, text).drop("n_words"), ROW_KEY, "left"
    )
    hit_columns = {
        name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
    }
    return unpacked(joined, {"n_words": F.col("n_words"), **hit_columns})


def is_contaminated(threshold_pct: int = 5) -> Column:
    """Return whether a document has hits and they cover at least ``threshold_pct``% of its words."""
    hit_count = F.size("hit_words").cast("long")
    return (hit_count > 0) & (100 * hit_count >= threshold_pct * F.col("n_words"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    width: int = 13,
    threshold_pct: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Filter out contaminated rows, leaving the columns unchanged."""
    contaminated = _find_hits(docs, items, width, doc_id, text).filter(
        is_contaminated(threshold_pct)
    )
    return unpacked(
        packed(docs, *row_key(doc_id, text)).join(contaminated, ROW_KEY, "anti"), {}
    )


def _words(text: str) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return computed_once(F.regexp_extract_all(lowercased, F.lit(WORD), 0)).alias(
        "words"
    )


def _word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_IN_ANY_CASE)), F.lit(0)).cast(
        "long"
    )


def _find_hits(
    docs: DataFrame, items: DataFrame, width: int, doc_id: str, text: str
) -> DataFrame:
    """Return ``n_words``, ``hit_words`` and ``item_ids`` for each row key with at least one hit."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(*row_key(doc_id, text), F.col(text).alias("text"))
    with working_tables(docs.sparkSession) as scratch:
        item_windows = scratch.save(_build_item_windows(items, width))
        windows = item_windows.select("window").distinct()
        windows = scratch.save(
            windows.withColumn("window_id", F.monotonically_increasing_id())
        )
        shingles = scratch.save(_build_window_shingles(windows))
        occurrences = scratch.save(_find_shingle_occurrences(texts, shingles, width))
        prefixes = scratch.save(_select_rarest_shingles(shingles, occurrences))
        candidates = _with_passages(
            _find_candidates(occurrences, prefixes), texts, width
        )
        matches = scratch.save(_verify_candidates(candidates, windows))
        item_lookup = scratch.save(item_windows.join(windows, "window").drop("window"))

        hit_positions = F.sequence("start", F.expr("start + length - 1"))
        hit_words = (
            matches.select(*ROW_KEY, "n_words", F.explode(hit_positions).alias("word"))
            .groupBy(*ROW_KEY, "n_words")
            .agg(F.sort_array(F.collect_set("word")).alias("hit_words"))
        )
        hit_items = (
            matches.select(*ROW_KEY, "window_id")
            .distinct()
            .join(item_lookup, "window_id")
            .groupBy(*ROW_KEY)
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        return scratch.keep(hit_words.join(hit_items, ROW_KEY))


def _explode_ngrams(words: str, width: int) -> Column:
    """Explode into an ``offset`` and ``run`` per ``width``-word n-gram. Shorter input yields one row."""
    offsets = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    ngrams = F.transform(offsets, lambda offset: F.slice(words, offset + 1, width))
    return F.posexplode(ngrams).alias("offset", "run")


def _build_item_windows(items: DataFrame, width: int) -> DataFrame:
    tokenized = items.select("item_id", _words("text")).filter(F.size("words") > 0)
    ngrams = tokenized.select("item_id", _explode_ngrams("words", width))
    return ngrams.select("item_id", F.col("run").alias("window")).distinct()


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Return each window's ``shingle`` hashes with their ``offset`` and word count (``words``)."""
    ngrams = windows.select(
        "window_id",
        F.size("window").alias("length"),
        _explode_ngrams("window", SHINGLE_WORDS),
    )
    return ngrams.withColumns(
        {"shingle": F.xxhash64("run"), "words": F.size("run")}
    ).drop("run")


def _find_shingle_occurrences(
    texts: DataFrame, shingles: DataFrame, width: int
) -> DataFrame:
    """Find every document ``position`` at which a benchmark shingle starts.

    With a broadcast join, the document's words are still available after matching. Each row then
    also keeps the context a window could cover in ``nearby``, starting at ``nearby_start``.
    """
    lengths = [row.words for row in shingles.select("words").distinct().collect()]
    word_fields = [f"word{i}" for i in range(SHINGLE_WORDS)]
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(word_fields)
    )
    ngrams = texts.select(*ROW_KEY, _words("text")).select(
        *ROW_KEY,
        "words",
        F.size("words").alias("n_words"),
        F.posexplode(F.arrays_zip(*shifted)).alias("position", "run"),
    )
    # Hashing the words as separate arguments gives the same result as hashing them as an array.
    hashes = [
        F.xxhash64(*(f"run.{name}" for name in word_fields[:length]))
        for length in lengths or [1]
    ]
    hashed = ngrams.withColumn("shingle", F.explode(F.array(*hashes))).drop("run")
    benchmark_hashes = shingles.select("shingle")
    if not _is_broadcastable(benchmark_hashes):
        return hashed.drop("words").join(benchmark_hashes, "shingle", "semi")
    max_offset = max(width - SHINGLE_WORDS, 0)
    return (
        hashed.join(F.broadcast(benchmark_hashes), "shingle", "semi")
        .withColumn(
            "nearby_start", F.greatest(F.col("position") - max_offset, F.lit(0))
        )
        .withColumn(
            "nearby", F.slice("words", F.col("nearby_start") + 1, max_offset + width)
        )
        .drop("words")
    )


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle as its prefix. Drop the window if no document has it."""
    counts = occurrences.groupBy("shingle").agg(F.count("*").alias("uses"))
    with_counts = shingles.join(counts, "shingle", "left").fillna({"uses": 0})
    rarest = F.min(F.struct("uses", "shingle", "offset")).alias("rarest")
    prefixes = (
        with_counts.groupBy("window_id", "length").agg(rarest).filter("rarest.uses > 0")
    )
    return prefixes.select("window_id", "length", "rarest.shingle", "rarest.offset")


def _find_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find each ``start`` where a window's prefix matches and the window fits in the document."""
    return (
        occurrences.join(_broadcast_if_small(prefixes), "shingle")
        .filter("length <= n_words")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start BETWEEN 0 AND n_words - length")
    )


def _with_passages(candidates: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add ``passage``, up to ``width`` document words beginning at each candidate's ``start``.

    ``texts`` is only joined if the candidates have no ``nearby`` column, which shuffles it once.
    """
    if "nearby" in candidates.columns:
        # Clamp to 0, since Spark may evaluate the slice before filtering out negative starts.
        offset = F.greatest(F.col("start") - F.col("nearby_start"), F.lit(0))
        return candidates.withColumn("passage", F.slice("nearby", offset + 1, width))
    spans_by_doc = candidates.groupBy(*ROW_KEY, "n_words").agg(
        F.collect_set(F.struct("start", "length", "window_id")).alias("places")
    )
    passages = F.transform(
        "places",
        lambda span: span.withField("passage", F.slice("words", span.start + 1, width)),
    )
    tokenized = texts.join(spans_by_doc, ROW_KEY).select(
        *spans_by_doc.columns, _words("text")
    )
    return tokenized.select(*ROW_KEY, "n_words", F.inline(passages))


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the candidates whose window exactly matches the document's words at ``start``."""
    matches = candidates.join(windows, "window_id").filter(
        "slice(passage, 1, size(window)) = window"
    )
    return matches.select(
        *ROW_KEY, F.col("n_words").cast("long"), "start", "length", "window_id"
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if _is_broadcastable(df) else df
