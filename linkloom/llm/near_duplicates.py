"""Near-duplicate detection using an exact Jaccard join on word shingles, with parity sketches.

Texts that share a join key are bucketed by their smallest node id, so every similar pair shares at
least one candidate bucket. Within each bucket, bit sketches link the texts that might be similar.
Only those candidates are read again, once each, for exact verification.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm import parity_sketches
from linkloom.llm.circles import cluster_candidate_buckets, with_label
from linkloom.llm.ragged import (
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    sorted_unique,
)
from linkloom.llm.rows import packed, unpacked
from linkloom.llm.tasks import Batches, count_slots, rebatch_by_bytes, working_tables
from linkloom.llm.words import WHITESPACE, hash_ngrams, hash_strings, split_words
from linkloom.runtime.ordering import first_per_group
from linkloom.runtime.scratch import Scratch

# Number of hashed shingle frequency counters. They only order join keys and don't affect results.
NUM_COUNTERS = 1 << 19
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
SKETCH_SCHEMA = "n_shingles BIGINT, band BIGINT, bits BINARY, keys ARRAY<BIGINT>"


def label_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingles are its distinct
    n-grams of ``shingle_size`` words, or the whole word sequence if it is shorter, compared by
    64-bit hash. Two texts are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold_pct`` percent.

    Null or blank texts have no shingles and are never linked. Duplicate rows get the same result,
    and rows that share an id are each evaluated on their own text. Null ids are ignored when
    choosing ``component_id``, which is null only if all ids in the component are. Texts are never
    truncated, and empty input produces empty output.
    """
    groups = _group_texts(docs, shingle_size, threshold_pct, doc_id, text)
    labelled = packed(docs, _digest(text)).join(groups, "digest", "left")
    is_blank = F.col("n_shingles").isNull()
    return unpacked(
        labelled,
        {
            "n_shingles": F.coalesce("n_shingles", F.lit(0)),
            "component_id": F.when(is_blank, F.col("row")[doc_id]).otherwise(
                F.col("component_id")
            ),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component (smallest id), plus all rows with null or blank text."""
    representatives = _group_texts(
        docs, shingle_size, threshold_pct, doc_id, text
    ).filter("leads")
    non_blank = packed(docs.filter(_has_words(text)), _digest(text))
    first_per_digest = first_per_group(
        non_blank, ["digest"], [F.col("row")[doc_id].asc_nulls_last()], 1
    )
    deduplicated = unpacked(
        first_per_digest.join(representatives, "digest", "semi"), {}
    )
    return deduplicated.union(docs.filter(~_has_words(text)))


def _has_words(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(WORD_CHAR_PATTERN), F.lit(False))


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _group_texts(
    docs: DataFrame, shingle_size: int, threshold_pct: int, doc_id: str, text: str
) -> DataFrame:
    """Cluster the distinct non-blank texts and return one row per ``digest``.

    The ``leads`` column marks the representative of each component.
    """
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("shingles need a word, and percent must be from 1 to 100")
    distinct_texts = (
        docs.filter(_has_words(text))
        .select(F.col(text).alias("text"), F.col(doc_id).alias("first_id"))
        .groupBy("text")
        .agg(F.min("first_id").alias("first_id"), _digest("text"))
    )
    # Node ids assigned in digest order are effectively random, which keeps link chains shallow.
    nodes = distinct_texts.sortWithinPartitions("digest").withColumn(
        "node", F.monotonically_increasing_id()
    )

    def link_by_sketches(batch: pa.RecordBatch, groups: np.ndarray):
        sketches = (
            flatten_bytes(batch["bits"])[0].view(np.uint64).reshape(len(batch), -1)
        )
        sizes = batch["n_shingles"].to_numpy()
        return parity_sketches.find_spanning_links(
            sketches, sizes, groups, threshold_pct
        )

    def link_by_shingles(batch: pa.RecordBatch, groups: np.ndarray):
        return parity_sketches.find_verified_links(
            _build_shingle_sets(batch["text"], shingle_size), groups, threshold_pct
        )

    with working_tables(docs.sparkSession) as scratch:
        texts = scratch.save(nodes)
        sketched = scratch.save(_build_sketches(texts, shingle_size, threshold_pct))
        sizes = scratch.save(sketched.drop("band", "bits", "keys").distinct())
        buckets = scratch.save(
            _build_candidate_buckets(sketched, scratch), replacing=sketched
        )
        candidates = cluster_candidate_buckets(
            buckets, "bits", link_by_sketches, scratch
        ).toDF("node", "circle")
        candidates = scratch.save(
            candidates.join(texts.select("node", "text"), "node"), replacing=texts
        )
        labels = cluster_candidate_buckets(
            candidates, "text", link_by_shingles, scratch
        )

        labelled = scratch.save(with_label(sizes, labels))
        sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
        representatives = scratch.save(
            labelled.groupBy("label").agg(F.min(sort_key).alias("leader"))
        )
        return scratch.keep(
            labelled.join(representatives, "label").select(
                "digest",
                "n_shingles",
                F.col("leader.first_id").alias("component_id"),
                (F.col("leader.digest") == F.col("digest")).alias("leads"),
            )
        )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = split_words(pc.ascii_lower(texts), WHITESPACE)
    return hash_ngrams(
        hash_strings(words.dictionary)[words.indices], bounds, shingle_size
    )


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    shingles, bounds = _hash_shingles(texts, shingle_size)
    return [sorted_unique(shingles[start:end]) for start, end in pairwise(bounds)]


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles % NUM_COUNTERS).view(np.int64)


def _build_sketches(
    texts: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Replace each text with one ``SKETCH_SCHEMA`` row per size band where it may have a match."""
    counts = count_slots(
        texts,
        lambda batch: _counter_index(_hash_shingles(batch, shingle_size)[0]),
        NUM_COUNTERS,
    )

    def iter_sketches(texts: pa.Array):
        for row, tokens in enumerate(_build_shingle_sets(texts, shingle_size)):
            for band in parity_sketches.get_candidate_bands(len(tokens), threshold_pct):
                keys = parity_sketches.compute_join_keys(
                    tokens, counts[_counter_index(tokens)], band, threshold_pct
                )
                bits = parity_sketches.build_bit_sketch(tokens, band)
                yield row, len(tokens), band, bits.tobytes(), keys

    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text"):
            rows, sizes, bands, bits, keys = map(
                list, zip(*iter_sketches(batch["text"]))
            )
            keys = to_list_array(
                np.concatenate(keys), lengths_to_bounds(list(map(len, keys)))
            )
            passthrough = {
                name: batch[name].take(rows)
                for name in batch.column_names
                if name != "text"
            }
            yield pa.record_batch(
                dict(passthrough, n_shingles=sizes, band=bands, bits=bits, keys=keys)
            )

    return texts.mapInArrow(
        sketch_batches, f"{texts.drop('text').schema.toDDL()}, {SKETCH_SCHEMA}"
    )


def _build_candidate_buckets(sketched: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each bit sketch once per candidate bucket it belongs to.

    The bucket id, ``circle``, is a hash of the band and the smallest node that shares a join key.
    """
    keys = sketched.select("node", "band", F.explode("keys").alias("key"))
    shared_keys = keys.groupBy("key").agg(
        F.min("node").alias("first"), F.count("*").alias("nodes")
    )
    shared_keys = scratch.save(shared_keys.filter("nodes > 1").drop("nodes"))
    bucket_id = F.xxhash64("first", "band").alias("circle")
    members = keys.join(shared_keys, "key").select(bucket_id, "node", "band").distinct()
    with_bits = members.join(sketched, ["node", "band"])
    return with_bits.select("circle", "node", "n_shingles", "bits")
