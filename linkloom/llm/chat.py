"""Encoding and decoding of conversations as token sequences with a loss mask.

Each turn is formatted as ``<turn>role<text>text</turn>``. The three control strings use reserved
ids that follow the vocabulary's ids. Roles and texts are encoded separately and the control ids are
inserted between them, so content can never produce a control id and no token spans a text boundary.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.pretokens import TextEncoder, character_classes
from linkloom.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_array,
)
from linkloom.llm.rows import packed, unpacked
from linkloom.llm.tasks import (
    Batches,
    batch_udf,
    rebatch_by_bytes,
    slice_by_bytes,
    sanitize_text,
)
from linkloom.llm.token_counts import ArrayMerger
from linkloom.llm.vocabulary import Vocabulary
from linkloom.runtime.ordering import with_position

CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")
TURN_START, TEXT_START, TURN_END = range(3)
# Escaping inserts a backslash before each backslash and after each control string's first character.
ESCAPE_PATTERN = "|".join(
    [
        r"(?=\\)",
        *(
            f"(?<={re.escape(tag[0])})(?={re.escape(tag[1:])})"
            for tag in CONTROL_STRINGS
        ),
    ]
)

ENCODED_SCHEMA = "input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
DECODED_SCHEMA = "formatted STRING, turns ARRAY<STRUCT<role: STRING, text: STRING>>, loss_text STRING"
DIGEST_SCHEMA = (
    "n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,"
    " formatted_chars BIGINT"
)
DIGESTS_PER_BATCH = 10_000

ArrayPairs = Iterator[tuple[pa.Array, pa.Array]]


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    trained_role: str = "assistant",
    learn_to_stop: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Tokenize conversations into rows of ``conv_id``, ``part``, ``input_ids`` and ``loss_mask``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    loss mask is true for the texts of ``trained_role`` and, if ``learn_to_stop`` is set, for their
    end-of-turn tokens. Conversations longer than ``turns_per_part`` turns are split into parts,
    numbered from 0, so they are never collected into a single row. Text is never truncated.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept as separate turns. Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    char_classes = character_classes()

    def encode_batches(batches: ArrayPairs) -> Iterator[pa.Array]:
        encoder = TextEncoder(vocabulary, char_classes, ArrayMerger(vocabulary))
        for segments, train_flags in batches:
            for rows in slice_by_bytes(
                pc.binary_join(segments.cast(pa.list_(pa.string())), "")
            ):
                encoded = encoder.encode(segments[rows].flatten())
                yield _assemble_sequences(
                    encoded, train_flags[rows], len(vocabulary.tokens), learn_to_stop
                )

    # Wrap the id in a struct, which is never null, to get a null-safe grouping and join key.
    sanitized = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    numbered = with_position(
        sanitized, [F.asc_nulls_last("turn"), "role", "text"], ["conversation"]
    )
    turn = F.struct(
        "position",
        F.array(escape_control_strings("role"), escape_control_strings("text")).alias(
            "segments"
        ),
        (F.col("role") == trained_role).alias("trained"),
    )
    part = F.expr(f"(position - 1) DIV {turns_per_part} AS part")
    parts = numbered.groupBy("conversation", part).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    encode_udf = batch_udf(encode_batches, ENCODED_SCHEMA)
    tokens = encode_udf(F.flatten("turns.segments"), "turns.trained")
    return parts.withColumn("tokens", tokens).select(
        "conversation.conv_id", "part", "tokens.*"
    )


def escape_control_strings(content: Column | str) -> Column:
    """Escape control strings and backslashes. Removing the escape backslashes restores the input."""
    return F.regexp_replace(content, ESCAPE_PATTERN, r"\\")


def decode_conversations(parts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``input_ids`` and ``loss_mask`` for validation or display.

    Adds the ``formatted`` text including control strings, the original ``turns``, and the
    ``loss_text`` selected by the loss mask.
    """
    token_bytes = pa.array(
        [*vocabulary.tokens, *map(str.encode, CONTROL_STRINGS)], pa.binary()
    )

    def decode_batches(batches: ArrayPairs) -> Iterator[pa.Array]:
        for ids, masks in batches:
            yield from (
                _decode_sequences(ids[rows], masks[rows], token_bytes)
                for rows in slice_by_bytes(ids)
            )

    decoded = batch_udf(decode_batches, DECODED_SCHEMA)("input_ids", "loss_mask")
    output_columns = {
        name: F.col("content")[name] for name in ("formatted", "turns", "loss_text")
    }
    return unpacked(packed(parts, decoded.alias("content")), output_columns)


def digest_conversations(parts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute one ``DIGEST_SCHEMA`` row per ``conv_id`` using only its token ids and loss masks.

    Parts are decoded in parallel. SHA-256 is sequential, so the decoded texts are then hashed in
    order, with one part in memory at a time. Each turn is hashed as its role and text, each
    followed by a newline.
    """
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Batches) -> Batches:
        rows = (
            row
            for batch in rebatch_by_bytes(batches, "lines")
            for row in batch.to_pylist()
        )
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*digest_batch)), schema=arrow_schema)

    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    decoded = decode_conversations(parts, vocabulary).select(
        "conv_id",
        "part",
        "loss_text",
        F.array_join(lines, "").alias("lines"),
        F.size("turns").alias("n_turns"),
        F.length("formatted").alias("formatted_chars"),
    )
    ordered = decoded.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(compute_digests, schema)


def _digest_conversation(conv_id, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _assemble_sequences(
    segments: pa.Array, train_flags: pa.Array, vocab_size: int, learn_to_stop: bool
) -> pa.Array:
    """Insert control ids around alternating encoded roles and texts, and build the loss mask."""
    content_ids, segment_bounds = flatten_lists(segments)
    is_trained, part_bounds = flatten_lists(train_flags)
    role_lengths, text_lengths = np.diff(segment_bounds).reshape(-1, 2).T
    turn_bounds = lengths_to_bounds(role_lengths + text_lengths + len(CONTROL_STRINGS))
    marker_positions = {
        TURN_START: turn_bounds[:-1],
        TEXT_START: turn_bounds[:-1] + 1 + role_lengths,
        TURN_END: turn_bounds[1:] - 1,
    }
    ids = np.full(turn_bounds[-1], -1, np.int32)
    for marker, positions in marker_positions.items():
        ids[positions] = vocab_size + marker
    ids[ids < 0] = content_ids

    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[marker_positions[TEXT_START][is_trained] + 1] += 1
    mask_deltas[marker_positions[TURN_END][is_trained] + learn_to_stop] -= 1
    mask = np.cumsum(mask_deltas[:-1]) > 0
    columns = [
        to_list_array(values, turn_bounds[part_bounds]) for values in (ids, mask)
    ]
    return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])


def _decode_sequences(
    id_lists: pa.Array, masks: pa.Array, token_bytes: pa.Array
) -> pa.Array:
    (ids, bounds), (loss_mask, _) = flatten_lists(id_lists), flatten_lists(masks)
    vocab_size = len(token_bytes) - len(CONTROL_STRINGS)

    def decode_spans(token_mask: np.ndarray, span_bounds: np.ndarray) -> pa.Array:
        """Decode the tokens selected by ``token_mask`` into one string per span."""
        data, byte_bounds = flatten_bytes(token_bytes.take(ids[token_mask]))
        return to_binary_array(
            data, byte_bounds[lengths_to_bounds(token_mask)[span_bounds]]
        ).cast(pa.string())

    segment_starts = np.flatnonzero(
        (ids == vocab_size + TURN_START) | (ids == vocab_size + TEXT_START)
    )
    segments = _unescape_control_strings(
        decode_spans(ids < vocab_size, np.append(segment_starts, len(ids)))
    )
    turns = pa.StructArray.from_arrays(
        [segments[::2], segments[1::2]], ["role", "text"]
    )
    columns = {
        "formatted": decode_spans(ids >= 0, bounds),
        "turns": to_list_array(turns, np.searchsorted(segment_starts[::2], bounds)),
        "loss_text": _unescape_control_strings(decode_spans(loss_mask, bounds)),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _unescape_control_strings(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"\\(.)", r"\1")
