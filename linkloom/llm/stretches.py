"""Split texts into spans such that identical byte windows always get the same key.

A window's anchor is its leftmost substring with the minimum hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). It depends only on the window's bytes. Consecutive windows usually share an
anchor, and those that do form a span.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkloom.llm.ragged import flatten_bytes, run_starts, sorted_unique
from linkloom.llm.words import chain_hashes

# Windows are hashed in blocks that fit in the CPU cache, regardless of text length.
BLOCK_WINDOWS = 1 << 14
PLACE_MASK = np.uint64(0xFFFFFFFF)


class AnchoredSpans(NamedTuple):
    """Parallel arrays with one entry per span. Every window belongs to exactly one span."""

    # Index of the source text, offset of the span's first window, and number of windows.
    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    # Anchor hash and number of anchor positions, which exceeds one only in periodic text.
    key: np.ndarray
    anchors: np.ndarray


def find_anchored_spans(
    texts: pa.Array, width: int, anchor_width: int
) -> AnchoredSpans:
    """Group all windows of ``width`` bytes into spans of at most ``2 * width`` windows."""
    data, bounds = flatten_bytes(texts)
    changes, keys = _find_anchor_changes(np.pad(data, (0, width)), width, anchor_width)
    split_points = sorted_unique(
        np.concatenate([changes, bounds, np.maximum(bounds - width + 1, 0)])
    )
    starts = split_points[:-1]
    window_counts = np.diff(split_points)
    row_ids = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + width <= bounds[row_ids + 1]
    row_ids = row_ids[in_bounds]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    keys = keys[np.searchsorted(changes, starts, "right") - 1]
    starts = starts - bounds[row_ids]
    first_indices = run_starts(row_ids, keys, starts // width)
    return AnchoredSpans(
        owner=row_ids[first_indices],
        start=starts[first_indices].astype(np.int32),
        windows=np.add.reduceat(window_counts, first_indices).astype(np.int32),
        key=keys[first_indices].view(np.int64),
        anchors=np.diff(first_indices, append=len(starts)).astype(np.int32),
    )


def _find_anchor_changes(data: np.ndarray, width: int, anchor_width: int):
    """Return the window offsets where the anchor position changes, and the new anchors' hashes."""
    changes, keys, previous_anchor = [], [], -1
    for block_start in range(0, len(data) - width + 1, BLOCK_WINDOWS):
        block = (
            data[block_start : block_start + BLOCK_WINDOWS + width - 1].astype(
                np.uint64
            )
            + 1
        )
        hashes = chain_hashes(_sliding_reduce(chain_hashes, block, anchor_width), 0)
        hash_and_position = hashes & ~PLACE_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_minima = _sliding_reduce(
            np.minimum, hash_and_position, width - anchor_width + 1
        )
        anchors = (window_minima & PLACE_MASK).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(anchors, prepend=previous_anchor - block_start)
        )
        changes.append(block_start + change_indices)
        keys.append(hashes[anchors[change_indices]])
        previous_anchor = block_start + anchors[-1]
    return np.concatenate(changes), np.concatenate(keys)


def _sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
