"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (both 2009). A text is an
array of unsigned symbols terminated by a unique 0 sentinel.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linkloom.llm.ragged import lengths_to_bounds

EMPTY = -1
MIN_SCAN_BLOCK = 2048
COMPARE_BLOCK_SIZE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    bucket_bounds = lengths_to_bounds(np.bincount(text))
    if np.diff(bucket_bounds).max() == 1:
        order = np.empty(len(text), np.int32)
        order[bucket_bounds[text]] = np.arange(len(text))
        return order
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    substring_order = _induced_sort(text, bucket_bounds, is_s_type, lms_positions)
    reduced_text = _rank_lms_substrings(
        text, is_lms, substring_order[is_lms[substring_order]]
    )
    return _induced_sort(
        text, bucket_bounds, is_s_type, lms_positions[suffix_array(reduced_text)]
    )


def compute_permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``order``, by position.

    If both suffixes are preceded by the same symbol, the value is the previous position's minus
    one. Only the remaining (irreducible) values are computed by comparing symbols.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    preceding_symbols = np.roll(text, 1)
    pending = np.flatnonzero(preceding_symbols != preceding_symbols[predecessors])
    windows = sliding_window_view(
        np.pad(text, (0, COMPARE_BLOCK_SIZE)), COMPARE_BLOCK_SIZE
    )
    match_ends, offset = np.zeros_like(order), 0
    while len(pending):
        mismatches = (
            windows[pending + offset] != windows[predecessors[pending] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[pending] = pending + offset + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset += COMPARE_BLOCK_SIZE
    match_ends[-1] = len(text) - 1
    return np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=order.dtype)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _induced_sort(
    text: np.ndarray,
    bucket_bounds: np.ndarray,
    is_s_type: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) suffixes.

    A forward pass places the L-type suffixes, which come first in each symbol's bucket, and a
    backward pass places the S-type ones. Slots that a pass should skip hold suffix 0, which has no
    predecessor to induce.
    """
    bucket_sizes = np.diff(bucket_bounds)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    order = np.where(is_s_slot, np.int32(0), np.int32(EMPTY))
    _append_to_buckets(
        order, bucket_bounds[:-1] + l_type_counts, lms_positions, text[lms_positions]
    )
    _induction_pass(order, bucket_bounds[:-1].copy(), np.roll(text * ~is_s_type, 1))
    order[1:][is_s_slot[1:]] = EMPTY
    reversed_order = order[::-1].copy()
    _induction_pass(
        reversed_order, len(text) - bucket_bounds[1:], np.roll(text * is_s_type, 1)
    )
    return reversed_order[::-1]


def _induction_pass(
    order: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Scan ``order`` once, appending each suffix's predecessor to its bucket, except for bucket 0.

    Entries before the next empty slot are final, so they are processed in one vectorised step.
    """
    offset, block_size = 0, MIN_SCAN_BLOCK
    while offset < len(order):
        block = order[offset : offset + block_size]
        min_index = block.argmin()
        if block[min_index] == EMPTY:
            block = block[:min_index]
        offset = offset + len(block)
        block_size = max(MIN_SCAN_BLOCK, 2 * len(block))
        symbols = preceding_symbols.take(block)
        inducing_indices = symbols.nonzero()[0]
        _append_to_buckets(
            order, heads, block[inducing_indices] - 1, symbols[inducing_indices]
        )


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
):
    """Write the suffixes at the heads of their symbols' buckets in order, and advance the heads."""
    bucket_order = symbols.argsort(kind="stable")
    symbols = symbols[bucket_order].astype(np.intp)
    slots = heads[symbols] + np.arange(len(symbols)) - symbols.searchsorted(symbols)
    order[slots] = suffixes[bucket_order]
    heads[symbols] = slots + 1


def _rank_lms_substrings(
    text: np.ndarray, is_lms: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the reduced text, in which each LMS substring is replaced by its rank.

    ``starts`` lists the substrings in sorted order, so duplicates are adjacent.
    """
    lms_indices = np.cumsum(is_lms, dtype=np.int32)[starts] - 1
    lengths = np.diff(np.flatnonzero(is_lms), append=len(text) - 1)[lms_indices] + 1
    is_new_rank = np.concatenate([[False], lengths[1:] != lengths[:-1]])
    pending = np.flatnonzero(~is_new_rank)[1:]
    offset = 0
    while len(pending):
        mismatches = (
            text[starts[pending] + offset] != text[starts[pending - 1] + offset]
        )
        is_new_rank[pending[mismatches]] = True
        offset += 1
        pending = pending[~mismatches & (lengths[pending] > offset)]
    reduced_text = np.empty(len(starts), np.min_scalar_type(is_new_rank.sum()))
    reduced_text[lms_indices] = np.cumsum(is_new_rank)
    return reduced_text
