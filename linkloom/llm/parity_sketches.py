"""Parity sketches of hashed token sets, used to bound Jaccard similarity.

Each token is XORed into a slot selected by its hash. Tokens shared by two sets cancel out, so the
Hamming distance between their sketches is at most the size of their symmetric difference. Sets are
sorted arrays of distinct hashes, and ``threshold_pct`` is an integer percentage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from linkloom.llm.ragged import run_starts
from linkloom.llm.words import chain_hashes

# Upper bound of the first size band, and the growth factor between consecutive bands.
FIRST_BAND = 64
BAND_GROWTH = 4
# Sketch slots per token at a band's maximum set size. The finer sketch is built during
# verification, when the tokens are available.
SLOTS_PER_TOKEN = 2
FINE_SLOTS_PER_TOKEN = 8


def size_band(size: int) -> int:
    """Return the inclusive upper bound of the band containing ``size``."""
    band = FIRST_BAND
    while band < size:
        band *= BAND_GROWTH
    return band


def max_symmetric_difference(size, other_size, threshold_pct: int):
    """Return the largest symmetric difference at which sets of these sizes meet the threshold."""
    return (100 - threshold_pct) * (size + other_size) // (100 + threshold_pct)


def get_candidate_bands(size: int, threshold_pct: int) -> Iterator[int]:
    """Yield the bands to sketch a set for. Two sets are compared in the band of the larger one."""
    band = size_band(size)
    while band <= size_band(100 * size // threshold_pct):
        yield band
        band *= BAND_GROWTH


def compute_join_keys(
    tokens: np.ndarray, frequencies: np.ndarray, band: int, threshold_pct: int
) -> np.ndarray:
    """Return join keys such that every similar set in the band shares at least one.

    This is prefix filtering on sketch words: if two sketches differ in at most ``d`` words, any
    ``d + 1`` words include a match. All sets order their words the same way, rarest first by token
    ``frequencies``, so both select the first matching word and boilerplate rarely becomes a key.
    """
    max_match_size = min(band, 100 * len(tokens) // threshold_pct)
    num_keys = max_symmetric_difference(len(tokens), max_match_size, threshold_pct) + 1
    return _hash_rarest_words(
        tokens, frequencies, SLOTS_PER_TOKEN * band, num_keys
    ).view(np.int64)


def _hash_rarest_words(
    tokens: np.ndarray, frequencies: np.ndarray, num_slots: int, num_keys: int
):
    slots = _slot_indices(tokens, num_slots)
    starts = run_starts(slots)
    slots = slots[starts]
    words = np.bitwise_xor.reduceat(tokens, starts)
    if num_keys <= len(words):
        # Break frequency ties by word value so that the order is the same in every set.
        counts = np.minimum.reduceat(frequencies, starts)
        rarest = np.lexsort((words << 32, counts))[:num_keys]
        slots, words = slots[rarest], words[rarest]
    else:
        empty_slots = np.setdiff1d(np.arange(num_slots, dtype=np.uint64), slots)
        slots = np.concatenate([slots, empty_slots])[:num_keys]
        words = np.pad(words, (0, num_keys - len(words)))
    return chain_hashes(words, slots + num_slots)


def _slot_indices(tokens: np.ndarray, num_slots: int) -> np.ndarray:
    """Map each token to a slot using its high bits. ``num_slots`` must be a power of two."""
    return tokens >> (65 - num_slots.bit_length())


def build_bit_sketch(
    tokens: np.ndarray, band: int, slots_per_token=SLOTS_PER_TOKEN
) -> np.ndarray:
    """Build a sketch holding the parity of each slot's token count, packed into 64-bit words."""
    num_slots = slots_per_token * band
    counts = np.bincount(
        _slot_indices(tokens, num_slots).view(np.int64), minlength=num_slots
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


def find_spanning_links(
    sketches: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    threshold_pct: int,
    verify_pair: Callable[[int, int], bool] = lambda i, j: True,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the pairs that satisfy the size and Hamming distance bounds.

    Sets with the same value in ``groups`` are already connected and aren't compared. A pair is
    linked only if it passes ``verify_pair``, which is called on the closest candidates first.
    """
    groups = groups.copy()
    for i in range(1, len(sizes)):
        candidates = np.flatnonzero(groups[:i] != groups[i])
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        lower_bound = np.maximum(hamming, np.abs(sizes[candidates] - sizes[i]))
        slack = (
            max_symmetric_difference(sizes[i], sizes[candidates], threshold_pct)
            - lower_bound
        )
        candidates = candidates[slack >= 0]
        slack = slack[slack >= 0]
        candidates = candidates[np.argsort(-slack)]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if verify_pair(i, j):
                yield i, j
                groups[groups == groups[i]] = groups[j]
                candidates = candidates[groups[candidates] != groups[i]]


def find_verified_links(
    token_sets: Sequence[np.ndarray], groups: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Run ``find_spanning_links``, verifying each pair by its exact Jaccard similarity."""

    def is_similar(i: int, j: int) -> bool:
        merged = np.sort(np.concatenate([token_sets[i], token_sets[j]]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= threshold_pct * (
            len(merged) - intersection_size
        )

    sizes = np.array(list(map(len, token_sets)))
    band = size_band(sizes.mean())
    sketches = np.stack(
        [build_bit_sketch(tokens, band, FINE_SLOTS_PER_TOKEN) for tokens in token_sets]
    )
    return find_spanning_links(sketches, sizes, groups, threshold_pct, is_similar)
