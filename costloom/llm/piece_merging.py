"""Vectorised byte-pair encoding (BPE) merges over a batch of words.

The symbols of all words are stored in one flat array. Each round finds the best-ranked adjacent
pair in every word, merges its leftmost occurrence in all words at once, and compacts the array. A
word is removed from the array once it has no mergeable pairs.
"""

from __future__ import annotations

import heapq

import numpy as np

from costloom.llm.arrays import lookup_sorted, run_offsets
from costloom.llm.piece_model import PAIR_SHIFT, PieceModel

# A word needs up to one round per symbol, so its cost is quadratic in its length. The rare words
# above this limit, such as horizontal rules, use a heap that applies the same merges in the same
# order.
LONGEST_IN_ROUNDS = 1024

TOMBSTONE = -(2**31)

_NO_MERGE = np.iinfo(np.int64).max
_ID_MASK = 2**PAIR_SHIFT - 1


def merge_words(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Apply BPE merges within each word.

    Each piece is stored at the position of its first symbol, and its other positions are set to
    ``TOMBSTONE``. Negative symbols are out of vocabulary and are never merged.
    """
    # Characters that are never adjacent in any piece can't be merged, so split words there too.
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = (
        lookup_sorted(model.neighbours, symbols[:-1] << PAIR_SHIFT | symbols[1:]) < 0
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_long = np.diff(bounds) > LONGEST_IN_ROUNDS
    words = np.cumsum(is_boundary[:-1]) - 1

    pieces = np.full(len(symbols), TOMBSTONE)
    in_short_word = ~is_long[words]
    pieces[in_short_word] = _merge_in_rounds(
        model, symbols[in_short_word], words[in_short_word]
    )
    if is_long.any():
        merge_table = dict(zip(model.pairs.tolist(), model.merges.tolist()))
        for start, end in zip(bounds[:-1][is_long], bounds[1:][is_long]):
            pieces[start:end] = _merge_with_heap(
                merge_table, symbols[start:end].tolist()
            )
    return pieces


def _lookup_merges(
    model: PieceModel, symbols: np.ndarray, words: np.ndarray, left_idx: np.ndarray
) -> np.ndarray:
    """Return the packed rank and merged id of the within-word pair starting at each ``left_idx``."""
    right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
    pair_idx = lookup_sorted(
        model.pairs, symbols[left_idx] << PAIR_SHIFT | symbols[right_idx]
    )
    can_merge = (
        (pair_idx >= 0) & (right_idx > left_idx) & (words[left_idx] == words[right_idx])
    )
    return np.where(can_merge, model.merges[pair_idx], _NO_MERGE)


def _merge_in_rounds(
    model: PieceModel, symbols: np.ndarray, words: np.ndarray
) -> np.ndarray:
    pieces = np.full(len(symbols), TOMBSTONE)
    positions = np.arange(len(symbols))
    merges = _lookup_merges(model, symbols, words, positions)
    while len(symbols):
        bounds = run_offsets(words)
        # Pack the index into the low bits so each word's minimum is its leftmost best-ranked pair.
        best = np.minimum.reduceat(
            merges & ~_ID_MASK | np.arange(len(symbols)), bounds[:-1]
        )
        left_idx = best & _ID_MASK
        can_merge = merges[left_idx] != _NO_MERGE
        is_active = np.repeat(can_merge, np.diff(bounds))
        pieces[positions[~is_active]] = symbols[~is_active]

        left_idx = left_idx[can_merge]
        symbols[left_idx] = merges[left_idx] & _ID_MASK
        is_active[left_idx + 1] = False
        is_stale = np.zeros(len(symbols), bool)
        is_stale[left_idx] = is_stale[left_idx - 1] = True

        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        words = words[active]
        positions = positions[active]
        merges = merges[active]
        stale_idx = np.flatnonzero(is_stale[active])
        merges[stale_idx] = _lookup_merges(model, symbols, words, stale_idx)
    return pieces


def _merge_with_heap(merge_table: dict[int, int], symbols: list[int]) -> list[int]:
    symbols = [TOMBSTONE, *symbols, TOMBSTONE]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols) - 1))
    heap: list[int] = []

    def lookup_merge(left: int) -> int:
        return merge_table.get(
            symbols[left] << PAIR_SHIFT | symbols[next_idx[left]], _NO_MERGE
        )

    def push_candidate(left: int) -> None:
        if (merge := lookup_merge(left)) != _NO_MERGE:
            heapq.heappush(heap, merge & ~_ID_MASK | left)

    for left in range(1, len(symbols) - 1):
        push_candidate(left)
    while heap:
        candidate = heapq.heappop(heap)
        left = candidate & _ID_MASK
        if (merge := lookup_merge(left)) & ~_ID_MASK | left == candidate:
            symbols[left], symbols[next_idx[left]] = merge & _ID_MASK, TOMBSTONE
            next_idx[left] = next_idx[next_idx[left]]
            prev_idx[next_idx[left]] = left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return symbols[1:-1]
