"""Hash the words and word n-grams (shingles) in a batch of texts.

Words and n-grams are compared by 64-bit hashes, which are deterministic across machines and runs.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.arrays import flatten_bytes, mix64, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

_NON_WHITESPACE_MASK = np.array(
    [byte not in WHITE_SPACE for byte in range(256)], np.uint8
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts. ``starts`` and ``ends`` are byte offsets into ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array, byte_classes: np.ndarray = _NON_WHITESPACE_MASK
) -> TokenizedTexts:
    """Split texts into runs of bytes of the same class. Class 0 bytes are delimiters."""
    data, bounds = flatten_bytes(texts)
    classes = np.pad(byte_classes[data], 1)
    is_boundary = classes[1:] != classes[:-1]
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    starts = splits[classes[splits + 1] > 0]
    ends = splits[classes[splits] > 0]
    hashes = _hash_byte_ranges(data, starts, ends)
    return TokenizedTexts(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each non-empty range of ``data``, eight bytes at a time."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    excess_bits = 8 * np.maximum(chunk_starts + 8 - np.repeat(ends, chunk_counts), 0)
    chunk_hashes = mix64(uint64_windows[chunk_starts] << excess_bits.view(np.uint64))
    return mix64(
        hash_sequences(chunk_hashes, lengths_to_offsets(chunk_counts))
        + lengths.view(np.uint64)
    )


def hash_sequences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine each list of hashes into a single order-sensitive hash."""
    positional_hashes = mix64(
        hashes + concat_ranges(1, np.diff(offsets)).view(np.uint64) * _HASH_MULTIPLIER
    )
    return np.diff(np.pad(positional_hashes, (1, 0)).cumsum()[offsets])


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of all ``width``-word shingles in each list of word hashes.

    A list shorter than ``width`` produces one shingle, and an empty list produces none.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    list_lengths = np.repeat(lengths, counts)
    padded = np.pad(hashes, (0, width))
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(width):
        shingles = shingles * _HASH_MULTIPLIER + padded[position:][starts] * (
            list_lengths > position
        )
    return mix64(shingles), lengths_to_offsets(counts)


def sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list and remove its duplicate values."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
