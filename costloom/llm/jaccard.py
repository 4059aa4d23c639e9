"""An exact Jaccard threshold, with bounds for pruning pairs without comparing their sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, floor

from costloom.llm.arrays import to_list_array

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

_BITMAP_WORDS = 8


def parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a bitmap per set in which each element flips one bit (Sandes, Teodoro and Melo, 2020).

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    num_sets = len(offsets) - 1
    bit_positions = hashes % (64 * _BITMAP_WORDS)
    words = np.zeros((num_sets, _BITMAP_WORDS), np.uint64)
    set_indices = np.repeat(np.arange(num_sets), np.diff(offsets))
    np.bitwise_xor.at(
        words, (set_indices, bit_positions // 64), np.uint64(1) << bit_positions % 64
    )
    return to_list_array(
        words.view(np.int64).ravel(), np.arange(num_sets + 1) * _BITMAP_WORDS
    )


class JaccardThreshold:
    """A threshold that two sets meet if their Jaccard similarity is at least ``similarity``."""

    def __init__(self, similarity: float) -> None:
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        self.part, self.whole = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def is_met(
        self, overlap: Column, first_size: Column, second_size: Column
    ) -> Column:
        """Return whether two sets with ``overlap`` elements in common meet the threshold."""
        return overlap * self.whole >= (first_size + second_size - overlap) * self.part

    def reach(self, size: Column, max_overlap: Column) -> Column:
        """Return the largest set size that a set of ``size`` can match given ``max_overlap``."""
        max_total_size = floor(
            max_overlap.cast("long") * (self.part + self.whole) / self.part
        )
        return max_total_size - size

    def bitmaps_allow(self, first: Column, second: Column) -> Column:
        """Return whether two sets pass the bitmap filter and could therefore match.

        Each struct has a ``size``, a ``bitmap`` and a count of ``unique`` elements that are
        excluded from the bitmap.
        """
        xor_words = (
            first["bitmap"][i].bitwiseXOR(second["bitmap"][i])
            for i in range(_BITMAP_WORDS)
        )
        min_difference = sum(
            map(bit_count, xor_words), first["unique"] + second["unique"]
        )
        total_size = first["size"].cast("long") + second["size"]
        return min_difference * (self.whole + self.part) <= total_size * (
            self.whole - self.part
        )
