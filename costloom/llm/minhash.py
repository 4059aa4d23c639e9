"""MinHash signatures, split into bands for locality-sensitive hashing (LSH)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from costloom.llm.arrays import mix64


class Banding(NamedTuple):
    """LSH parameters: two sets collide if all ``rows`` MinHash values match in any of ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(similarity: float, recall: float, max_hashes: int) -> Banding:
    """Return a banding that achieves at least ``recall`` for pairs at or above ``similarity``.

    Uses as many rows per band as ``max_hashes`` allows, to minimise false positives, and then the
    fewest bands that reach the target recall.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(similarity) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at {similarity}."
    )


def compute_band_keys(
    hashes: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row of band keys for each non-empty list of well-mixed 64-bit hashes."""
    values = (hashes >> 32).astype(np.uint32)
    seeds = mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    keys = np.empty((len(offsets) - 1, banding.bands), np.uint64)
    for band, band_seeds in enumerate(seeds.reshape(banding)):
        key = np.full(len(keys), band_seeds[0])
        # Multiplying by an odd number permutes the 32-bit integers.
        for multiplier in band_seeds.astype(np.uint32) | 1:
            key = mix64(key + np.minimum.reduceat(values * multiplier, offsets[:-1]))
        keys[:, band] = key
    return keys
