"""Min-max hashing of word shingles (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and likewise for the maximum. Keeping both gives a signature of 2k values for k hash
evaluations per shingle. Minimum and maximum collisions are negatively correlated, so the estimate,
while still unbiased, has slightly lower variance than one based on 2k independent minima.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.words import distinct_sorted, split_words, window_hashes

# Number of shingles permuted per batch, chosen so that the permuted values fit in the CPU cache.
_SHINGLES_PER_BATCH = 512


class MinMaxHash:
    """Computes shingle sets, min-max signatures and locality-sensitive hashing (LSH) buckets.

    Two sets with similarity s share no bucket with probability (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 3e-7 at s = 0.8 and 2e-11 at s = 0.85, while sets with
    s = 0.1 collide with probability 6e-6.
    """

    def __init__(
        self, shingle_words: int = 5, bands: int = 64, band_rows: int = 7, seed: int = 0
    ):
        if min(shingle_words, bands, band_rows) < 1 or bands % 2:
            raise ValueError(
                "shingle_words and band_rows must be positive, and bands positive and even"
            )
        self.shingle_words = shingle_words
        rng = np.random.default_rng(seed)
        self._permutations = (
            rng.integers(2**32, size=bands * band_rows // 2, dtype=np.uint32) | 1
        )
        self._band_weights = (
            rng.integers(2**64, size=(bands, band_rows), dtype=np.uint64) | 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text. A short text forms one shingle."""
        words = split_words(pc.ascii_lower(texts))
        return [
            distinct_sorted(window_hashes(hashes, min(self.shingle_words, len(hashes))))
            for hashes in words.per_text(words.hashes())
        ]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per set, with all minima before all maxima so that no band mixes them."""
        minima = np.full(
            (len(shingle_sets), len(self._permutations)), 2**32 - 1, np.uint32
        )
        maxima = np.zeros_like(minima)
        for shingles, min_hashes, max_hashes in zip(shingle_sets, minima, maxima):
            # Multiplying by an odd number permutes the odd 32-bit integers.
            odd_hashes = (shingles ^ (shingles >> 32)).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    odd_hashes[start : start + _SHINGLES_PER_BATCH, None]
                    * self._permutations
                )
                np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
                np.maximum(max_hashes, permuted.max(axis=0), out=max_hashes)
        return np.hstack([minima, maxima])

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per set with a 64-bit bucket key per band. Keys from different bands do not collide."""
        banded = self.signatures(shingle_sets).reshape(
            len(shingle_sets), *self._band_weights.shape
        )
        return np.einsum("sbr,br->sb", banded, self._band_weights).view(np.int64)
