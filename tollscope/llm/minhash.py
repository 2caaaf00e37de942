"""Text shingling and MinHash sketches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_128_digest

from tollscope.llm.arrays import hash_strings, run_starts, mix64, shingle_hashes

SKETCH_SCHEMA = "struct<n_shingles:long,fingerprint:binary,signature:array<tinyint>,buckets:array<long>>"
SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    With 40 bands of 5 hashes, the false negative rate at exactly 80% similarity is one in eight million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5
    seed: int = 0

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHash values: six standard deviations below the mean at the threshold."""
        num_hashes = self.bands * self.band_size
        threshold = self.percent / 100
        return math.floor(
            num_hashes * threshold
            - 6 * math.sqrt(num_hashes * threshold * (1 - threshold))
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text shorter than a shingle forms a single one."""
        words = hash_strings(text.lower().split())
        hashes = np.sort(shingle_hashes(words, min(self.shingle_words, len(words))))
        return hashes[run_starts(hashes)]

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        """Return the shingle count, set fingerprint, 8-bit signature and one bucket per band (none if empty)."""
        shingles = self.shingles(text)
        multipliers, offsets, band_weights = self._hash_functions
        keys = mix64(shingles).astype(np.uint32)
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
            hashed = keys[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
            hashed += offsets
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        buckets = (min_hashes.reshape(band_weights.shape) * band_weights).sum(axis=1)
        signature = min_hashes.astype(np.int8)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            signature,
            buckets if len(shingles) else buckets[:0],
        )

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Coefficients for universal multiply-add-shift hashing, and weights that hash a band to a bucket key."""
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            1 << 32, size=(2, self.bands * self.band_size), dtype=np.uint32
        )
        return (
            multipliers | 1,
            offsets,
            rng.integers(1 << 63, size=(self.bands, self.band_size)) | 1,
        )
