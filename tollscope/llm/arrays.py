"""Small NumPy and Arrow idioms for work inside a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths begin, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``[start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins.nonzero()[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit values that lets high and low bits affect each other."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    """64-bit hashes that are the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, in order."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count]
    for shift in range(1, size):
        hashes = mix64(hashes) + word_hashes[shift : shift + count]
    return hashes


def content_and_offsets(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and where each begins; the reverse of :func:`binary_slices`."""
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
