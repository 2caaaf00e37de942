"""Suffix array and longest common prefix (LCP) construction for one shard of text.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting", 2009). LCP values are computed in text order (Kärkkäinen, Manzini and Puglisi,
"Permuted Longest-Common-Prefix Array", 2009).
"""

from __future__ import annotations

import numpy as np

from tollscope.llm.arrays import lengths_to_offsets, concat_ranges, run_starts

PENDING = -1
# An induction pass vectorizes over the slots that are ready; below this count a scalar loop is faster.
MIN_CHUNK_SLOTS = 32
MAX_CHUNK_SLOTS = 1 << 15


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offset of every suffix of ``data``, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:] if data else np.zeros(0, np.intp)


def compute_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in ``suffix_array``.

    Most values are reducible, i.e. one less than the previous position's. Only the rest need byte comparisons.
    """
    size = len(data)
    padded = data + bytes(8)
    symbols = np.frombuffer(padded, np.uint8)
    words = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(previous) == 1) & (
        symbols[previous[:-1]] == symbols[:size][:-1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    lengths = np.zeros(len(irreducible), np.intp)
    active = np.arange(len(irreducible))
    left = irreducible
    right = previous[irreducible]
    while len(active):
        diff_bits = words[left] ^ words[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        lengths[active] += step
        still_matching = np.flatnonzero(step == 8)
        active = active[still_matching]
        left = left[still_matching] + 8
        right = right[still_matching] + 8
    return np.repeat(
        lengths + irreducible, np.diff(irreducible, append=size)
    ) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. ``symbols`` must end with a 0 sentinel that occurs nowhere else."""
    is_s_type = _s_type_mask(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    substring_order = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    lms_order = (np.cumsum(is_lms) - 1)[substring_order[is_lms[substring_order]]]
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if names.max() < len(names) - 1:
        lms_order = _sort_suffixes(names)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def _s_type_mask(symbols: np.ndarray) -> np.ndarray:
    starts = run_starts(symbols)
    is_s_type_run = np.append(symbols[starts[:-1]] < symbols[starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(starts, append=len(symbols)))


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its dense rank, so equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    left = concat_ranges(starts[same_length], lengths[same_length])
    right = left + np.repeat(
        starts[same_length + 1] - starts[same_length], lengths[same_length]
    )
    is_new = np.ones(len(lms_order), bool)
    is_mismatch = symbols[left] != symbols[right]
    is_new[same_length + 1] = np.logical_or.reduceat(
        is_mismatch, lengths_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.cumsum(is_new) - 1
    names = np.empty(len(lms_order), np.min_scalar_type(ranks[-1]))
    names[lms_order] = ranks
    return names


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the sorted LMS positions: L-type suffixes first, then S-type."""
    size = len(symbols)
    counts = np.bincount(symbols)
    bucket_ends = np.cumsum(counts)
    s_type_counts = np.bincount(symbols[is_s_type], minlength=len(counts))
    type_counts = np.column_stack([counts - s_type_counts, s_type_counts]).ravel()
    is_s_type_slot = np.repeat(np.tile([False, True], len(counts)), type_counts)
    # Unused slots hold position 0, from which nothing is induced.
    suffix_array = np.where(is_s_type_slot, 0, PENDING)
    buckets = symbols[sorted_lms]
    lms_ends = np.cumsum(np.bincount(buckets, minlength=len(counts)))
    suffix_array[np.arange(len(sorted_lms)) + (bucket_ends - lms_ends)[buckets]] = (
        sorted_lms
    )
    _induction_pass(
        suffix_array, np.roll(symbols * ~is_s_type, 1), bucket_ends - counts
    )
    is_s_type_slot[0] = False
    reversed_array = np.where(is_s_type_slot, PENDING, suffix_array)[::-1].copy()
    _induction_pass(reversed_array, np.roll(symbols * is_s_type, 1), size - bucket_ends)
    return reversed_array[::-1]


def _induction_pass(
    suffix_array: np.ndarray, prev_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``suffix_array`` and write each entry's preceding position to the next free slot of its bucket.

    ``prev_buckets`` maps each position to its predecessor's bucket, or to 0 if this pass should skip it.
    ``bucket_heads`` tracks the next free slot of each bucket.
    """
    slots = suffix_array.data
    prev_buckets_view = prev_buckets.data
    heads_view = bucket_heads.data
    cursor, chunk_size = 0, MIN_CHUNK_SLOTS
    while cursor < len(suffix_array):
        ready = suffix_array[cursor : cursor + chunk_size]
        min_index = int(ready.argmin())
        if ready[min_index] == PENDING:
            ready = ready[:min_index]
        chunk_size = min(2 * len(ready) + 8 * MIN_CHUNK_SLOTS, MAX_CHUNK_SLOTS)
        if len(ready) < MIN_CHUNK_SLOTS:
            for position in slots[cursor : cursor + 2 * MIN_CHUNK_SLOTS]:
                if bucket := prev_buckets_view[position]:
                    slots[heads_view[bucket]] = position - 1
                    heads_view[bucket] += 1
            cursor += 2 * MIN_CHUNK_SLOTS
            continue
        cursor += len(ready)
        buckets = prev_buckets[ready]
        selected = buckets.nonzero()[0]
        selected = selected[buckets[selected].argsort(kind="stable")]
        buckets = buckets[selected].astype(np.intp)
        targets = (
            bucket_heads[buckets]
            + np.arange(len(selected))
            - buckets.searchsorted(buckets)
        )
        suffix_array[targets] = ready[selected] - 1
        np.add.at(bucket_heads, buckets, 1)
