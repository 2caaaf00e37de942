"""Route all copies of a window to the same shard, so that repeated passages can be deduplicated.

A *window* is a string of ``width`` bytes. It is first keyed by its *anchor* (minimizer): the substring with the
smallest hash among those three fifths of its length. Adjacent windows usually share an anchor. The fallback
key, used only when the anchor is a hot key, is the hash of the whole window.

Both kinds of key use the same shuffle. Every block reports its distinct keys, and each shared key is assigned
a *home*: a routing ID derived from the small corpus region where the key first occurs. A duplicated passage
therefore splits into a few long spans with one home each, and each home has few keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from tollscope.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from tollscope.llm.blocks import Block
from tollscope.llm.parcels import SORTED_METADATA

REGION_BYTES = 512
LOAD_UNIT = 128
WINDOWS_PER_SLICE = 8192
KEYS_PER_CHUNK = 1 << 19
# Sentinel home assigned to hot anchors.
NO_PARTITION = -1
# Spans with a hot anchor are split at this many windows, so that periodic text yields identical spans.
HOT_SPAN_WINDOWS = 64

TAG_FIELD = pa.field("tag", pa.int32(), metadata=SORTED_METADATA)
KEY_STATS_SCHEMA = pa.schema(
    [TAG_FIELD, ("region", pa.int16()), ("load", pa.int16()), ("shared", pa.bool_())]
)
ASSIGNMENT_SCHEMA = pa.schema([TAG_FIELD, ("home", pa.int32())])


class PartitionLayout(NamedTuple):
    width: int
    partitions: int


class KeyedSpans(NamedTuple):
    """Spans of consecutive windows that share a key. ``wholes`` holds the index of each span's parent text or run.

    A key packs the partition ID of an anchor or window (high bits) with a *tag*: 32 more bits of its hash.
    """

    keys: np.ndarray
    wholes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class RoutedSpans(NamedTuple):
    """Spans of consecutive windows that share a home, ordered by position in their block."""

    starts: np.ndarray
    ends: np.ndarray
    homes: np.ndarray

    def with_a_home(self) -> RoutedSpans:
        return RoutedSpans(*(values[self.homes != NO_PARTITION] for values in self))

    def under_frequent_anchors(self) -> RoutedSpans:
        split_counts = -((self.starts - self.ends) // HOT_SPAN_WINDOWS) * (
            self.homes == NO_PARTITION
        )
        starts, ends, homes = (values.repeat(split_counts) for values in self)
        starts += HOT_SPAN_WINDOWS * concat_ranges(
            np.zeros_like(split_counts), split_counts
        )
        return RoutedSpans(starts, np.minimum(starts + HOT_SPAN_WINDOWS, ends), homes)

    def as_note(self) -> bytes:
        fields = np.concatenate(
            [np.diff(self.starts, prepend=0), self.ends - self.starts, self.homes]
        )
        return zstandard.compress(fields.astype(np.int32), 1)

    @classmethod
    def from_note(cls, payload: bytes) -> RoutedSpans:
        deltas, lengths, homes = np.frombuffer(
            zstandard.decompress(payload), np.int32
        ).reshape(3, -1)
        return cls(deltas.cumsum(), deltas.cumsum() + lengths, homes)


class PartitionAssignments:
    """Lookup table from each of a block's shared keys to its assigned home."""

    def __init__(self, assignments: pa.Table):
        partitions = assignments["sender"].to_numpy().astype(np.int64)
        tags = assignments["tag"].to_numpy()
        self._keys = pd.Index(partitions << 32 | tags.view(np.uint32))
        self._homes = assignments["home"].to_numpy()

    def routes(self, keyed_spans: KeyedSpans) -> RoutedSpans:
        key_idx = self._keys.get_indexer(keyed_spans.keys)
        shared_idx = np.flatnonzero(key_idx >= 0)
        _, parent_ids, starts, ends = (values[shared_idx] for values in keyed_spans)
        homes = self._homes[key_idx[shared_idx]]
        is_start = homes == NO_PARTITION
        is_start[:1] = True
        is_start[1:] |= (
            (ends[:-1] != starts[1:])
            | (homes[:-1] != homes[1:])
            | (parent_ids[:-1] != parent_ids[1:])
        )
        return RoutedSpans(
            starts[is_start],
            np.maximum.reduceat(ends, np.flatnonzero(is_start)),
            homes[is_start],
        )


def text_start_offsets(block: Block) -> np.ndarray:
    """Return each text's offset in the block, leaving a one-byte gap so that spans never cross text boundaries."""
    return lengths_to_offsets([len(text) + 1 for text in block.texts])


def key_by_anchor(layout: PartitionLayout, block: Block) -> KeyedSpans:
    text_starts = text_start_offsets(block)
    overlap = layout.width - 1
    hashes = [np.zeros(0, np.uint64)]
    starts = [np.zeros(0, np.int64)]
    for text, base in zip(block.texts, text_starts.tolist()):
        for offset in range(0, len(text) - overlap, WINDOWS_PER_SLICE):
            anchors = _window_anchor_hashes(
                text[offset : offset + WINDOWS_PER_SLICE + overlap], layout.width
            )
            boundaries = run_starts(anchors)
            hashes.append(anchors[boundaries])
            starts.append(boundaries + (base + offset))
    hashes = np.concatenate(hashes)
    starts = np.concatenate(starts)
    text_idx = np.repeat(
        np.arange(len(block.texts)), np.diff(starts.searchsorted(text_starts))
    )
    ends = text_starts[text_idx + 1] - layout.width
    np.minimum(ends[:-1], starts[1:], out=ends[:-1])
    return KeyedSpans(_keys(layout, hashes), text_idx, starts, ends)


def key_by_window(layout: PartitionLayout, runs: pa.Table) -> Iterator[KeyedSpans]:
    """Key each window in ``runs`` (``start``, ``end``, ``text``) by its hash, in one or more bounded-size chunks."""
    window_counts = runs["end"].to_numpy() - runs["start"].to_numpy()
    for first, end in pairwise(
        [*run_starts(lengths_to_offsets(window_counts) // KEYS_PER_CHUNK), len(runs)]
    ):
        data = b"".join([*runs["text"][first:end].to_pylist(), bytes(8)])
        chunk_counts = window_counts[first:end]
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        positions = concat_ranges(
            lengths_to_offsets(chunk_counts + layout.width - 1)[:-1], chunk_counts
        )
        hashes = mix64(words[positions + (layout.width - 8)])
        for offset in range(0, layout.width - 8, 8):
            hashes = mix64(hashes + words[positions + offset])
        starts = concat_ranges(runs["start"][first:end].to_numpy(), chunk_counts)
        yield KeyedSpans(
            _keys(layout, hashes),
            np.arange(first, end).repeat(chunk_counts),
            starts,
            starts + 1,
        )


def report(layout: PartitionLayout, keyed_spans: KeyedSpans) -> pa.Table:
    """Return each distinct key's first region, its load, and whether it occurs in more than one text or run."""
    keys, parent_ids, starts, ends = keyed_spans
    order = keys.argsort()
    group_starts = run_starts(keys[order])
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    load = -(
        -np.add.reduceat((ends - starts + layout.width - 1)[order], group_starts)
        // LOAD_UNIT
    )
    reports = {
        "tag": keys[first].astype(np.int32),
        "region": (starts[first] // REGION_BYTES).astype(np.int16),
        "load": np.minimum(load, np.iinfo(np.int16).max).astype(np.int16),
        "shared": parent_ids[first] != parent_ids[last],
        "receiver": keys[first] >> 32,
    }
    return pa.table(reports)


def assign_homes(frequent_bytes: float, reports: pa.Table) -> Iterator[pa.Table]:
    """Assign a home to each shared key. Hot keys, whose load exceeds ``frequent_bytes``, get ``NO_PARTITION``."""
    num_chunks = len(reports) // KEYS_PER_CHUNK + 1
    chunk_ids = (reports["tag"].to_numpy().view(np.uint32) >> 16) * num_chunks >> 16
    yield pa.concat_tables(
        _build_assignments(reports.filter(chunk_ids == i), frequent_bytes)
        for i in range(num_chunks)
    )


def _build_assignments(reports: pa.Table, frequent_bytes: float) -> pa.Table:
    """Return the home of each shared tag, with one row per block that reported it."""
    tag_sender_keys = (
        reports["tag"].to_numpy().astype(np.int64) << 32 | reports["sender"].to_numpy()
    )
    order = tag_sender_keys.argsort()
    columns = reports.select([*KEY_STATS_SCHEMA.names, "sender"]).columns
    tags, regions, loads, is_shared, senders = (
        column.to_numpy()[order] for column in columns
    )
    group_starts = run_starts(tags)
    group_sizes = np.diff(group_starts, append=len(tags))
    locations = senders.astype(np.uint64) << np.uint64(16) | regions.view(np.uint16)
    homes = (
        mix64(np.minimum.reduceat(locations, group_starts)) >> np.uint64(33)
    ).astype(np.int32)
    homes[
        np.add.reduceat(loads, group_starts, dtype=np.int64) * LOAD_UNIT
        > frequent_bytes
    ] = NO_PARTITION
    distinct_idx = run_starts(tag_sender_keys[order])
    shared_idx = distinct_idx[
        (np.repeat(group_sizes > 1, group_sizes) | is_shared)[distinct_idx]
    ]
    return pa.table(
        {
            "tag": tags[shared_idx],
            "home": np.repeat(homes, group_sizes)[shared_idx],
            "receiver": senders[shared_idx],
        }
    )


def _window_anchor_hashes(data: bytes, width: int) -> np.ndarray:
    anchor_size = max(8, width * 3 // 5)
    words = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    num_substrings = len(data) - anchor_size + 1
    hashes = words[anchor_size - 8 :] * HASH_MULTIPLIER
    for offset in range(0, anchor_size - 8, 8):
        hashes += words[offset : offset + num_substrings]
        hashes *= HASH_MULTIPLIER
    covered = 1
    candidates_per_window = width - anchor_size + 1
    while step := min(covered, candidates_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _keys(layout: PartitionLayout, hashes: np.ndarray) -> np.ndarray:
    mixed = mix64(hashes).view(np.int64)
    return (mixed >> 32) % layout.partitions << 32 | mixed & 0xFFFFFFFF
