"""Exact substring deduplication, using suffix arrays over shards of the corpus.

A *window* is a string of ``width`` bytes. All copies of a window must be in the same shard for its suffix
array to find them, so :mod:`window_routing` assigns them a common logical partition (the ``home`` column).

1. Windows whose anchor occurs in only one document cannot be duplicates and stay in their block. Windows
   with a shared anchor are shuffled to that anchor's partition, as *runs* of consecutive windows.
2. A *hot* anchor, common in logs or templated pages, would skew its partition, so it is split by window
   hash. For a window that occurs once, only that key is shuffled. The others are also sent as runs, through
   an extra shuffle (the ``detour`` flag) that deduplicates identical runs across blocks, so their partition
   receives only the distinct substrings of its region.
3. Each task packs partitions into shards, builds a suffix array per shard, and flags every window that also
   occurs under a smaller document id. These *duplicate spans* are sent back to their source blocks.

Identical runs are deduplicated before every shuffle: a run from a later document becomes a duplicate span
immediately, and a repeat within one document becomes a *reference*, which inherits the duplicate spans of
the first occurrence. Hashes are only used for routing: every removal is based on a byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollscope.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from tollscope.llm.blocks import BLOCK_BYTES, MAX_DOC_ID, Block, BlockedCorpus
from tollscope.llm.corpus import with_text
from tollscope.llm.parcels import SORTED_METADATA
from tollscope.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tollscope.llm.window_routing import (
    ASSIGNMENT_SCHEMA,
    KEY_STATS_SCHEMA,
    PartitionAssignments,
    PartitionLayout,
    RoutedSpans,
    assign_homes,
    key_by_anchor,
    key_by_window,
    report,
    text_start_offsets,
)

WINDOW_BYTES = 50
SHARD_BYTES = 1 << 20
RUNS_PER_CHUNK = 1 << 16
# An anchor is a hot key if the total size of its runs exceeds this threshold.
HOT_KEY_BYTES = 256 << 10

# Serialized routes that a block sends to itself, to avoid computing its anchors a third time.
PAYLOAD_FIELD = pa.field("note", pa.binary())
# A range of windows from start to end within a block. The row is a run if text is set, a reference if
# source is set, and otherwise a duplicate span.
SPAN_SCHEMA = pa.schema(
    [
        ("block", pa.int32()),
        pa.field("start", pa.int64(), metadata=SORTED_METADATA),
        pa.field("end", pa.int64(), metadata=SORTED_METADATA),
        pa.field("doc_id", pa.int64(), metadata=SORTED_METADATA),
        ("home", pa.int32()),
        ("detour", pa.bool_()),
        ("text", pa.binary()),
        ("source", pa.int64()),
    ]
)
RESULT_SCHEMA = "n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
BOOKMARKS_COLUMN = "bookmarks"


def repeated_passages(
    documents: DataFrame,
    *carried: Column,
    width: int = WINDOW_BYTES,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    frequent_bytes: int = HOT_KEY_BYTES,
) -> DataFrame:
    """Find every byte covered by a ``width``-byte window that also occurs in a document with a smaller id.

    Returns, per row, ``doc_id``, the ``carried`` pass-through columns, ``n_bytes``, the maximal ``removed``
    byte ranges and the ``kept`` bytes. With ``whole_characters``, ranges are expanded to UTF-8 character
    boundaries. If a pass-through column is named ``bookmarks``, its array of code point offsets into the
    text is adjusted for the removed ranges.

    Matches never span documents and are evaluated against the original input. Repeats within a document are
    kept, and rows with the same id are not deduplicated against each other. A null id is treated as the
    largest. Nothing is removed from null or empty texts, or from texts shorter than ``width`` bytes; long
    texts are searched in full. Other columns are ignored, and empty input returns no rows.
    """
    if width < 8:
        raise ValueError("width must be at least 8 bytes")
    blocks = BlockedCorpus.by_hash(documents, *carried, block_bytes=block_bytes)
    layout = PartitionLayout(width, blocks.count)
    anchor_stats = blocks.visit(partial(_emit_anchor_stats, layout), KEY_STATS_SCHEMA)
    anchor_assignments = blocks.deliver(
        anchor_stats, partial(assign_homes, frequent_bytes), ASSIGNMENT_SCHEMA
    )
    window_stats = blocks.revisit(
        anchor_assignments,
        partial(_emit_window_stats, layout),
        KEY_STATS_SCHEMA.append(PAYLOAD_FIELD),
    )
    window_assignments = blocks.deliver(
        window_stats, _assign_window_partitions, ASSIGNMENT_SCHEMA.append(PAYLOAD_FIELD)
    )
    runs = blocks.revisit(window_assignments, partial(_emit_runs, layout), SPAN_SCHEMA)
    first_pass_spans = blocks.deliver(
        runs, partial(_search_shards, layout), SPAN_SCHEMA
    )
    resolved_spans = blocks.deliver(
        first_pass_spans, partial(_search_shards, layout), SPAN_SCHEMA
    )
    schema = StructType(
        [
            *blocks.rows.drop("block", "packed").schema,
            *StructType.fromDDL(RESULT_SCHEMA),
        ]
    )
    return blocks.finish(
        resolved_spans,
        partial(_remove_duplicate_spans, width, whole_characters),
        schema,
    )


def remove_repeated_passages(
    documents: DataFrame, width: int = WINDOW_BYTES
) -> DataFrame:
    """Return the same rows and columns, with the :func:`repeated_passages` removed from each text."""
    deduplicated_df = repeated_passages(
        documents, pack_non_text_columns(), width=width, whole_characters=True
    )
    return unpack_rows_with_text(deduplicated_df, F.col("kept").cast("string"))


def pack_non_text_columns() -> Column:
    """Pack all columns into a pass-through ``row`` struct, whose ``text`` only records whether the text is null."""
    return (
        F.struct("*")
        .withField("text", F.when(F.col("text").isNotNull(), F.lit("")))
        .alias("row")
    )


def unpack_rows_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_non_text_columns`, with a new ``text``."""
    restored = F.col("row").withField("text", F.concat("row.text", text))
    return with_text(
        packed_df.select(restored.alias("row")).select("row.*"), F.col("text")
    )


def _emit_anchor_stats(layout: PartitionLayout, block: Block) -> Iterator[pa.Table]:
    yield report(layout, key_by_anchor(layout, block))


def _emit_window_stats(
    layout: PartitionLayout, block: Block, answers: pa.Table
) -> Iterator[pa.Table]:
    routes = PartitionAssignments(answers).routes(key_by_anchor(layout, block))
    yield pa.table({"note": [routes.as_note()], "receiver": [block.number]})
    hot_runs, _ = _deduplicate_block_runs(
        layout, block, routes.under_frequent_anchors()
    )
    yield from (report(layout, windows) for windows in key_by_window(layout, hot_runs))


def _assign_window_partitions(received: pa.Table) -> Iterator[pa.Table]:
    yield received.filter(received["note"].is_valid()).rename_columns(
        {"sender": "receiver"}
    )
    yield from assign_homes(
        math.inf, received.drop_columns("note").filter(received["note"].is_null())
    )


def _emit_runs(
    layout: PartitionLayout, block: Block, received: pa.Table
) -> Iterator[pa.Table]:
    routes = RoutedSpans.from_note(received["note"].drop_null()[0].as_py())
    assignments = PartitionAssignments(received.filter(received["note"].is_null()))
    direct_runs, direct_duplicates = _deduplicate_block_runs(
        layout, block, routes.with_a_home()
    )
    hot_runs, hot_duplicates = _deduplicate_block_runs(
        layout, block, routes.under_frequent_anchors()
    )
    subrun_routes = zip(*map(assignments.routes, key_by_window(layout, hot_runs)))
    subruns, subrun_duplicates = _deduplicate_block_runs(
        layout, block, RoutedSpans(*map(np.concatenate, subrun_routes))
    )
    runs = pa.concat_tables([direct_runs, _with_detour_flag(subruns, True)])
    yield _route_spans(
        layout, runs, [direct_duplicates, hot_duplicates, subrun_duplicates]
    )


def _deduplicate_block_runs(
    layout: PartitionLayout, block: Block, routes: RoutedSpans
) -> tuple[pa.Table, pa.Table]:
    """Return the first run per distinct text, and the rest as duplicate spans (if their id is larger) or references."""
    starts, ends, partitions = routes
    texts = _extract_substrings(
        b"\n".join(block.texts), starts, ends + layout.width - 1
    ).dictionary_encode()
    codes = texts.indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance.
    first_indices = run_starts(np.maximum.accumulate(codes))
    row_indices = text_start_offsets(block).searchsorted(starts, side="right") - 1
    doc_ids = block.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[row_indices]
    sources = first_indices[codes]
    span_columns = np.full(len(starts), block.number, np.int32), starts, ends
    run_columns = {
        "doc_id": doc_ids[first_indices],
        "home": partitions[first_indices],
        "text": texts.dictionary,
    }
    runs = _build_span_table(
        *(values[first_indices] for values in span_columns), **run_columns
    )
    spans = _build_span_table(
        *span_columns, source=pa.array(starts[sources], mask=doc_ids > doc_ids[sources])
    )
    return _with_detour_flag(runs, False), spans.filter(starts != starts[sources])


def _extract_substrings(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Extract substrings in chunks, since Python bytes objects use twice as much memory as Arrow values."""
    chunk_bounds = zip(
        *(
            np.array_split(offsets, len(offsets) // RUNS_PER_CHUNK + 1)
            for offsets in (starts, ends)
        )
    )
    chunks = (
        [data[a:b] for a, b in zip(chunk_starts.tolist(), chunk_ends.tolist())]
        for chunk_starts, chunk_ends in chunk_bounds
    )
    return pa.concat_arrays([pa.array(chunk, pa.binary()) for chunk in chunks])


def _with_detour_flag(runs: pa.Table, detour: bool) -> pa.Table:
    return runs.set_column(
        runs.column_names.index("detour"), "detour", pa.repeat(detour, len(runs))
    )


def _search_shards(layout: PartitionLayout, arrived: pa.Table) -> Iterator[pa.Table]:
    """Search the runs that reached their assigned partition, forward the other runs, and pass through the rest."""
    spans = arrived.drop_columns("sender")
    runs, duplicate_runs = _split_duplicate_runs(spans.filter(spans["text"].is_valid()))
    is_local = ~runs["detour"].to_numpy()
    duplicate_spans = [
        _find_duplicate_windows(shard, layout.width)
        for shard in _iter_shards(runs.filter(is_local), layout.width)
    ]
    resolved_spans = [
        spans.filter(spans["text"].is_null()),
        duplicate_runs,
        *duplicate_spans,
    ]
    yield _route_spans(
        layout, _with_detour_flag(runs.filter(~is_local), False), resolved_spans
    )


def _split_duplicate_runs(runs: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split runs into those with the smallest document id for their text, and their duplicates."""
    codes = runs["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    min_doc_ids = np.full(len(doc_ids), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    return runs.filter(~is_duplicate), runs.filter(is_duplicate)


def _iter_shards(runs: pa.Table, width: int) -> Iterator[pa.Table]:
    """Pack whole partitions into shards of about ``SHARD_BYTES``.

    Shards with only single-window runs are skipped: those runs are already deduplicated, so nothing can match.
    """
    runs = runs.sort_by("home")
    lengths = _window_counts(runs) + width - 1
    partition_starts = run_starts(runs["home"].to_numpy())
    shard_starts = partition_starts[
        run_starts(lengths_to_offsets(lengths)[partition_starts] // SHARD_BYTES)
    ]
    for start, end in pairwise([*shard_starts, len(runs)]):
        if lengths[start:end].max() > width:
            yield runs[start:end]


def _find_duplicate_windows(shard: pa.Table, width: int) -> pa.Table:
    """Return the spans of windows that also occur in the shard under a smaller document id."""
    data = b"".join(shard["text"].to_pylist())
    window_counts = _window_counts(shard)
    offsets = lengths_to_offsets(window_counts + width - 1)[:-1]
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < width
    )
    positions = concat_ranges(offsets, window_counts)
    run_indices = np.repeat(np.arange(len(shard)), window_counts)
    doc_ids = np.full(len(data), MAX_DOC_ID)
    doc_ids[positions] = shard["doc_id"].to_numpy()[run_indices]
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(doc_ids[suffix_array], group_starts),
        np.diff(group_starts, append=len(data)),
    )
    is_duplicate = (doc_ids > min_doc_ids)[positions]
    starts = (
        positions[is_duplicate]
        + (shard["start"].to_numpy() - offsets)[run_indices[is_duplicate]]
    )
    return _build_duplicate_spans(
        shard["block"].to_numpy()[run_indices[is_duplicate]], starts, starts + 1
    )


def _window_counts(runs: pa.Table) -> np.ndarray:
    return runs["end"].to_numpy() - runs["start"].to_numpy()


def _route_spans(
    layout: PartitionLayout, runs: pa.Table, settled: list[pa.Table]
) -> pa.Table:
    """Route runs to their assigned partition (or by text hash if ``detour`` is set), and other spans to their block."""
    duplicates, references = _split_duplicates_and_references(pa.concat_tables(settled))
    partition_keys = runs["home"].to_numpy().copy()
    is_detour = runs["detour"].to_numpy()
    partition_keys[is_detour] = hash_strings(
        runs["text"].filter(is_detour).to_pylist()
    ) >> np.uint64(33)
    receivers = np.concatenate(
        [partition_keys % layout.partitions, duplicates["block"], references["block"]]
    )
    return pa.concat_tables([runs, duplicates, references]).append_column(
        "receiver", pa.array(receivers)
    )


def _build_span_table(
    block: np.ndarray, start: np.ndarray, end: np.ndarray, **extra_columns: Sequence
) -> pa.Table:
    columns = {"block": block, "start": start, "end": end} | extra_columns
    nulls = pa.nulls(len(start))
    return pa.table(
        {
            field.name: pa.array(columns.get(field.name, nulls), field.type)
            for field in SPAN_SCHEMA
        }
    )


def _build_duplicate_spans(
    blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    block_offsets = blocks.astype(np.int64) << 32
    starts, ends = _merge_ranges(block_offsets + starts, block_offsets + ends)
    return _build_span_table(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)


def _split_duplicates_and_references(settled: pa.Table) -> tuple[pa.Table, pa.Table]:
    duplicates = settled.filter(settled["source"].is_null())
    merged_duplicates = _build_duplicate_spans(
        *(duplicates[name].to_numpy() for name in ("block", "start", "end"))
    )
    return merged_duplicates, settled.filter(settled["source"].is_valid())


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the ranges, which must already be merged."""
    is_boundary = np.zeros(size, bool)
    is_boundary[starts] = is_boundary[ends] = True
    return np.logical_xor.accumulate(is_boundary)


def _repeated_window_ranges(
    settled: pa.Table, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of all duplicate window ranges in a block, after resolving references."""
    duplicates, references = _split_duplicates_and_references(settled)
    is_duplicate = _coverage_mask(
        duplicates["start"].to_numpy(), duplicates["end"].to_numpy(), size
    )
    # Resolve left to right, since the source range of a reference may contain another reference.
    references = references.sort_by("start")
    for start, end, source in zip(
        *(references[name].to_numpy() for name in ("start", "end", "source"))
    ):
        is_duplicate[start:end] = is_duplicate[source : source + end - start]
    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _remove_duplicate_spans(
    width: int, whole_characters: bool, block: Block, settled: pa.Table
) -> pa.Table:
    text_starts = text_start_offsets(block)
    starts, ends = _repeated_window_ranges(settled, text_starts[-1])
    ends += width - 1
    if whole_characters:
        is_continuation = (
            np.frombuffer(b"\n".join([*block.texts, b""]), np.uint8) >> 6 == 0b10
        )
        is_continuation[text_starts[:-1]] = False
        for _ in range(3):
            starts, ends = (
                starts - is_continuation[starts],
                ends + is_continuation[ends],
            )
    starts, ends = removed_ranges = _merge_ranges(starts, ends)
    span_offsets = starts.searchsorted(text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(span_offsets))
    starts, ends = starts - base_offsets, ends - base_offsets
    kept_texts = [
        b"".join(
            text[a:b] for a, b in zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)])
        )
        for text, (lo, hi) in zip(block.texts, pairwise(span_offsets))
    ]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    rows = (
        _with_adjusted_bookmarks(block, removed_ranges)
        if BOOKMARKS_COLUMN in block.rows.column_names
        else block.rows
    )
    result = rows.append_column("n_bytes", pa.array(np.diff(text_starts) - 1))
    result = result.append_column(
        "removed", pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    )
    return result.append_column("kept", pa.array(kept_texts, pa.binary()))


def _with_adjusted_bookmarks(
    block: Block, removed_ranges: tuple[np.ndarray, np.ndarray]
) -> pa.Table:
    """Replace each bookmark with the number of retained characters that precede it."""
    text_starts = text_start_offsets(block)
    bookmarks = block.rows[BOOKMARKS_COLUMN]
    is_kept = ~_coverage_mask(*removed_ranges, text_starts[-1])

    def adjust_offsets(
        text: bytes, text_start: int, offsets: list[int] | None
    ) -> np.ndarray | list | None:
        if not offsets:
            return offsets
        is_char_start = np.frombuffer(text, np.uint8) >> 6 != 0b10
        return lengths_to_offsets(
            is_kept[text_start : text_start + len(text)][is_char_start]
        ).take(offsets, mode="clip")

    column = pa.array(
        list(map(adjust_offsets, block.texts, text_starts, bookmarks.to_pylist())),
        bookmarks.type,
    )
    return block.rows.set_column(
        block.rows.column_names.index(BOOKMARKS_COLUMN), BOOKMARKS_COLUMN, column
    )
