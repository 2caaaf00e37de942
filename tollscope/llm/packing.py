"""Pack documents into fixed-length training sequences in document id order."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tollscope.llm.arrays import binary_slices, concat_ranges
from tollscope.llm.blocks import BLOCK_BYTES, BlockedCorpus
from tollscope.llm.spaced_words import WhitespaceWordTokenizer
from tollscope.llm.word_table import TokenizedBlock, tokenize_blocks

TOKENIZER = "word_bpe_49k.json"
SENTENCE_TERMINATORS = (".", "!", "?", '."', "。")
SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length and the penalties for cutting inside a document, measured in padding tokens.

    A sentence is cut only if it is longer than ``long_sentence``, and only at a multiple of ``stride``.
    """

    capacity: int = 4096
    between_sentences: int = 16
    inside_sentence: int = 64
    long_sentence: int = 128
    stride: int = 16


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str = TOKENIZER,
    end_id: int = 2,
    costs: PackingCosts = PackingCosts(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split the token stream into sequences, minimizing total padding plus cut penalties.

    Returns one row per document segment: its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers.
    Sequence ids increase with document ids but are not consecutive: each block of ``block_bytes`` of
    text is packed optimally and independently, which adds at most one extra sequence per block.

    Each document ends with ``end_id``; a null or empty text yields only that token. Duplicate rows are
    packed once per occurrence, and rows with a null id come last. Ties are broken in favor of the later cut.
    A long document spans as many sequences as needed. Other columns are ignored, and empty input returns
    no rows.
    """
    tokenizer = WhitespaceWordTokenizer(documents.sparkSession, tokenizer_path, end_id)
    blocks = BlockedCorpus.by_id_range(documents, block_bytes)
    return tokenize_blocks(
        blocks, tokenizer, partial(_pack_block, costs, end_id), SEGMENT_SCHEMA
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the minimum-cost cuts from 0 to the last of the sorted ``positions``, at most ``capacity`` apart.

    Total padding is ``capacity`` per sequence minus a constant, so the optimal path to a position extends
    the cheapest path ending within ``capacity`` of it. A monotonic queue tracks this sliding-window minimum.
    """
    queue = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - capacity:
            queue.popleft()
        best = queue[0]
        cost = best[0] + capacity + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, best))
    cuts, node = [], queue[-1]
    while node:
        _, position, node = node
        cuts.append(position)
    return cuts[::-1]


def _sentence_end_offsets(block: TokenizedBlock) -> np.ndarray:
    """Return the token offset after each sentence's last word, counting the end tokens of earlier documents."""
    terminator_masks = (
        pc.ends_with(block.words.dictionary, terminator)
        for terminator in SENTENCE_TERMINATORS
    )
    last_words = np.flatnonzero(
        reduce(pc.or_, terminator_masks).to_numpy(False)[block.words.indices.to_numpy()]
    )
    return (
        block.first_ids[last_words + 1]
        + block.first_words.searchsorted(last_words, side="right")
        - 1
    )


def _candidate_cuts(
    costs: PackingCosts, document_ends: np.ndarray, sentence_ends: np.ndarray
) -> tuple[list[int], list[int]]:
    ends = np.sort(np.concatenate([[0], document_ends, sentence_ends]), kind="stable")
    lengths = np.diff(ends)
    stride = min(costs.stride, costs.capacity)
    cut_counts = np.where(
        lengths > min(costs.long_sentence, costs.capacity), (lengths - 1) // stride, 0
    )
    mid_sentence_cuts = np.repeat(ends[:-1], cut_counts) + stride * concat_ranges(
        np.ones_like(cut_counts), cut_counts
    )
    positions = np.sort(
        np.append(ends[1:][lengths > 0], mid_sentence_cuts), kind="stable"
    )
    penalties = np.full(len(positions), costs.between_sentences)
    penalties[positions.searchsorted(mid_sentence_cuts)] = costs.inside_sentence
    penalties[positions.searchsorted(document_ends)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_block(costs: PackingCosts, end_id: int, block: TokenizedBlock) -> pa.Table:
    ids, doc_offsets = block.ended_with(end_id)
    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(costs, doc_offsets[1:], _sentence_end_offsets(block)),
            costs.capacity,
        )
    )
    boundaries = np.union1d(cuts, doc_offsets)
    starts = boundaries[:-1]
    doc_indices, sequence_indices = (
        offsets.searchsorted(starts, side="right") - 1
        for offsets in (doc_offsets, cuts)
    )
    segments = {
        "doc_id": block.doc_ids.take(doc_indices),
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": (block.number << 32) + sequence_indices,
        "offset": starts - cuts[sequence_indices],
        "ids": binary_slices(ids.astype("<u4").view(np.uint8), 4 * boundaries),
    }
    return pa.table(segments)
