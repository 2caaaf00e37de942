"""Token alignment between two tokenizers, with corpus-wide frequencies of the aligned token pairs.

Tokenizer A is byte-level BPE and B is SentencePiece; both see the text with a leading space. Byte offsets at
which both end a token split a text into *groups*. A *link* is an A token and a B token that overlap by at
least one byte, and the *count* of an id pair is its number of links in the whole corpus.

1. Rows are grouped by their full text. Duplicates are counted map-side, before the shuffle, however many there are.
2. Each distinct text is tokenized and aligned once, and the results are partitioned into blocks of bounded size.
3. Each block emits one partial count per id pair, weighted by the number of copies of each text. The totals are
   joined back to these partial counts, so the pair table is never broadcast or collected, and no pair is a hot key.
4. Each block computes per-text metrics from the totals, and a salted join attaches them to every ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tollscope.llm.arrays import lengths_to_offsets, run_starts
from tollscope.llm.blocks import BLOCK_BYTES, estimate_block_count, repartition_evenly
from tollscope.llm.byte_pairs import TOKENIZER, BytePairTokenizer
from tollscope.llm.chunk_cache import (
    ChunkCache,
    encode_chunk_lists,
    split_text_parts,
    spelled_out,
    slice_text_batches,
)
from tollscope.llm.corpus import doc_id, release_memory, utf8_text
from tollscope.llm.sentence_pieces import (
    WHITESPACE_MARKER,
    MODEL_FILE,
    SentencePieceWordTokenizer,
)
from tollscope.llm.skew import salted_lookup_join
from tollscope.runtime import checkpoint

SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED_SCHEMA = f"text_key binary, copies long, {' long, '.join(SIZE_COLUMNS)} long, groups string, links array<binary>"
CORPUS_METRICS_SCHEMA = "n_best long, count_sum long"
INTERNAL_COLUMNS = ("block", "copies", "links")
# An id pair is packed into one integer: the A id in the low ID_BITS bits, and the B id above them.
ID_BITS = 20
# The separator after an id in the groups string: within a side, after side A, after side B, and at the end.
SEPARATORS = (",", "|", ";", "")


class TokenAlignment:
    """Aligns a corpus's tokens between the tokenizer at ``a_path`` and the model at ``b_path``.

    A text's ``groups`` are formatted as ``a1,a2|b1;a3|b2,b3``, with decimal ids; :func:`parse_groups` parses
    them into arrays. The string is several times as long as the text, so only the ``kept`` expressions over
    it are passed downstream: ``F.col("groups")`` itself, a digest, or nothing.

    Special token strings are treated as ordinary text. A text has no tokens, zero metrics and empty groups if
    it is null or empty, or if it does not round-trip through both tokenizers. Long texts are aligned in full.
    Duplicate rows and rows with a null id are all counted, other columns are ignored, and empty input returns
    no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        *kept: Column,
        a_path: str = TOKENIZER,
        b_path: str = MODEL_FILE,
        block_bytes: int = BLOCK_BYTES,
    ):
        a = BytePairTokenizer(documents.sparkSession, a_path, special_tokens=False)
        b = SentencePieceWordTokenizer(documents.sparkSession, b_path)
        b.require_separable_words()
        if max(len(a.spellings), b.processor.vocab_size()) > 1 << ID_BITS:
            raise ValueError(f"A tokenizer may have at most {1 << ID_BITS} ids")
        self._texts = documents.select(doc_id(), utf8_text().alias("text"))
        self._count = estimate_block_count(documents, block_bytes)
        distinct_df = (
            self._texts.groupBy("text")
            .agg(F.count("*").alias("copies"))
            .select("*", _text_key())
        )
        aligned_df = distinct_df.mapInArrow(partial(_align_texts, a, b), ALIGNED_SCHEMA)
        block = F.pmod(F.hash("text_key"), F.lit(self._count)).alias("block")
        results_df = aligned_df.select(
            block, "text_key", "copies", "links", *SIZE_COLUMNS, *kept
        )
        # All downstream steps reuse this shuffle, so no text is tokenized twice.
        self._blocks = repartition_evenly(results_df, "block", self._count)

    def pair_counts(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id``, its ``count``, and ``is_best`` (highest count for that B id)."""
        a_id = F.col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("a_id")
        return self._totals().select(a_id, "b_id", "count", "is_best")

    def measures(self) -> DataFrame:
        """Return alignment metrics for each input row.

        The columns are ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, the ``kept`` expressions,
        ``n_best`` and ``count_sum``. ``n_best`` counts the links whose pair is the most frequent for its B id,
        ties included, and ``count_sum`` is the sum of the corpus-wide counts of all links.
        """
        block_totals_df = repartition_evenly(
            self._reports().join(self._totals(), "pair"), "sender", self._count
        )
        cogrouped = self._blocks.groupBy("block").cogroup(
            block_totals_df.drop("b_id").groupBy("sender")
        )
        fields = [
            *self._blocks.drop(*INTERNAL_COLUMNS).schema,
            *StructType.fromDDL(CORPUS_METRICS_SCHEMA),
        ]
        metrics_df = cogrouped.applyInArrow(_compute_block_metrics, StructType(fields))
        doc_keys_df = checkpoint(self._texts.select("doc_id", _text_key()))
        return salted_lookup_join(
            doc_keys_df, metrics_df, "text_key", spread_by="doc_id"
        ).drop("text_key")

    def _reports(self) -> DataFrame:
        return self._blocks.groupBy("block").applyInArrow(
            _emit_pair_counts, "sender int, pair long, weight long"
        )

    def _totals(self) -> DataFrame:
        totals_df = self._reports().groupBy("pair").agg(F.sum("weight").alias("count"))
        totals_df = totals_df.withColumn(
            "b_id", F.shiftright("pair", ID_BITS).cast("int")
        )
        # Small enough to broadcast: at most one row per id of tokenizer B.
        max_counts_df = F.broadcast(
            totals_df.groupBy("b_id").agg(F.max("count").alias("highest"))
        )
        is_best = (F.col("count") == F.col("highest")).alias("is_best")
        return totals_df.join(max_counts_df, "b_id").select(
            "pair", "b_id", "count", is_best
        )


def parse_groups(groups: Column) -> Column:
    """Parse a groups string into an array of structs with ``a_ids`` and ``b_ids`` arrays."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.substring_index(group, "|", n), ",").cast("array<int>")
            for n in (1, -1)
        )
        return F.struct(a_ids.alias("a_ids"), b_ids.alias("b_ids"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("text_key")


def _piece_bytes(model: SentencePieceProcessor) -> pa.BinaryArray:
    def id_to_bytes(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(piece_id)
            else piece.replace(WHITESPACE_MARKER, " ").encode()
        )

    return pa.array(map(id_to_bytes, range(model.vocab_size())), pa.binary())


def _decimal_id_strings(vocab_size: int) -> pa.BinaryArray:
    """Build a lookup table of each id's decimal string, with one entry per trailing separator."""
    id_strings = pa.array(np.arange(vocab_size).repeat(len(SEPARATORS))).cast(
        pa.string()
    )
    separators = pa.array(SEPARATORS).take(
        np.tile(np.arange(len(SEPARATORS)), vocab_size)
    )
    return pc.binary_join_element_wise(id_strings, separators, "").cast(pa.binary())


def _align_texts(
    a: BytePairTokenizer,
    b: SentencePieceWordTokenizer,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode_a = a.encoder()
    b_cache = ChunkCache(b.segment)
    vocabs = a.spellings, _piece_bytes(b.processor)
    token_lengths = [pc.binary_length(vocab).to_numpy() for vocab in vocabs]
    id_strings = _decimal_id_strings(max(map(len, vocabs)))

    def align_parts(parts: list[bytes]) -> pa.RecordBatch:
        encodings = encode_a(parts), encode_chunk_lists(
            b.split([part[1:] for part in parts]), b_cache.encode
        )
        expected = pa.array(parts, pa.binary())
        is_lossless = pc.and_(
            *(
                pc.equal(decoded, expected)
                for decoded in map(spelled_out, encodings, vocabs)
            )
        )
        if is_lossless.false_count:
            encodings = [
                pc.if_else(is_lossless, ids, pa.scalar([], ids.type))
                for ids in encodings
            ]
        return pa.record_batch(
            _align_tokens(*encodings, *token_lengths, id_strings)
            | {"faithful": is_lossless}
        )

    for batch in slice_text_batches(batches):
        part_batches, part_counts = split_text_parts(
            [text and b" " + text for text in batch["text"].to_pylist()]
        )
        results = _merge_part_results(
            pa.concat_batches(list(map(align_parts, part_batches))), part_counts
        )
        yield pa.record_batch(
            {"text_key": batch["text_key"], "copies": batch["copies"]} | results
        )


def _merge_part_results(parts: pa.RecordBatch, part_counts: np.ndarray) -> dict:
    """Merge per-part results into per-text results. A text has no tokens if any part fails to round-trip."""
    is_lossless = np.logical_and.reduceat(
        parts["faithful"].to_numpy(False), lengths_to_offsets(part_counts)[:-1]
    )
    if not is_lossless.all():
        parts = parts.filter(is_lossless.repeat(part_counts))
    offsets = lengths_to_offsets(part_counts * is_lossless).astype(np.int32)
    groups, links = (
        pa.ListArray.from_arrays(offsets, parts[name]) for name in ("groups", "links")
    )
    sizes = {
        name: np.diff(lengths_to_offsets(parts[name].to_numpy())[offsets])
        for name in SIZE_COLUMNS
    }
    return sizes | {"groups": pc.binary_join(groups, ";"), "links": links}


def _align_tokens(
    a: pa.ListArray,
    b: pa.ListArray,
    a_lengths: np.ndarray,
    b_lengths: np.ndarray,
    id_strings: pa.BinaryArray,
) -> dict:
    """Align two encodings of the same bytes. Consecutive token boundaries, from either side, delimit exactly one link."""
    a_ids = a.values.to_numpy()
    b_ids = b.values.to_numpy()
    a_offsets = a.offsets.to_numpy().astype(np.int64)
    b_offsets = b.offsets.to_numpy().astype(np.int64)
    a_boundaries = lengths_to_offsets(a_lengths.take(a_ids))
    b_boundaries = lengths_to_offsets(b_lengths.take(b_ids))
    is_a_end, is_b_end = np.zeros((2, a_boundaries[-1] + 1), bool)
    is_a_end[a_boundaries[1:]] = is_b_end[b_boundaries[1:]] = True
    link_ends = np.flatnonzero(is_a_end | is_b_end)
    is_a_end = is_a_end[link_ends]
    is_b_end = is_b_end[link_ends]
    a_indices = lengths_to_offsets(is_a_end)
    b_indices = lengths_to_offsets(is_b_end)
    pairs = b_ids[b_indices[:-1]].astype(np.int64) << ID_BITS | a_ids[a_indices[:-1]]
    link_offsets = link_ends.searchsorted(a_boundaries[a_offsets], side="right")
    group_boundaries = np.append(0, np.flatnonzero(is_a_end & is_b_end) + 1)
    group_offsets = group_boundaries.searchsorted(link_offsets)
    side_sizes = np.column_stack(
        [np.diff(a_indices[group_boundaries]), np.diff(b_indices[group_boundaries])]
    )
    sizes = dict(
        zip(
            SIZE_COLUMNS,
            map(np.diff, (a_offsets, b_offsets, group_offsets, link_offsets)),
        )
    )
    groups = _format_groups(a_ids, b_ids, side_sizes, a_offsets + b_offsets, id_strings)
    return sizes | {"groups": groups, "links": _pack_links(pairs, link_offsets)}


def _format_groups(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    side_sizes: np.ndarray,
    offsets: np.ndarray,
    id_strings: pa.BinaryArray,
) -> pa.StringArray:
    is_a = np.repeat(np.tile([True, False], len(side_sizes)), side_sizes.ravel())
    ids, separators = np.zeros((2, len(is_a)), np.int32)
    ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = a_ids, b_ids
    side_last_indices = np.cumsum(side_sizes) - 1
    separators[side_last_indices[::2]] = SEPARATORS.index("|")
    separators[side_last_indices[1::2]] = SEPARATORS.index(";")
    separators[offsets[offsets > 0] - 1] = SEPARATORS.index("")
    lookup_indices = pa.ListArray.from_arrays(
        offsets.astype(np.int32), ids * len(SEPARATORS) + separators
    )
    return spelled_out(lookup_indices, id_strings).view(pa.string())


def _pack_links(pairs: np.ndarray, link_offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each part's distinct pairs and their counts, sorted and byte-shuffled for better compression."""
    part_prefixes = np.arange(len(link_offsets)) << 2 * ID_BITS
    keys = np.sort(np.repeat(part_prefixes[:-1], np.diff(link_offsets)) | pairs)
    starts = run_starts(keys)
    distinct_keys = keys[starts]
    id_columns = (
        distinct_keys >> ID_BITS & (1 << ID_BITS) - 1,
        distinct_keys & (1 << ID_BITS) - 1,
    )
    records = np.column_stack([*id_columns, np.diff(starts, append=len(keys))]).astype(
        "<u4"
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = []
    for start, end in pairwise(distinct_keys.searchsorted(part_prefixes)):
        part_records = records[start:end]
        part_records[1:, 0] = np.diff(part_records[:, 0])
        compressed.append(compress(part_records.view(np.uint8).T.tobytes()))
    return pa.array(compressed, pa.binary())


def _unpack_links(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs of every part in a block, their counts, and each text's offset into them."""
    release_memory()
    decompress = zstandard.ZstdDecompressor().decompress
    links_per_text = block["links"].to_pylist()
    parts = [
        np.frombuffer(decompress(payload), np.uint8).reshape(12, -1).T
        for payloads in links_per_text
        for payload in payloads
    ]
    part_offsets = lengths_to_offsets(list(map(len, parts)))
    records = np.empty((part_offsets[-1], 12), np.uint8)
    b_deltas, a_ids, counts = (
        np.concatenate(parts or [records], out=records).view("<u4").T
    )
    prefix_sums = lengths_to_offsets(b_deltas)
    b_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[part_offsets[:-1]], np.diff(part_offsets)
    )
    return (
        b_ids << ID_BITS | a_ids,
        counts,
        part_offsets[lengths_to_offsets(list(map(len, links_per_text)))],
    )


def _emit_pair_counts(block: pa.Table) -> pa.Table:
    pairs, counts, offsets = _unpack_links(block)
    codes, distinct_pairs = pd.factorize(pairs)
    weights = np.zeros(len(distinct_pairs), np.int64)
    np.add.at(
        weights, codes, counts * np.repeat(block["copies"].to_numpy(), np.diff(offsets))
    )
    sender = pa.repeat(block["block"][0], len(distinct_pairs))
    return pa.table({"sender": sender, "pair": distinct_pairs, "weight": weights})


def _compute_block_metrics(block: pa.Table, totals: pa.Table) -> pa.Table:
    pairs, counts, offsets = _unpack_links(block)
    pair_indices = pd.Index(totals["pair"].to_numpy()).get_indexer(pairs)

    def sum_per_text(column: str) -> pa.Array:
        return pa.array(
            np.diff(
                lengths_to_offsets(counts * totals[column].to_numpy()[pair_indices])[
                    offsets
                ]
            )
        )

    metrics = block.drop_columns(list(INTERNAL_COLUMNS)).append_column(
        "n_best", sum_per_text("is_best")
    )
    return metrics.append_column("count_sum", sum_per_text("count"))
