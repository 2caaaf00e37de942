"""Tokenize through a corpus-wide table of distinct words, so that each word is segmented only once.

Every block hash-partitions its distinct words across the table. Each partition deduplicates the words it
receives, segments them, and responds to each block in request order. The block then joins the token IDs
back to its texts by position. A word is shuffled once per block regardless of its frequency, and the
table is never collected on a single node.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tollscope.llm.arrays import (
    binary_slices,
    content_and_offsets,
    hash_strings,
    lengths_to_offsets,
    mix64,
)
from tollscope.llm.blocks import Block, BlockedCorpus
from tollscope.llm.corpus import release_memory

REQUEST_SCHEMA = pa.schema({"word": pa.binary()})
RESPONSE_SCHEMA = pa.schema({"ids": pa.binary()})
WORDS_PER_CHUNK = 16_384


class WordTokenizer(Protocol):
    """A tokenizer that encodes a text by concatenating the token IDs of its words."""

    id_type: np.dtype

    def split(self, texts: list[bytes]) -> pa.ListArray:
        """Split each text into a list of words, as binary values."""

    def segment(self, words: list[str]) -> list[list[int]]:
        """Return the token IDs of each word."""


class TokenizedBlock(NamedTuple):
    """A block's dictionary-encoded words and their token IDs, both flattened across its texts."""

    number: int
    doc_ids: pa.Array
    words: pa.DictionaryArray
    first_words: np.ndarray
    ids: np.ndarray
    first_ids: np.ndarray

    def ended_with(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all token IDs with ``end_id`` appended to each text, and the offsets of the texts in that array."""
        offsets = self.first_ids[self.first_words]
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def read_model(path: str) -> bytes:
    """Read a tokenizer model file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def tokenize_blocks(
    blocks: BlockedCorpus,
    tokenizer: WordTokenizer,
    finish: Callable[[TokenizedBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Tokenize every block and return the rows produced by applying ``finish`` to each."""
    requests = blocks.visit(
        partial(_emit_word_requests, tokenizer, blocks.count), REQUEST_SCHEMA
    )
    responses = blocks.deliver(
        requests, partial(_tokenize_distinct_words, tokenizer), RESPONSE_SCHEMA
    )
    assemble_block = partial(_assemble_tokenized_block, tokenizer, blocks.count)
    return blocks.finish(
        responses,
        lambda block, received: finish(assemble_block(block, received)),
        schema,
    )


def _dictionary_encode_block(
    tokenizer: WordTokenizer, block: Block
) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = tokenizer.split(block.texts)
    release_memory()
    return dictionary_encode_words(words.flatten()), words.offsets.to_numpy()


def dictionary_encode_words(words: pa.BinaryArray) -> pa.DictionaryArray:
    """Dictionary-encode ``words`` by hash, falling back to much slower string comparison on a collision.

    Words of equal length up to eight bytes never collide, so only longer words need their contents verified.
    """
    codes, distinct_hashes = pd.factorize(
        _word_hashes(words), size_hint=1 + len(words) // 4
    )
    codes = codes.astype(np.int32)
    positions = np.empty(len(distinct_hashes), np.int32)
    positions[codes] = np.arange(len(codes), dtype=np.int32)
    lengths = np.diff(content_and_offsets(words)[1])
    dictionary = words.take(positions)
    over_8_idx = np.flatnonzero(lengths > 8)
    lengths_match = np.array_equal(lengths[positions][codes], lengths)
    if lengths_match and dictionary.take(codes[over_8_idx]).equals(
        words.take(over_8_idx)
    ):
        return pa.DictionaryArray.from_arrays(codes, dictionary, safe=False)
    return words.dictionary_encode()


def _word_hashes(words: pa.BinaryArray) -> np.ndarray:
    hashes = np.empty(len(words), np.uint64)
    for start in range(0, len(words), WORDS_PER_CHUNK):
        hashes[start : start + WORDS_PER_CHUNK] = _hash_words_vectorized(
            words[start : start + WORDS_PER_CHUNK]
        )
    return hashes


def _hash_words_vectorized(words: pa.BinaryArray) -> np.ndarray:
    """Hash each word, using a vectorized hash of the first and last eight bytes for words of up to 16 bytes."""
    content, offsets = content_and_offsets(words)
    uint64_view = np.ndarray(
        len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=(1,)
    )
    lengths = np.diff(offsets).view(np.uint32)
    hashes = (
        mix64(uint64_view[offsets[:-1]] << 64 - 8 * np.minimum(lengths, 8)) + lengths
    )
    over_8_idx = np.flatnonzero(lengths > 8)
    over_16_idx = np.flatnonzero(lengths > 16)
    hashes[over_8_idx] = mix64(hashes[over_8_idx]) + mix64(
        uint64_view[offsets[over_8_idx + 1] - 8]
    )
    hashes[over_16_idx] = hash_strings(words.take(over_16_idx).to_numpy(False))
    return mix64(hashes)


def _table_partitions(words: pa.Array, partitions: int) -> np.ndarray:
    return (_word_hashes(words) % partitions).astype(np.min_scalar_type(partitions))


def _emit_word_requests(
    tokenizer: WordTokenizer, partitions: int, block: Block
) -> Iterator[pa.Table]:
    distinct_words = _dictionary_encode_block(tokenizer, block)[0].dictionary
    yield pa.table(
        {
            "word": distinct_words,
            "receiver": _table_partitions(distinct_words, partitions),
        }
    )


def _tokenize_distinct_words(
    tokenizer: WordTokenizer, questions: pa.Table
) -> Iterator[pa.Table]:
    requested_words = dictionary_encode_words(questions["word"].combine_chunks())
    ids, lengths = [], []
    for start in range(0, len(requested_words.dictionary), WORDS_PER_CHUNK):
        words = requested_words.dictionary[start : start + WORDS_PER_CHUNK].to_numpy(
            False
        )
        segmented = tokenizer.segment([word.decode(errors="replace") for word in words])
        ids.append(np.fromiter(chain.from_iterable(segmented), tokenizer.id_type))
        lengths += map(len, segmented)
    packed_ids = binary_slices(
        np.concatenate(ids), lengths_to_offsets(lengths) * tokenizer.id_type.itemsize
    )
    yield pa.table(
        {
            "ids": packed_ids.take(requested_words.indices),
            "receiver": questions["sender"],
        }
    )


def _assemble_tokenized_block(
    tokenizer: WordTokenizer, partitions: int, block: Block, answers: pa.Table
) -> TokenizedBlock:
    words, word_offsets = _dictionary_encode_block(tokenizer, block)
    release_memory()
    order = _table_partitions(words.dictionary, partitions).argsort(kind="stable")
    response_idx = np.empty(len(order), np.int32)
    response_idx[order] = np.arange(len(order))
    content, offsets = content_and_offsets(answers["ids"].combine_chunks())
    ids = pa.ListArray.from_arrays(
        offsets // tokenizer.id_type.itemsize, content.view(tokenizer.id_type)
    )
    joined = ids.take(response_idx[words.indices.to_numpy()])
    doc_ids = block.rows["doc_id"].combine_chunks()
    return TokenizedBlock(
        block.number,
        doc_ids,
        words,
        word_offsets,
        joined.values.to_numpy(),
        joined.offsets.to_numpy(),
    )
