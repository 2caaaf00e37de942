"""Tokenize within a task in size-bounded slices, encoding each distinct chunk once per slice.

Processing a slice takes tens of times its size in memory. Long texts are therefore split into *parts* at
boundaries that no token can cross: between a word and the following space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollscope.llm.arrays import lengths_to_offsets, run_starts
from tollscope.llm.word_table import dictionary_encode_words

SLICE_BYTES = 3 << 20
PART_BYTES = 1 << 20
CACHE_BYTES = 48 << 20
# Python object overhead per cache entry, excluding the chunk and its token ids.
ENTRY_BYTES = 120

_WHITESPACE_PATTERNS = [
    re.escape(chr(code).encode()) for code in range(0x10000) if chr(code).isspace()
]
_SPACE_AFTER_WORD = re.compile(
    b" "
    + b"".join(b"(?<!%b )" % pattern for pattern in _WHITESPACE_PATTERNS)
    + rb"(?!\Z)"
)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in slices of about ``SLICE_BYTES`` of ``text``, without splitting any text."""
    for batch in batches:
        text_starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(
            [*run_starts(text_starts // SLICE_BYTES), len(batch)]
        ):
            yield batch[start:end]


def split_text_parts(texts: list[bytes]) -> tuple[Iterator[list[bytes]], np.ndarray]:
    """Split texts into parts. Return the parts grouped into one or more slices, and the part count per text.

    An empty text produces one empty part. A span without spaces is never split, regardless of length.
    """
    spans = [list(pairwise(_find_part_boundaries(text))) for text in texts]
    parts = [
        (text, *span) for text, text_spans in zip(texts, spans) for span in text_spans
    ]
    slice_starts = run_starts(
        lengths_to_offsets([end - start for _, start, end in parts])[:-1] // SLICE_BYTES
    )
    slices = (
        parts[start:end] for start, end in pairwise([0, *slice_starts[1:], len(parts)])
    )
    part_counts = np.fromiter(map(len, spans), np.int64, len(spans))
    return (
        [text[start:end] for text, start, end in slice_parts] for slice_parts in slices
    ), part_counts


def _find_part_boundaries(text: bytes) -> list[int]:
    starts = [0]
    while match := _SPACE_AFTER_WORD.search(text, starts[-1] + PART_BYTES):
        starts.append(match.start())
    return [*starts, len(text)]


def encode_chunk_lists(
    chunks: pa.ListArray, encode: Callable[[pa.BinaryArray], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each chunk list, calling ``encode`` on the distinct chunks only."""
    dict_encoded = dictionary_encode_words(chunks.flatten())
    ids_per_chunk = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids_per_chunk.offsets.take(chunks.offsets), ids_per_chunk.values
    )


class ChunkCache:
    """A size-bounded cache around ``segment``, which returns the token ids for each chunk in a list."""

    def __init__(self, segment: Callable[[list[str]], Iterable[list[int]]]):
        self._segment = segment
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, chunks: pa.BinaryArray) -> pa.ListArray:
        distinct_chunks = chunks.to_numpy(False).tolist()
        if self._size > CACHE_BYTES:
            self._known, self._size = {}, 0
        self._learn([chunk for chunk in distinct_chunks if chunk not in self._known])
        packed_ids = list(map(self._known.__getitem__, distinct_chunks))
        ids = np.frombuffer(b"".join(packed_ids), np.intc)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, packed_ids))) // ids.itemsize, ids
        )

    def _learn(self, chunks: list[bytes]) -> None:
        packed_ids = [
            array("i", ids).tobytes()
            for ids in self._segment(list(map(bytes.decode, chunks)))
        ]
        self._known.update(zip(chunks, packed_ids))
        self._size += (
            ENTRY_BYTES * len(chunks)
            + sum(map(len, chunks))
            + sum(map(len, packed_ids))
        )


def spelled_out(ids: pa.ListArray, spellings: pa.BinaryArray) -> pa.BinaryArray:
    """Decode each list of token ids by concatenating the corresponding entries of ``spellings``."""
    tokens = spellings.take(ids.values)
    _, offsets, content = tokens.buffers()
    text_offsets = np.frombuffer(offsets, np.int32, len(tokens) + 1)[
        ids.offsets.to_numpy()
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(text_offsets), content]
    )
