"""Vectorized byte-level pre-tokenization: split a batch of texts into chunks.

A chunk is an English contraction, a run of whitespace, or a run of letters, numbers or other symbols
with an optional leading space. Tokens never cross chunk boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tollscope.llm.arrays import binary_slices, lengths_to_offsets, concat_ranges

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
UNSEEN, WHITESPACE, LETTER, NUMBER, SIGN = range(5)
CHAR_CLASS_EXAMPLES = {LETTER: "a", NUMBER: "1", SIGN: "!"}
NUM_CODE_POINTS = 0x110000


class ChunkSplitter:
    """Pre-tokenizer that emits each of ``special_tokens`` as its own chunk and splits the text around it."""

    def __init__(self, special_tokens: Collection[bytes] = ()):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = np.full(NUM_CODE_POINTS, UNSEEN, np.uint8)

    def split(self, texts: list[bytes]) -> pa.ListArray:
        """Split each text into chunks. Texts must be valid UTF-8."""
        joined = b"".join([*texts, b"\0"])
        text_starts = lengths_to_offsets([len(text) for text in texts])
        content = np.frombuffer(joined, np.uint8)
        char_offsets = np.flatnonzero(content >> 6 != 0b10)
        special_starts, special_ends = char_offsets.searchsorted(
            self._special_spans(texts, text_starts)
        )
        is_boundary = np.zeros(len(char_offsets), bool)
        is_boundary[char_offsets.searchsorted(text_starts)] = is_boundary[
            special_starts
        ] = is_boundary[special_ends] = True
        is_chunk_start = self._chunk_begins(
            np.frombuffer(joined.decode().encode("utf-32-le"), "<u4"), is_boundary
        )
        is_chunk_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        chunk_starts = char_offsets[is_chunk_start]
        list_offsets = chunk_starts.searchsorted(text_starts).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, binary_slices(content, chunk_starts)
        )

    def _special_spans(self, texts: list[bytes], text_starts: np.ndarray) -> np.ndarray:
        texts_with_offsets = zip(texts, text_starts.tolist()) if self._special else ()
        spans = [
            np.add(offset, match.span())
            for text, offset in texts_with_offsets
            for match in self._special.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _chunk_begins(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        is_chunk_start = is_boundary.copy()
        is_chunk_start[1:] |= char_classes[1:] != char_classes[:-1]
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == WHITESPACE) & is_chunk_start[1:] & ~is_boundary[1:]
        )
        is_chunk_start[last_whitespace] = True
        is_chunk_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
        apostrophes = np.flatnonzero(is_chunk_start & (code_points == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_chunk_start[matches + 1], is_chunk_start[matches + len(contraction)] = (
                False,
                True,
            )
        return is_chunk_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points via ``tokenizers``, whose Unicode version may differ from Python's. Results are cached."""
        char_classes = self._kinds.take(code_points)
        uncached = np.flatnonzero(char_classes == UNSEEN)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[uncached]).tolist():
            matching_classes = (
                char_class
                for char_class, example in CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, WHITESPACE)
        char_classes[uncached] = self._kinds[code_points[uncached]]
        return char_classes
