"""Word-by-word encoding with a Hugging Face ``tokenizers`` tokenizer that discards whitespace."""

from __future__ import annotations

import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tollscope.llm.word_table import read_model

LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD_PATTERN = re.compile(
    f"([{LATIN_LETTERS}]{{1,64}})([{re.escape(string.punctuation)}]{{0,8}})"
)


class WhitespaceWordTokenizer:
    """Splits text on ASCII whitespace. Raises ``ValueError`` for a whitespace-sensitive tokenizer."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = read_model(path)
        segmenter = _get_segmenter(definition)
        probe = "It's  one,\ntwo 3 ."
        if segmenter.in_full(probe) != [
            token for word in probe.split() for token in segmenter.in_full(word)
        ]:
            raise ValueError(
                "The tokenizer must give the same ids for a text as for its words one by one"
            )
        self._definition = spark.sparkContext.broadcast(definition)
        self.id_type = np.min_scalar_type(
            max(segmenter.tokenizer.get_vocab_size(), end_id)
        )

    def split(self, texts: list[bytes]) -> pa.ListArray:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        return words.view(pa.list_(pa.binary()))

    def segment(self, words: list[str]) -> list[list[int]]:
        segmenter = _get_segmenter(self._definition.value)
        return list(
            map(
                segmenter.directly if segmenter.may_go_directly else segmenter.in_full,
                words,
            )
        )


class _Segmenter:
    """Encodes single words, with a fast path that bypasses the full tokenizer pipeline.

    The full pipeline takes five times as long per word as the model's merges alone. A plain word (Latin
    letters with optional trailing punctuation) is therefore passed straight to the model, with each letter
    replaced by its normalized, pre-tokenized form. The fast path is enabled only if both paths return the
    same ids for probe words covering all of those letters and punctuation marks.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._merge = self.tokenizer.model.tokenize
        self._punctuation = lru_cache(maxsize=4096)(self.in_full)
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in LATIN_LETTERS
        }
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            *(f"{letter}t{letter}{letter}" for letter in LATIN_LETTERS),
            LATIN_LETTERS[:64],
            *added_tokens,
        ]
        probes += (f"Word{mark}{mark}." for mark in string.punctuation)
        self.may_go_directly = all(
            self.directly(word) == self.in_full(word) for word in probes
        )

    def in_full(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def directly(self, word: str) -> list[int]:
        match = PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            return self.in_full(word)
        letters, punctuation = match.groups()
        ids = [token.id for token in self._merge(letters.translate(self._spellings))]
        return ids + self._punctuation(punctuation) if punctuation else ids

    def _spelling(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )


@lru_cache(maxsize=2)
def _get_segmenter(definition: bytes) -> _Segmenter:
    return _Segmenter(definition)
