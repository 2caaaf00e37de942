"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Encoding runs in the scan tasks, so no shuffle is needed. Each task splits a slice of texts into chunks,
runs the dynamic program in :mod:`prefix_bpe` on the distinct chunks, and maps the token ids back to the texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.llm.arrays import content_and_offsets, lengths_to_offsets
from tollscope.llm.byte_chunks import ChunkSplitter
from tollscope.llm.chunk_cache import (
    encode_chunk_lists,
    split_text_parts,
    spelled_out,
    slice_text_batches,
)
from tollscope.llm.corpus import doc_id, distribute_package, utf8_text
from tollscope.llm.prefix_bpe import PrefixEncoder
from tollscope.llm.word_table import read_model

TOKENIZER = "byte_bpe_50k.json"

# In a byte-level vocabulary, printable Latin-1 bytes map to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)).difference(_PRINTABLE_BYTES)), 0x100)
)


def encode_byte_pairs(
    documents: DataFrame,
    tokenizer_path: str = TOKENIZER,
    decode: bool = False,
    special_tokens: bool = True,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each text, without inserting tokens, truncating or padding.

    If ``decode`` is true, a ``decoded`` column holds the text decoded from those ids. Special token strings
    map to their token ids, unless ``special_tokens`` is false, in which case they are encoded as ordinary text.

    Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. Running time is linear in
    the text length, even for a single long word. Duplicate rows and rows with a null id are encoded like
    any other, extra columns are ignored, and empty input produces no rows.
    """
    tokenizer = BytePairTokenizer(
        documents.sparkSession, tokenizer_path, special_tokens
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    texts_df = documents.select(doc_id(), utf8_text().alias("text"))
    return texts_df.mapInArrow(partial(_encode_batches, tokenizer, decode), schema)


def decode_byte_pairs(
    spark: SparkSession, ids: Column, tokenizer_path: str = TOKENIZER
) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer = BytePairTokenizer(spark, tokenizer_path)

    @F.arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    valid_ids = F.filter(
        ids, lambda token_id: token_id.between(0, len(tokenizer.spellings) - 1)
    )
    return decoded(F.coalesce(valid_ids, F.array()).cast("array<int>"))


class BytePairTokenizer:
    """A tokenizer file, sent to the executors once. One that is not plain byte-level BPE is refused."""

    def __init__(
        self, spark: SparkSession, path: str = TOKENIZER, special_tokens: bool = True
    ):
        distribute_package(spark)
        definition = read_model(path)
        special_token_ids = _load_vocabulary(definition).special
        self._special = special_token_ids if special_tokens else {}
        self._definition = spark.sparkContext.broadcast(definition)

    @property
    def spellings(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""
        return _load_vocabulary(self._definition.value).spellings

    def encoder(self) -> Callable[[list[bytes]], pa.ListArray]:
        """Return a function that encodes UTF-8 texts to token ids, for use within a single task."""
        prefix_encoder = _load_vocabulary(self._definition.value).encoder
        splitter = ChunkSplitter(self._special)
        special_strings = pa.array(list(self._special), pa.binary())
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )

        def encode_chunks(chunks: pa.BinaryArray) -> pa.ListArray:
            matched_special_ids = special_ids.take(pc.index_in(chunks, special_strings))
            return pc.coalesce(
                matched_special_ids, prefix_encoder.encode(*content_and_offsets(chunks))
            )

        def encode_whole_texts(texts: list[bytes]) -> pa.ListArray:
            return encode_chunk_lists(splitter.split(texts), encode_chunks)

        def encode_in_parts(texts: list[bytes]) -> pa.ListArray:
            slices, part_counts = split_text_parts(texts)
            ids = pa.concat_arrays(list(map(encode_whole_texts, slices)))
            return pa.ListArray.from_arrays(
                ids.offsets.take(lengths_to_offsets(part_counts)), ids.values
            )

        # A part boundary could fall inside a special token that contains a space.
        return (
            encode_whole_texts
            if any(b" " in token for token in self._special)
            else encode_in_parts
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        texts = spelled_out(ids, self.spellings)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


class _Vocabulary:
    def __init__(self, definition: dict):
        _validate_byte_level_bpe(definition)
        model = definition["model"]
        self._ids = {
            _token_bytes(entry): token_id for entry, token_id in model["vocab"].items()
        }
        self._merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.special = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (*self._ids.items(), *self.special.items())
        }
        self.spellings = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )

    @cached_property
    def encoder(self) -> PrefixEncoder:
        return PrefixEncoder(
            self._ids, [tuple(map(_token_bytes, merge)) for merge in self._merges]
        )


@lru_cache(maxsize=2)
def _load_vocabulary(definition: bytes) -> _Vocabulary:
    return _Vocabulary(json.loads(definition))


def _token_bytes(entry: str) -> bytes:
    return entry.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported_settings = [
        definition["normalizer"],
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        ),
    ]
    if any(unsupported_settings):
        raise ValueError(
            "The tokenizer must be plain byte-level BPE, which leaves a text as it is"
        )


def _encode_batches(
    tokenizer: BytePairTokenizer, decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    for batch in slice_text_batches(batches):
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encode(batch["text"].to_pylist())}
        )
        yield (
            encoded.append_column("decoded", tokenizer.decode(encoded["ids"]))
            if decode
            else encoded
        )
