"""SentencePiece encoding via a lookup table of distinct marker-prefixed words, and decoding."""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tollscope.llm.arrays import binary_slices, lengths_to_offsets
from tollscope.llm.blocks import BLOCK_BYTES, BlockedCorpus
from tollscope.llm.corpus import distribute_package
from tollscope.llm.word_table import TokenizedBlock, read_model, tokenize_blocks

MODEL_FILE = "piece_bpe_32k.model"
WHITESPACE_MARKER = "▁"


def encode_pieces(
    documents: DataFrame,
    model_path: str = MODEL_FILE,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the ``ids`` SentencePiece produces for each full text, with the EOS id appended.

    If ``decode`` is set, a ``decoded`` column holds the text decoded from those ids. Null and empty texts get
    only the EOS id. Duplicate rows and rows with a null id are encoded normally, other columns are ignored,
    and empty input returns no rows. A model that normalizes its input, or whose pieces can span a word and
    the next whitespace marker, cannot be applied word by word and raises ``ValueError``.
    """
    tokenizer = SentencePieceWordTokenizer(documents.sparkSession, model_path)
    tokenizer.require_separable_words()
    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    blocks = BlockedCorpus.by_hash(documents, block_bytes=block_bytes)
    return tokenize_blocks(
        blocks, tokenizer, partial(_build_encoded_rows, tokenizer, decode), schema
    )


def decode_pieces(
    spark: SparkSession, ids: Column, model_path: str = MODEL_FILE
) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string, and null ids are skipped."""
    tokenizer = SentencePieceWordTokenizer(spark, model_path)

    @F.arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())

    return decoded(F.coalesce(F.array_compact(ids), F.array()).cast("array<int>"))


class SentencePieceWordTokenizer:
    """Applies a SentencePiece model per word: a run of whitespace markers plus the text up to the next marker."""

    def __init__(self, spark: SparkSession, model_path: str):
        distribute_package(spark)
        self._model = spark.sparkContext.broadcast(read_model(model_path))
        self.id_type = np.min_scalar_type(self.processor.vocab_size())

    @property
    def processor(self) -> SentencePieceProcessor:
        return _load_processor(self._model.value)

    def require_separable_words(self) -> None:
        probe = " A  ﬁ\té\n "
        if self.processor.normalize(probe) != WHITESPACE_MARKER + probe.replace(
            " ", WHITESPACE_MARKER
        ):
            raise ValueError(
                "The model must mark a text's start and spaces, and change nothing else"
            )
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        if any(
            WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces
        ):
            raise ValueError("The model has pieces that cross whitespace markers")

    def split(self, texts: list[bytes]) -> pa.ListArray:
        # Represent the marker as a space, since the model treats the two identically.
        prefixed = [
            b" " + text.replace(WHITESPACE_MARKER.encode(), b" ") if text else text
            for text in texts
        ]
        content = np.frombuffer(b"".join(prefixed), np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in prefixed])
        is_marker = content == ord(" ")
        is_word_start = np.zeros(len(content) + 1, bool)
        np.greater(is_marker[1:], is_marker[:-1], out=is_word_start[1:-1])
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        list_offsets = word_starts.searchsorted(text_starts).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, binary_slices(content, word_starts)
        )

    def segment(self, words: list[str]) -> list[list[int]]:
        # The model adds the stripped leading marker back, unless the rest of the word is empty.
        marker_only_ids = [self.processor.piece_to_id(WHITESPACE_MARKER)]
        segmented = self.processor.encode([word[1:] for word in words], num_threads=1)
        return [ids or marker_only_ids for ids in segmented]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        texts = [
            self.processor.decode(ids[start:end].tolist()) if start < end else ""
            for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _build_encoded_rows(
    tokenizer: SentencePieceWordTokenizer, decode: bool, block: TokenizedBlock
) -> pa.Table:
    ids, offsets = block.ended_with(tokenizer.processor.eos_id())
    id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
    rows = pa.table({"doc_id": block.doc_ids, "ids": id_lists})
    return (
        rows.append_column("decoded", tokenizer.decode(ids, offsets))
        if decode
        else rows
    )
