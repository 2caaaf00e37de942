import hashlib
import json
import random
import string
import struct
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    documents_table,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, rows
from tollscope.llm import queries, word_table
from tollscope.llm.corpus import read_table
from tollscope.llm.packing import (
    TOKENIZER,
    PackingCosts,
    find_optimal_cuts,
    pack_documents,
)
from tollscope.llm.sentence_pieces import MODEL_FILE, decode_pieces, encode_pieces
from tollscope.llm.spaced_words import LATIN_LETTERS, WhitespaceWordTokenizer
from tollscope.llm.word_table import read_model
from tollscope.runtime import create_small_dataframe

SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(model_proto=read_model(MODEL_FILE))
WORD_TOKENIZER = Tokenizer.from_buffer(read_model(TOKENIZER))
FRAGMENTS = [
    *" \n\t\r▁\u00a0\u0085\u2003\x1f\x00\u0301\ufeffΣİﬁ😀語.1",
    " " * 17,
    "the",
    "'s",
    "</s>",
    "<|endoftext|>",
]


def generate_fuzz_rows():
    """Generate random mixes of whitespace, word-boundary markers, combining marks and special tokens."""
    rng = random.Random(2)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=1 + n % 20))) for n in range(400)
    ] + edge_case_rows()


def piece_ids(text):
    return (*SENTENCEPIECE_TOKENIZER.encode(text or ""), 2)


def word_ids(text):
    return [*WORD_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def test_encoding_and_decoding_match_sentencepiece_library(spark):
    documents = generate_fuzz_rows()
    encoded_df = encode_pieces(
        with_conflicting_columns(documents_table(spark, documents)),
        decode=True,
        block_bytes=25_000,
    )
    expected = [
        (doc_id, piece_ids(text), SENTENCEPIECE_TOKENIZER.decode(list(piece_ids(text))))
        for doc_id, text in documents
    ]
    assert Counter(rows(encoded_df)) == Counter(expected)


def test_token_ids_decode_to_original_text(spark):
    text = "  Two  words\n日本語 😀 "
    ids_df = create_small_dataframe(
        spark,
        [(1, piece_ids(text)), (2, None), (3, []), (4, [None])],
        {"n": "int", "ids": "array<int>"},
    )
    assert rows(ids_df.select("n", decode_pieces(spark, F.col("ids")))) == [
        (1, text),
        (2, ""),
        (3, ""),
        (4, ""),
    ]


def test_rejects_tokenizers_that_cannot_encode_words_independently(spark, tmp_path):
    # Corrupt the model so that one of its pieces ends with the word-boundary marker.
    (tmp_path / "crossing.model").write_bytes(
        read_model(MODEL_FILE).replace("▁their".encode(), "their▁".encode())
    )
    with pytest.raises(ValueError, match="cross whitespace"):
        encode_pieces(documents_table(spark, []), str(tmp_path / "crossing.model"))
    with pytest.raises(ValueError, match="one by one"):
        pack_documents(documents_table(spark, []), "byte_bpe_50k.json")


@pytest.mark.parametrize(
    "changes", [{}, {"pre_tokenizer": {"type": "WhitespaceSplit"}}]
)
def test_plain_word_ids_match_library_regardless_of_pre_tokenizer(
    spark, tmp_path, changes
):
    tokenizer_json = json.dumps(json.loads(read_model(TOKENIZER)) | changes)
    rng = random.Random(8)
    (tmp_path / "tokenizer.json").write_text(tokenizer_json)
    words = [
        "".join(
            rng.choices(LATIN_LETTERS, k=n % 70)
            + rng.choices(string.punctuation + "s", k=n % 11)
        )
        for n in range(5000)
    ]
    expected = [
        encoding.ids
        for encoding in map(Tokenizer.from_str(tokenizer_json).encode, words)
    ]
    assert (
        WhitespaceWordTokenizer(spark, str(tmp_path / "tokenizer.json"), 2).segment(
            words
        )
        == expected
    )


@pytest.mark.parametrize("other", [b"short", b"a longer ward"])
def test_dictionary_encoding_handles_hash_collisions(monkeypatch, other):
    words = pa.array([other, b"a longer word"])
    monkeypatch.setattr(
        word_table, "_word_hashes", lambda _: np.zeros(len(words), np.uint64)
    )
    assert word_table.dictionary_encode_words(words).to_pylist() == words.to_pylist()


def test_handles_empty_input_and_null_text(spark):
    assert (
        rows(encode_pieces(documents_table(spark, [])))
        == rows(pack_documents(documents_table(spark, [])))
        == []
    )
    assert rows(encode_pieces(documents_table(spark, [(1, None)]))) == [(1, (2,))]
    assert rows(pack_documents(documents_table(spark, [(1, None)]))) == [
        (1, 0, 1, 1, 0, 0, b"\2\0\0\0")
    ]


def test_round_trip_query_digests_match_library(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_path = data_dir("sf0.001")
    assert rows(queries.sentencepiece_round_trip(spark, data_path)) == [
        (
            doc_id,
            len(piece_ids(text)),
            sha256_hex(" ".join(map(str, piece_ids(text)))),
            sha256_hex(text),
        )
        for doc_id, text in rows(
            read_table(spark, data_path, "documents"), "doc_id", "text"
        )
    ]


def test_optimal_cuts_match_brute_force_minimum_cost():
    rng = random.Random(4)
    for _ in range(200):
        penalties, position = {}, 0
        for _ in range(9):
            position += rng.randint(1, 8)
            penalties[position] = rng.choice([0, 3, 11])

        def compute_cost(cuts):
            window_sizes = [end - start for start, end in pairwise(cuts)]
            return (
                sum(12 - size for size in window_sizes)
                + sum(map(penalties.get, cuts[1:]))
                + 999 * (max(window_sizes) > 12)
            )

        candidates = (
            [0, *inner_cuts, position]
            for size in range(9)
            for inner_cuts in combinations(list(penalties)[:-1], size)
        )
        assert compute_cost(
            find_optimal_cuts(list(penalties), list(penalties.values()), 12)
        ) == min(map(compute_cost, candidates))


def test_documents_split_at_sentence_boundaries_only_to_save_a_sequence(spark):
    def get_packed_layout(documents):
        packed_df = pack_documents(
            documents_table(spark, documents),
            costs=PackingCosts(capacity=12, between_sentences=2),
        )
        return rows(packed_df, "sequence_id", "offset", "doc_id", "start", "length")

    seven_token_text = "a b. c d."
    assert get_packed_layout([(1, seven_token_text), (2, seven_token_text)]) == [
        (0, 0, 1, 0, 7),
        (1, 0, 2, 0, 7),
    ]
    assert get_packed_layout([(n, seven_token_text) for n in (3, 1, 2)]) == [
        (0, 0, 1, 0, 7),
        (0, 7, 2, 0, 3),
        (1, 0, 2, 3, 4),
        (1, 4, 3, 0, 7),
    ]


def test_packed_segments_reconstruct_every_document_in_order(spark):
    documents = (
        generate_fuzz_rows()
        + [(500 + n, random_prose(n, 40 * n)) for n in range(30)]
        + [(600, "no end " * 900)]
    )
    documents_df = with_conflicting_columns(documents_table(spark, documents))
    costs = PackingCosts(capacity=512)
    segments = (
        pack_documents(documents_df, costs=costs, block_bytes=40_000)
        .sort("sequence_id", "offset")
        .collect()
    )
    reconstructed = []
    for _, sequence in groupby(segments, lambda segment: segment.sequence_id):
        offset = 0
        for segment in sequence:
            if segment.start == 0:
                reconstructed.append((segment.doc_id, segment.doc_tokens, []))
            assert (segment.offset, segment.start) == (
                offset,
                len(reconstructed[-1][2]),
            )
            reconstructed[-1][2].extend(
                struct.unpack(f"<{segment.length}I", segment.ids)
            )
            offset += segment.length
        assert offset <= 512
    sorted_documents = sorted(
        documents, key=lambda row: (row[0] is None, row[0], row[1] is not None)
    )
    assert reconstructed == [
        (doc_id, len(word_ids(text)), word_ids(text))
        for doc_id, text in sorted_documents
    ]
    assert len({segment.sequence_id >> 32 for segment in segments}) > 2
    repacked_df = pack_documents(
        documents_df.repartition(3), costs=costs, block_bytes=40_000
    )
    assert repacked_df.sort("sequence_id", "offset").collect() == segments


def test_packing_query_has_low_padding_and_correct_checksums(spark):
    data_path = data_dir("sf0.001")
    documents = rows(read_table(spark, data_path, "documents"), "doc_id", "text")
    ids_by_doc = {doc_id: word_ids(text) for doc_id, text in documents}
    segments = queries.sequence_packing(spark, data_path).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    for segment in segments:
        expected_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{segment.length}I", *expected_ids)
        )
    assert sum(segment.length for segment in segments) == total_tokens
    assert (
        len({segment.sequence_id for segment in segments})
        <= 1.01 * total_tokens / 4096 + 1
    )
