import hashlib
import json
import random
import tracemalloc
from collections import Counter
from functools import cache
from itertools import pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    documents_table,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, get_executed_plan, rows
from tollscope.llm import chunk_cache, prefix_bpe, queries
from tollscope.llm.arrays import content_and_offsets
from tollscope.llm.byte_chunks import ChunkSplitter
from tollscope.llm.byte_pairs import (
    TOKENIZER,
    BytePairTokenizer,
    decode_byte_pairs,
    encode_byte_pairs,
)
from tollscope.llm.corpus import read_table
from tollscope.llm.prefix_bpe import PrefixEncoder
from tollscope.llm.word_table import read_model
from tollscope.runtime import create_small_dataframe

FRAGMENTS = [
    *"  '''\n\t\r\x0b\x1c\x85\u00a0\u2003\u180e\ufeff\0stmdrevlS1٣½Ⅷ.!_é\u0301日😀",
    *("'ll", "'re", "'ve", " the", "aaaa", "<|endoftext|>", "<|endoftext"),
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_buffer(read_model(TOKENIZER))


def library_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


def naive_bpe_merge(data, merges):
    tokens = [bytes([byte]) for byte in data]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_naive_bpe_on_random_merges(monkeypatch, seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"][: 1 + seed % 3]
    merges = []
    for _ in range(40):
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = rng.sample(
        sorted({*tokens, *(bytes([byte]) for byte in range(256))}), 256 + len(merges)
    )
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    chunks = [
        b"".join(rng.choices(tokens, k=5))[: rng.randint(1, 30)] for _ in range(30)
    ]
    buffers = content_and_offsets(pa.array(chunks))
    # Cover both code paths: half of the chunks are encoded as a batch, and the longer half one at a time.
    monkeypatch.setattr(prefix_bpe, "FEW_CHUNKS", 15)
    encoded = [
        [vocab[token_id] for token_id in ids]
        for ids in encoder.encode(*buffers).to_pylist()
    ]
    assert encoded == [naive_bpe_merge(chunk, merges) for chunk in chunks]
    assert [vocab[token_id] for token_id in encoder.last_tokens(*buffers)] == [
        naive_bpe_merge(chunk[:end], merges)[-1]
        for chunk in chunks
        for end in range(1, len(chunk) + 1)
    ]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=5,
    )
)
def test_batch_encoding_matches_reference_tokenizer(spark, texts):
    ids = encoder_of(spark)([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(library_ids, texts))


@cache
def encoder_of(spark):
    return BytePairTokenizer(spark).encoder()


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *" " * 20]), max_size=25).map("".join),
        max_size=4,
    )
)
def test_splitting_at_every_allowed_boundary_preserves_token_ids(spark, texts):
    with patch.multiple(chunk_cache, PART_BYTES=1, SLICE_BYTES=20):
        ids = encoder_of(spark)([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(library_ids, texts))


def test_text_is_split_only_between_word_and_non_final_space():
    with patch.multiple(chunk_cache, PART_BYTES=1, SLICE_BYTES=6):
        slices, counts = chunk_cache.split_text_parts(
            ["é  b\u3000 c\n d e ".encode(), b"", b"xyz"]
        )
    assert list(slices) == [
        ["é".encode(), "  b\u3000 c\n d".encode()],
        [b" e ", b"", b"xyz"],
    ]
    assert counts.tolist() == [3, 1, 1]


def test_special_token_containing_space_is_not_split(spark, tmp_path, monkeypatch):
    tokenizer = Tokenizer.from_buffer(read_model(TOKENIZER))
    tokenizer.add_special_tokens(["<end of turn>"])
    tokenizer.save(str(tmp_path / "extended.json"))
    monkeypatch.setattr(chunk_cache, "PART_BYTES", 1)
    ids = BytePairTokenizer(spark, str(tmp_path / "extended.json")).encoder()(
        [b"a b<end of turn> c"]
    )
    assert ids.to_pylist() == [
        tokenizer.encode("a b<end of turn> c", add_special_tokens=False).ids
    ]


def test_peak_memory_for_long_text_is_bounded_by_slice_size(spark):
    encode = encoder_of(spark)
    passage = " " + random_prose("long", 1000)
    text = passage.encode() * 600
    with patch.multiple(chunk_cache, PART_BYTES=20_000, SLICE_BYTES=60_000):
        tracemalloc.start()
        ids, (_, peak_bytes) = encode([text]), tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert ids.to_pylist() == [library_ids(passage) * 600]
    assert peak_bytes < len(text)


def test_chunk_splitter_matches_reference_pre_tokenizer_across_unicode_planes():
    text = "".join(
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = [
        text[slice(*span)].encode()
        for _, span in library().pre_tokenizer.pre_tokenize_str(text)
    ]
    assert ChunkSplitter().split([text.encode()]).to_pylist() == [expected]


def test_cache_segments_only_uncached_chunks_and_evicts_when_full(monkeypatch):
    monkeypatch.setattr(chunk_cache, "CACHE_BYTES", 3 * chunk_cache.ENTRY_BYTES)
    cache_misses = []

    def segment(chunks):
        cache_misses.append(chunks)
        return [list(chunk.encode()) for chunk in chunks]

    token_cache = chunk_cache.ChunkCache(segment)
    for chunks in ([b"a", b"bc"], [b"bc", b"d"], [b"a"]):
        assert token_cache.encode(pa.array(chunks)).to_pylist() == list(
            map(list, chunks)
        )
    assert cache_misses == [["a", "bc"], ["d"], ["a"]]


def test_edge_cases_and_very_long_words_round_trip_without_shuffle(spark):
    long_word = "".join(random.Random(1).choices("abcdefghij", k=200_000))
    documents = [
        (1, "a" * 1_200_001),
        (2, long_word),
        (3, "x <|endoftext|>y"),
        (4, "=" * 5000),
        *edge_case_rows(),
    ]
    encoded_df = encode_byte_pairs(
        with_conflicting_columns(documents_table(spark, documents)), decode=True
    )
    expected = [
        (doc_id, tuple(library_ids(text)), text or "") for doc_id, text in documents
    ]
    assert Counter(rows(encoded_df)) == Counter(expected)
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert rows(encode_byte_pairs(documents_table(spark, []))) == []
    assert rows(
        encode_byte_pairs(documents_table(spark, [(1, None)]), decode=True)
    ) == [(1, (), "")]


def test_special_tokens_can_be_disabled_and_invalid_utf8_is_replaced(spark):
    tokenizer = Tokenizer.from_buffer(read_model(TOKENIZER))
    tokenizer.encode_special_tokens = True
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, concat('<|endoftext|>', string(X'C3')) AS text"
    )
    expected = tokenizer.encode("<|endoftext|>\ufffd", add_special_tokens=False).ids
    assert rows(encode_byte_pairs(docs_df, special_tokens=False)) == [
        (1, tuple(expected))
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(2)
    id_arrays = [
        [rng.randrange(rng.choice([256, 50_257, 50_300])) for _ in range(n % 9)]
        for n in range(300)
    ]
    edge_cases = [None, [None, 50_256, -1]]
    df = create_small_dataframe(
        spark, enumerate(id_arrays + edge_cases), {"n": "int", "ids": "array<int>"}
    )
    expected = [
        *library().decode_batch(id_arrays, skip_special_tokens=False),
        "",
        "<|endoftext|>",
    ]
    assert rows(df.select("n", decode_byte_pairs(spark, F.col("ids")))) == list(
        enumerate(expected)
    )


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        BytePairTokenizer(spark, "word_bpe_49k.json")
    definition = json.loads(read_model(TOKENIZER))
    definition["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="two earlier ones"):
        BytePairTokenizer(spark, str(tmp_path / "reversed.json")).encoder()


def test_round_trip_query_matches_reference_tokenizer(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sf_dir = data_dir("sf0.001")
    doc_ids, texts = zip(
        *rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    )
    encoded = list(map(library_ids, texts))
    decoded = library().decode_batch(encoded, skip_special_tokens=False)
    assert rows(queries.byte_pair_round_trip(spark, sf_dir)) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in zip(doc_ids, encoded, decoded)
    ]
