import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    documents_table,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, get_executed_plan, rows
from tollscope.llm import queries
from tollscope.llm.byte_pairs import TOKENIZER
from tollscope.llm.chunk_cache import SLICE_BYTES
from tollscope.llm.corpus import read_table
from tollscope.llm.sentence_pieces import MODEL_FILE
from tollscope.llm.token_alignment import TokenAlignment, parse_groups
from tollscope.llm.word_table import read_model

COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@cache
def libraries():
    tokenizer_a = Tokenizer.from_buffer(read_model(TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_proto=read_model(MODEL_FILE))


def piece_bytes(piece):
    return (
        bytes.fromhex(piece[3:5])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


def token_spans(ids, lengths):
    return [
        (token_id, *span)
        for token_id, span in zip(ids, pairwise(accumulate(lengths, initial=0)))
    ]


def get_alignment_groups(text):
    """Return each alignment group's tokens from both tokenizers as (token ID, start byte, end byte) tuples."""
    tokenizer_a, tokenizer_b = libraries()
    b_ids = tokenizer_b.encode(text or "")
    pieces = [piece_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    # Byte-level tokens use one character per byte, so string length equals byte length.
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    spans = token_spans(encoded.ids, map(len, encoded.tokens)), token_spans(
        b_ids, map(len, pieces)
    )
    shared_boundaries = {end for *_, end in spans[0]} & {end for *_, end in spans[1]}
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate(spans):
        group_index = 0
        for token in tokens:
            groups[group_index][side].append(token)
            group_index += token[2] in shared_boundaries
    return groups


def get_alignment_links(groups):
    return [
        (a[0], b[0])
        for a_spans, b_spans in groups
        for a in a_spans
        for b in b_spans
        if a[1] < b[2] and b[1] < a[2]
    ]


def written(tokens):
    return ",".join(str(token_id) for token_id, _, _ in tokens)


def brute_force(documents):
    aligned = [(doc_id, get_alignment_groups(text)) for doc_id, text in documents]
    counts = Counter(
        link for _, groups in aligned for link in get_alignment_links(groups)
    )
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    measures = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(get_alignment_links(groups)),
            sum(
                counts[link] == max_counts[link[1]]
                for link in get_alignment_links(groups)
            ),
            sum(counts[link] for link in get_alignment_links(groups)),
            ";".join("|".join(map(written, group)) for group in groups),
        )
        for doc_id, groups in aligned
    ]
    return measures, sorted(
        (*link, count, count == max_counts[link[1]]) for link, count in counts.items()
    )


def test_measures_and_pair_counts_match_brute_force_on_duplicates_and_edge_cases(spark):
    edge_case_texts = [
        "a▁b",
        " ",
        "  two  spaces ",
        "<|endoftext|> <s> <0x41>",
        "it's 12345\n\n😀𝔘",
        "z" * 3000,
    ]
    documents = [(n, random_prose(min(n, 12), 40)) for n in range(60)] + [
        *enumerate(edge_case_texts, 100),
        *edge_case_rows(),
    ]
    documents_df = with_conflicting_columns(documents_table(spark, documents))
    alignment = TokenAlignment(documents_df, F.col("groups"), block_bytes=10_000)
    expected_measures, expected_pairs = brute_force(documents)
    assert (100, 0, 0, 0, 0, 0, 0, "") in expected_measures
    assert Counter(rows(alignment.measures(), *COLUMNS, "groups")) == Counter(
        expected_measures
    )
    assert rows(alignment.pair_counts()) == expected_pairs


def test_multi_slice_text_aligns_like_its_passages_unless_round_trip_fails(spark):
    passage = random_prose("long", 300) + " 日本\u3000  é"
    repeats = 2 * SLICE_BYTES // len(passage.encode())
    text = " ".join([passage] * repeats)
    documents_df = documents_table(spark, [(1, text), (2, f"{text} a▁b"), (3, None)])
    [(_, *sizes, count_sum, groups)], _ = brute_force([(1, passage)])
    digest = hashlib.sha256(";".join([groups] * repeats).encode()).hexdigest()
    measures_df = TokenAlignment(
        documents_df, F.sha2("groups", 256).alias("digest")
    ).measures()
    assert rows(measures_df, *COLUMNS, "digest") == [
        (1, *(size * repeats for size in sizes), count_sum * repeats**2, digest),
        *(
            (doc_id, 0, 0, 0, 0, 0, 0, hashlib.sha256().hexdigest())
            for doc_id in (2, 3)
        ),
    ]


def test_duplicates_are_counted_and_all_tied_links_rank_as_best(spark):
    # Tokenizer A encodes " 12" and " 13" as single tokens; B emits a space and one token per digit.
    tied_df = TokenAlignment(documents_table(spark, [(1, "12"), (2, "13")])).measures()
    assert rows(tied_df, *COLUMNS) == [(1, 1, 3, 1, 3, 3, 3), (2, 1, 3, 1, 3, 3, 3)]
    with_duplicate_df = TokenAlignment(
        documents_table(spark, [(1, "12"), (2, "13"), (3, "13")])
    ).measures()
    assert rows(with_duplicate_df, "doc_id", "n_best", "count_sum") == [
        (1, 1, 3),
        (2, 3, 6),
        (3, 3, 6),
    ]


def test_parse_groups_returns_nested_arrays(spark):
    parsed_df = spark.range(1).select(
        *(parse_groups(F.lit(groups)) for groups in ("1,2|3;4|5,6", ""))
    )
    assert rows(parsed_df) == [((((1, 2), (3,)), ((4,), (5, 6))), ())]


def test_input_without_tokens_returns_zeros_or_no_rows(spark):
    assert rows(TokenAlignment(documents_table(spark, [])).measures()) == []
    assert rows(
        TokenAlignment(documents_table(spark, [(1, None)])).measures(), *COLUMNS
    ) == [(1, 0, 0, 0, 0, 0, 0)]
    assert rows(
        TokenAlignment(documents_table(spark, [(1, "▁")])).measures(), *COLUMNS
    ) == [(1, 0, 0, 0, 0, 0, 0)]


def test_alignment_query_matches_brute_force_and_tokenizes_once(spark, tmp_path):
    documents = [
        *rows(read_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"),
        (9000, None),
    ]
    documents_table(spark, documents).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.cross_tokenizer_alignment(spark, str(tmp_path))
    assert rows(result_df) == [
        (*measures, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *measures, groups in brute_force(documents)[0]
    ]
    assert (
        get_executed_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("MapInArrow")
        == 1
    )
