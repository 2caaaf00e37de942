import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    documents_table,
    templated_text,
    log_lines,
    edge_case_rows,
    random_prose,
    measure_shuffle_bytes,
    with_conflicting_columns,
)
from tests.support import data_dir, get_executed_plan, rows
from tollscope.llm import queries
from tollscope.llm.corpus import read_table
from tollscope.llm.substring_dedup import remove_repeated_passages, repeated_passages
from tollscope.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def brute_force(documents, width=50):
    ranked = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in documents
    ]
    first_seen = {}
    for rank, data in sorted(ranked):
        for i in range(len(data) - width + 1):
            first_seen.setdefault(data[i : i + width], rank)
    for (doc_id, _), (rank, data) in zip(documents, ranked):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if first_seen[data[i : i + width]] < rank:
                removal_mask[i : i + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def assert_suffix_array_matches_naive(data):
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abab" * 5]), max_size=60)
    | st.lists(st.binary())
)
def test_suffix_array_and_lcp_on_short_strings(parts):
    assert_suffix_array_matches_naive(b"".join(parts))


def test_suffix_array_on_long_and_repetitive_strings():
    prev_word, fibonacci_word = b"a", b"ab"
    while len(fibonacci_word) < 2000:
        prev_word, fibonacci_word = fibonacci_word, fibonacci_word + prev_word
    for data in (
        fibonacci_word,
        b"z" * 1500,
        (random_prose(1, 300) * 2 + random_prose(2, 900)).encode(),
        random.Random(1).randbytes(9000),
    ):
        assert_suffix_array_matches_naive(data)


def test_removes_only_matches_of_at_least_50_bytes_seen_in_earlier_documents(spark):
    passage = random_prose(1, 40).encode("ascii", "ignore").decode()[:50]
    documents = [
        (5, f"<{passage}|{passage}>"),
        (6, f"({passage})"),
        (7, f"[{passage[:49]}]"),
        (8, passage * 2),
        (1, passage[:25]),
        (2, passage[25:]),
    ]
    assert rows(
        repeated_passages(documents_table(spark, documents)), "doc_id", "removed"
    ) == [
        (1, ()),
        (2, ()),
        (5, ()),
        (6, ((1, 51),)),
        (7, ()),
        (8, ((0, 100),)),
    ]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (50, {}),
        (50, {"frequent_bytes": 600, "block_bytes": 30_000}),
        (9, {"frequent_bytes": 900}),
    ],
)
def test_removal_matches_brute_force_on_duplicates_boilerplate_and_edge_cases(
    spark, width, sizes
):
    rng = random.Random(3)
    base = random_prose("base", 2500)
    footer = random_prose("footer", 14)
    documents = [
        (doc_id, random_prose(doc_id, 30) + footer + random_prose(-doc_id, 3))
        for doc_id in range(60)
    ]
    documents += [
        (100 + n, base[: rng.randrange(15_000)] + "é" + base[rng.randrange(15_000) :])
        for n in range(8)
    ]
    documents += [(200 + n, "ha " * (20 + 7 * n) + "=" * 30 * n) for n in range(12)]
    documents += [
        (-2, f"{base[:90]} " * 40),
        (-3, base[20:75]),
        (250, f"{footer[9:]}|" * 9),
    ]
    documents += [
        (-1, base),
        (300, base),
        (300, footer),
        (None, footer),
        *edge_case_rows(),
    ]
    result_df = repeated_passages(
        with_conflicting_columns(documents_table(spark, documents)),
        width=width,
        **sizes,
    )
    assert Counter(rows(result_df)) == Counter(brute_force(documents, width))


def test_log_lines_match_brute_force_and_shuffle_under_3x_input_size(spark, tmp_path):
    documents = [(doc_id, log_lines(doc_id, 40)) for doc_id in range(4000)]
    documents += [(4000 + i, documents[i][1][i : 300 + i]) for i in range(100)]
    df = documents_table(spark, documents)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, tmp_path, lambda: rows(repeated_passages(df))
    )
    assert actual == list(brute_force(documents))
    assert 0 < shuffle_bytes < 3 * sum(size for _, size, _, _ in actual)


@pytest.mark.parametrize("frequent_bytes", [0, 2000])
def test_templates_of_any_length_match_brute_force_when_most_anchors_are_frequent(
    spark, frequent_bytes
):
    rng = random.Random(4)
    texts = [
        log_lines(n % 50, 12, random_prose("message", 30)[: 28 + n % 25 * 3])
        for n in range(100)
    ]
    texts += [templated_text(n, fields=5, values=3) for n in range(80)]
    texts += [
        "".join(rng.choices(["ab" * 9, "abc" * 7, "a" * 70, "x"], k=40))
        for _ in range(40)
    ]
    documents = [
        *zip(rng.choices([None, *range(150)], k=len(texts)), texts),
        *edge_case_rows(),
    ]
    result_df = repeated_passages(
        documents_table(spark, documents),
        frequent_bytes=frequent_bytes,
        block_bytes=40_000,
    )
    assert Counter(rows(result_df)) == Counter(brute_force(documents))


def test_remaps_bookmark_offsets_after_removal(spark):
    passage = "x" * 60
    df = documents_table(spark, [(1, passage), (2, f"é😀{passage}äb")])
    result_df = repeated_passages(
        df, F.lit([0, 2, 30, 62, 63, 64]).cast("array<long>").alias("bookmarks")
    )
    assert rows(result_df, "doc_id", "bookmarks") == [
        (1, (0, 2, 30, 60, 60, 60)),
        (2, (0, 2, 2, 2, 3, 4)),
    ]


def test_handles_megabytes_of_a_repeated_character_or_line(spark):
    line = "one line that is made up for the test, and longer than a window of fifty bytes\n"
    documents = [
        (1, "a" * 8_000_000),
        (2, "b" + "a" * 3_000_000),
        (3, line[:60]),
        (4, line * 50_000),
    ]
    result_df = repeated_passages(documents_table(spark, documents)).selectExpr(
        "doc_id", "size(removed)", "length(kept)"
    )
    assert rows(result_df) == [
        (1, 0, 8_000_000),
        (2, 1, 1),
        (3, 0, 60),
        (4, 50_000, (len(line) - 60) * 50_000),
    ]


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = "x" * 60
    df = with_conflicting_columns(
        documents_table(
            spark,
            [(1, f"ä{passage}é"), (2, f"a Ĥ{passage}è b"), (3, None), (4, passage)],
        )
    )
    df = df.withColumn("n_chars", df["doc_id"])
    deduped_df = remove_repeated_passages(df)
    assert deduped_df.dtypes == df.dtypes
    assert sorted(rows(deduped_df, "doc_id", "text", "n_chars", "kept")) == [
        (1, f"ä{passage}é", 62, "theirs"),
        (2, "a  b", 4, "theirs"),
        (3, None, 3, "theirs"),
        (4, "", 0, "theirs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(repeated_passages(documents_table(spark, []))) == []


def test_query_matches_brute_force_and_shuffles_text_once(spark):
    input_dir = data_dir("sf0.001")
    result_df = queries.suffix_array_dedup(spark, input_dir)
    assert rows(result_df) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(
            rows(read_table(spark, input_dir, "documents"), "doc_id", "text")
        )
    ]
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 3)
