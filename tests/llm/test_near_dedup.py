import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import (
    documents_table,
    templated_text,
    edge_case_rows,
    random_prose,
    measure_shuffle_bytes,
    with_conflicting_columns,
)
from tests.support import data_dir, rows
from tollscope.llm import cell_links, queries
from tollscope.llm.cell_links import CellSimilarityJoin
from tollscope.llm.components import connected_components
from tollscope.llm.corpus import read_table
from tollscope.llm.minhash import MinHash
from tollscope.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tollscope.llm.skew import salted_lookup_join
from tollscope.runtime import create_small_dataframe


def build_component_lookup(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        if low != high:
            parents[high] = low
    return find_root


def brute_force(documents, size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
        } - {()}

    shingle_ids = {}
    shingle_sets = [
        (n, {shingle_ids.setdefault(s, len(shingle_ids)) for s in get_shingles(text)})
        for n, text in documents
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = combinations(candidates, 2)
    find_root = build_component_lookup(
        (a, b) for (a, x), (b, y) in pairs if 9 * len(x & y) >= 4 * (len(x) + len(y))
    )
    return Counter(
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    )


def numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_connected_components_on_random_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(100), 24)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 480)),
        (700, 700),
        (500, 400),
    ]
    find_root = build_component_lookup(edges)
    components_df = connected_components(
        create_small_dataframe(
            spark, [*edges, (None, 5)], {"a": "bigint", "b": "bigint"}
        )
    )
    assert rows(components_df) == sorted(
        {
            (node, find_root(node))
            for edge in edges
            for node in edge
            if find_root(node) != node
        }
    )


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = create_small_dataframe(
        spark, [(min(n, 3), n) for n in range(300)], {"key": "int", "n": "int"}
    )
    lookup_df = create_small_dataframe(
        spark, [(1, "one"), (3, "hot"), (9, "unused")], {"key": "int", "name": "string"}
    )
    assert rows(salted_lookup_join(skewed_df, lookup_df, "key", spread_by="n")) == rows(
        skewed_df.join(lookup_df, "key")
    )


def test_signatures_estimate_similarity_and_bands_collide_at_threshold():
    minhash = MinHash(shingle_words=1)
    sketches = [
        [minhash.sketch(numbered_words(a, a + 90, f"s{n}x").encode()) for a in (0, 10)]
        for n in range(300)
    ]
    match_counts = [(left[2] == right[2]).sum() for left, right in sketches]
    assert min(match_counts) >= minhash.least_agreement
    assert 158 < sum(match_counts) / len(match_counts) < 162
    assert all((left[3] == right[3]).any() for left, right in sketches)


def test_groups_match_brute_force_on_thresholds_chains_clusters_and_edge_cases(spark):
    rng = random.Random(5)
    base = random_prose("base", 120)
    boilerplate = random_prose("boilerplate", 90)
    at_threshold = [(1, numbered_words(0, 12, "a")), (2, numbered_words(1, 13, "a"))]
    below_threshold = [
        (3, numbered_words(0, 92, "b")),
        (4, numbered_words(10, 102, "b")),
    ]
    short = [(5, "One two"), (6, " ONE\ttwo\n"), (7, "two one"), (8, "É x"), (9, "é x")]
    chain = [
        (20 + offset, numbered_words(7 * n, 7 * n + 100))
        for n, offset in enumerate(rng.sample(range(14), 14))
    ]
    cluster = [(100 + n, apply_random_edits(base, rng, n % 6)) for n in range(1, 90)]
    cluster += [
        (200 + n, apply_random_edits(cluster[6 * n + 4][1], rng, 1)) for n in range(10)
    ]
    boilerplate_docs = [
        (300 + n, f"{boilerplate} {random_prose(n, 8 + n % 30)}") for n in range(60)
    ]
    documents = [
        *at_threshold,
        *below_threshold,
        *short,
        *chain,
        *cluster,
        *boilerplate_docs,
        (None, base),
        *edge_case_rows(),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents_table(spark, documents)),
        MinHash(shingle_words=4),
    )
    expected = brute_force(documents, 4)
    assert {
        (2, 9, 1, False),
        (4, 89, 4, True),
        (6, 1, 5, False),
        (9, 1, 9, True),
    } <= expected.keys()
    assert Counter(rows(groups_df)) == expected


def test_rows_with_same_id_share_a_component_and_keep_all_edges(spark):
    documents = [
        (1, "a b"),
        (2, "a b"),
        (2, "A  B"),
        (3, "c"),
        (3, "d"),
        (4, "c"),
        (5, "d"),
    ]
    documents += [(9, numbered_words(0, 40, prefix)) for prefix in "xy"]
    documents += [(7, numbered_words(1, 41, "x")), (8, numbered_words(1, 41, "y"))]
    groups_df = near_duplicate_groups(documents_table(spark, documents))
    components = {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 7: 7, 8: 7, 9: 7}
    assert rows(groups_df, "doc_id", "component_id") == sorted(
        (n, components[n]) for n, _ in documents
    )


def test_shuffle_bytes_scale_linearly_on_templated_documents_without_losing_edges(
    spark, tmp_path
):
    def get_shuffle_bytes(num_docs):
        documents = [(doc_id, templated_text(doc_id)) for doc_id in range(num_docs)]
        documents += [
            (-doc_id, re.sub("value[123]", "blank", text))
            for doc_id, text in documents[1:40]
        ]
        df = documents_table(spark, documents)
        minhash = MinHash(shingle_words=4)
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, tmp_path, lambda: rows(near_duplicate_groups(df, minhash))
        )
        assert Counter(actual) == brute_force(documents, 4)
        return shuffle_bytes

    assert get_shuffle_bytes(2000) < 2.3 * get_shuffle_bytes(1000)


@pytest.mark.parametrize("stripe_load", [25_000, 1500])
def test_tiled_and_split_cells_match_all_pairs_components(
    spark, monkeypatch, stripe_load
):
    rng, split_sizes = random.Random(9), []

    def make_templated_set(cardinality):
        fields = {
            1000 * field + 10 * rng.randrange(cardinality) for field in range(1, 9)
        }
        return set(range(rng.randrange(28, 36))) | {
            field + offset for field in fields for offset in range(3)
        }

    def spy_split(
        similarity_join, members, classes, original=CellSimilarityJoin._by_next_class
    ):
        split_sizes.append(members.count())
        return original(similarity_join, members, classes)

    # Sets with low-cardinality fields are too similar to benefit from splitting the cell.
    cells = [
        [make_templated_set(8) for _ in range(300)],
        [make_templated_set(2) for _ in range(40)],
        [set(range(9))] * 30,
    ]
    members = [(cell, shingles) for cell, sets in enumerate(cells) for shingles in sets]
    pairs = combinations(enumerate(members), 2)
    expected_root = build_component_lookup(
        (a, b)
        for (a, (i, x)), (b, (j, y)) in pairs
        if i == j and 9 * len(x & y) >= 4 * (len(x) + len(y))
    )
    schema = dict.fromkeys(["cell", "row", "component", "n"], "bigint") | {
        "set": "array<bigint>"
    }
    records = [
        (cell, row, row, len(shingles), list(shingles))
        for row, (cell, shingles) in enumerate(members)
    ]
    df = create_small_dataframe(spark, records, schema)
    monkeypatch.setattr(CellSimilarityJoin, "_by_next_class", spy_split)
    actual_root = build_component_lookup(
        rows(CellSimilarityJoin(80, stripe_load).links(df.drop("set"), df))
    )
    assert [actual_root(row) for row in range(len(members))] == [
        expected_root(row) for row in range(len(members))
    ]
    assert 200 < len({expected_root(row) for row in range(300)}) < 300
    assert (len(split_sizes) > 1) == (stripe_load < 10 * cell_links.MEMBER_LOAD)


def test_drop_near_duplicates_keeps_one_copy_and_preserves_schema(spark):
    documents = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (2, "A B"),
        (2, "A B"),
        *2 * [(None, "a b"), (3, None)],
    ]
    df = with_conflicting_columns(documents_table(spark, documents))
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert Counter(rows(deduped_df, "doc_id", "text")) == Counter(
        [(1, "a b"), (1, "c"), (None, "a b"), (3, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(documents_table(spark, []))) == []


def test_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.001")
    expected = brute_force(
        rows(read_table(spark, input_dir, "documents"), "doc_id", "text"), 4
    )
    assert Counter(rows(queries.minhash_near_dedup(spark, input_dir))) == expected
