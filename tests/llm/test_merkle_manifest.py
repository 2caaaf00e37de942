import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import edge_case_rows, random_prose, with_conflicting_columns
from tests.support import data_dir, rows
from tollscope.llm import merkle_manifest, queries
from tollscope.llm.corpus import read_table
from tollscope.llm.merkle_manifest import (
    FIELDS,
    MerkleManifest,
    compute_root_from_proof,
    leaf_hash,
)
from tollscope.runtime import create_small_dataframe

COLUMNS = dict(zip(FIELDS, ["bigint", "string", "string", "bigint", "string"]))


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(hashes, arity):
    """Return the Merkle root and a proof for each hash, with one ``(slot, siblings)`` pair per level."""
    if len(hashes) == 1:
        return hashes[0], [()]
    groups = [hashes[start : start + arity] for start in range(0, len(hashes), arity)]
    root, parent_proofs = build_merkle_tree([digest(*group) for group in groups], arity)
    steps = (
        (slot, (*group[:slot], *group[slot + 1 :]))
        for group in groups
        for slot in range(len(group))
    )
    return root, [(step, *parent_proofs[i // arity]) for i, step in enumerate(steps)]


def brute_force(documents, presented=lambda row: row, arity=8):
    groups = defaultdict(list)
    for row in sorted(
        documents, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    ):
        groups[row[2] is not None, (row[2] or "").encode()].append(row)
    trees = [
        (members, *build_merkle_tree(list(map(leaf_of, members)), arity))
        for _, members in sorted(groups.items())
    ]
    root, upper_proofs = build_merkle_tree([subroot for _, subroot, _ in trees], arity)
    for (members, subroot, lower_proofs), upper in zip(trees, upper_proofs):
        for row, lower in zip(members, lower_proofs):
            node_hash = leaf_of(presented(row))
            for slot, siblings in lower + upper:
                node_hash = digest(*siblings[:slot], node_hash, *siblings[slot:])
            yield row[0], leaf_of(
                row
            ), subroot, root, lower + upper, node_hash, node_hash == root


def with_proof_digests(proofs):
    return sorted(
        (*row[:4], digest(*("".join(siblings) for _, siblings in row[4])), *row[5:])
        for row in proofs
    )


def generate_rows(sizes):
    languages = [language for language, size in sizes.items() for _ in range(size)]
    ids = random.Random(1).sample(range(-500, 5000), len(languages))
    return [
        (n, f"site{n % 3}", language, n % 7 or None, random_prose(n, 5))
        for n, language in zip(ids, languages)
    ]


def test_proofs_and_computed_roots_match_brute_force_on_all_tree_shapes_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(merkle_manifest, "LANE_LEAVES", 5)
    monkeypatch.setattr(merkle_manifest, "LANES", 7)
    # Sorting by UTF-16 code units would reverse the order of the last two languages.
    sizes = {
        None: 9,
        "": 1,
        "Z": 8,
        "de": 64,
        "en": 513,
        "es": 65,
        "fr": 2,
        "é": 7,
        "￮": 3,
        "😀": 1,
    }
    documents = generate_rows(sizes) + [
        (doc_id, None, "fr", 0, text) for doc_id, text in edge_case_rows()
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, documents, COLUMNS)
    ).repartition(5)
    # Some source values are deliberately corrupted for this test.
    presented = leaf_hash("doc_id", F.nullif("source", F.lit("site1")), *FIELDS[2:])
    expected = [
        *brute_force(
            documents,
            lambda row: (row[0], None, *row[2:]) if row[1] == "site1" else row,
        )
    ]
    assert {verified for *_, verified in expected} == {False, True}
    manifest = MerkleManifest.build(df, presented=presented)
    limited_session = spark.newSession()
    limited_session.conf.set("spark.sql.cteRecursionRowLimit", "100")
    assert Counter(
        rows(MerkleManifest(limited_session, manifest.path).verify())
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("sizes", "arity"), [({"en": 1}, 8), ({"en": 5}, 2), ({"de": 1, "en": 1}, 8)]
)
def test_single_leaf_or_subroot_is_not_rehashed(spark, sizes, arity):
    documents = generate_rows(sizes)
    manifest = MerkleManifest.build(
        create_small_dataframe(spark, documents, COLUMNS), arity=arity
    )
    assert rows(manifest.verify()) == sorted(brute_force(documents, arity=arity))


def test_empty_input_has_no_root_or_proofs(spark):
    manifest = MerkleManifest.build(create_small_dataframe(spark, [], COLUMNS))
    assert (manifest.root(), rows(manifest.verify())) == (None, [])


def test_persisted_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    documents = [
        (n, "site", "en", 4, f"Text {i}")
        for i, n in enumerate([1, 2, 3, 4, None, 4], 1)
    ]
    MerkleManifest.build(
        create_small_dataframe(spark, documents, COLUMNS), str(tmp_path / "manifest")
    )
    changed = (2, "site", "en", 4, "text 2")
    added = (9, "site", "en", 4, "New")
    modified_df = create_small_dataframe(
        spark, [documents[0], documents[0], changed, *documents[3:], added], COLUMNS
    )
    manifest = MerkleManifest(spark, str(tmp_path / "manifest"))
    result_df = manifest.verify(modified_df).select(
        "doc_id", F.col("folded_root").isNotNull(), "verified"
    )
    assert Counter(rows(result_df)) == Counter(
        [
            (1, True, True),
            (2, True, False),
            (3, False, False),
            *2 * [(4, True, True)],
            (None, True, True),
        ]
    )
    unlisted_rows = documents[0], changed, added
    assert rows(manifest.unlisted(modified_df)) == [
        (row[0], leaf_of(row), 1) for row in unlisted_rows
    ]


def test_proves_only_selected_rows_and_verifies_them_using_only_the_root(spark):
    documents = [*generate_rows({"de": 70, "en": 130}), (None, None, "en", 0, None)]
    df = with_conflicting_columns(create_small_dataframe(spark, documents, COLUMNS))
    manifest = MerkleManifest.build(df)
    ids = [documents[3][0], documents[150][0], None]
    selected_df = with_conflicting_columns(
        create_small_dataframe(spark, zip([*ids, ids[0], -9999]), {"doc_id": "bigint"})
    )
    proofs_df = manifest.prove(selected_df)
    assert Counter(rows(proofs_df)) == Counter(
        row for row in brute_force(documents) if row[0] in ids
    )
    joined_df = df.select(*FIELDS).join(proofs_df.select("doc_id", "proof"), "doc_id")
    # The second leaf hash uses deliberately corrupted text.
    leaf_hashes = leaf_hash(*FIELDS), leaf_hash(*FIELDS[:-1], F.upper("text"))
    checks = (
        compute_root_from_proof(leaf, "proof") == manifest.root()
        for leaf in leaf_hashes
    )
    assert rows(joined_df.select(*checks)) == [(True, False)] * 2


def test_malformed_proof_returns_null_root(spark):
    a, b, c = map(digest, "abc")
    valid = [
        (a, [], a),
        (a, [(0, [])], digest(a)),
        (a, [(2, [b, c]), (0, [b])], digest(digest(b, c, a), b)),
    ]
    invalid_steps = [
        None,
        (None, [b]),
        (0, None),
        (0, [None]),
        (-1, [b]),
        (2, [b]),
        (0, [b + c]),
    ]
    malformed = [
        (None, [(0, [b])], None),
        (a, None, None),
        *((a, [step, (0, [b])], None) for step in invalid_steps),
    ]
    schema = {
        "leaf": "string",
        "proof": "array<struct<slot:int,siblings:array<string>>>",
        "root": "string",
    }
    roots_df = create_small_dataframe(spark, valid + malformed, schema).select(
        "root", compute_root_from_proof("leaf", "proof")
    )
    assert [expected == actual for expected, actual in roots_df.collect()] == [
        True
    ] * len(valid + malformed)


def test_query_matches_brute_force_regardless_of_leaf_partitioning(spark):
    input_dir = data_dir("sf0.001")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = brute_force(rows(read_table(spark, input_dir, "documents"), *FIELDS))
    assert rows(queries.merkle_proofs(session, input_dir)) == with_proof_digests(
        expected
    )
