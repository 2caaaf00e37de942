import math
import re
from functools import partial
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import measure_shuffle_bytes, with_conflicting_columns
from tests.support import data_dir, get_executed_plan, rows
from tollscope.llm import neighbours, queries
from tollscope.llm.corpus import read_table
from tollscope.llm.multiprobe import MultiProbeLSH
from tollscope.llm.neighbours import (
    exact_neighbours,
    compute_recall,
    nearest_neighbours,
)
from tollscope.runtime import create_small_dataframe


def vector_table(spark, vectors):
    return create_small_dataframe(
        spark, vectors, {"vec_id": "bigint", "embedding": "array<float>"}
    )


def test_probes_start_with_query_buckets_and_are_ordered_by_hit_rate():
    rng = np.random.default_rng(1)
    lsh = MultiProbeLSH(tables=4, hashes=8, probes=120, width=4.0)
    points = rng.normal(size=(500, 16))
    probes = lsh.probe_keys(points)
    assert np.array_equal(np.sort(probes[:, :4]), np.sort(lsh.bucket_keys(points)))
    assert all(len(set(keys)) == 120 for keys in probes)
    perturbed_keys = lsh.bucket_keys(points + 0.3 * rng.normal(size=points.shape))
    hits = (
        (probes[:, :, None] == perturbed_keys[:, None, :])
        .any(axis=2)
        .reshape(500, 4, 30)
        .sum(axis=(0, 2))
    )
    assert hits.tolist() == sorted(hits, reverse=True)


def clusters(num_clusters, dim=24):
    rng = np.random.default_rng(2)
    return rng.normal(size=(num_clusters, dim)).repeat(30, axis=0) + 0.1 * rng.normal(
        size=(30 * num_clusters, dim)
    )


def brute_force_neighbours(points, query_ids):
    return {
        (q, int(n))
        for q in query_ids
        for n in np.linalg.norm(points - points[q], axis=1).argsort()[1:11]
    }


def test_clustered_vectors_reach_target_recall_with_few_candidates(spark):
    points = clusters(100)
    pairs = np.array(sorted(brute_force_neighbours(points, range(0, 3000, 15))))
    lsh = MultiProbeLSH().fitted(points[pairs[:, 0]], points[pairs[:, 1]], 0.97)
    assert (
        np.isin(lsh.bucket_keys(points), lsh.probe_keys(points[:1])).any(axis=1).mean()
        < 0.05
    )
    vectors_df = vector_table(spark, enumerate(points.tolist()))
    query_df = vectors_df.filter("vec_id % 50 = 0")
    exact_df = exact_neighbours(vectors_df, query_df)
    assert set(rows(exact_df, "query_id", "vec_id")) == brute_force_neighbours(
        points, range(0, 3000, 50)
    )
    assert (
        compute_recall(
            nearest_neighbours(vectors_df, query_df, shard_values=20_000), exact_df
        )
        >= 0.9
    )


def test_shuffle_bytes_scale_linearly_on_clustered_vectors(spark, tmp_path):
    def get_shuffle_bytes(num_clusters):
        points = clusters(num_clusters)
        vectors_df = vector_table(spark, enumerate(points.tolist()))
        search = partial(
            nearest_neighbours,
            vectors_df,
            vectors_df.filter("vec_id % 100 = 0"),
            shard_values=40_000,
        )
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, tmp_path, lambda: rows(search(), "query_id", "vec_id")
        )
        expected = brute_force_neighbours(points, range(0, len(points), 100))
        assert len(expected.intersection(actual)) >= 0.9 * len(expected)
        return shuffle_bytes

    assert get_shuffle_bytes(600) < 4.4 * get_shuffle_bytes(150)


def test_splits_oversized_bucket_without_losing_neighbours(spark):
    points = clusters(20).astype(np.float32)
    vectors_df = vector_table(spark, enumerate(points.tolist()))
    single_bucket_lsh = MultiProbeLSH(width=1e9)
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 9"),
        tables=single_bucket_lsh,
        shard_values=8000,
    )
    assert set(rows(result_df, "query_id", "vec_id")) == brute_force_neighbours(
        points, range(9)
    )


def test_shard_computes_exact_distances_only_for_top_k_candidates(monkeypatch):
    points = np.random.default_rng(3).normal(size=(3000, 24)).astype(np.float32)
    index_rows = [
        {"vec_id": n, "embedding": point, "bucket": n % 3, "turn": 0}
        for n, point in enumerate(points)
    ]
    query_row = {"vec_id": 0, "embedding": points[0], "probes": [2, 0, 1], "turn": 1}
    monkeypatch.setattr(np, "sqrt", Mock(wraps=np.sqrt))
    (result_batch,) = neighbours._search_shards(
        10, map(pa.RecordBatch.from_pylist, (index_rows, [query_row]))
    )
    assert {
        (0, n) for n in result_batch["vec_id"].to_pylist()
    } == brute_force_neighbours(points, [0])
    assert sum(len(call.args[0]) for call in np.sqrt.call_args_list) < 30


def test_shards_receive_no_null_probe_lists(spark, monkeypatch):
    def count_nulls(k, batches):
        null_count = sum(batch["probes"].null_count for batch in batches)
        yield pa.record_batch(
            {"query_id": [0], "vec_id": [null_count], "distance": [0.0]}
        )

    monkeypatch.setattr(neighbours, "_search_shards", count_nulls)
    vectors_df = vector_table(spark, [(n, [1, n]) for n in range(50)])
    assert rows(
        exact_neighbours(vectors_df, vectors_df.filter("vec_id = 0")), "vec_id"
    ) == [(0,)]


@pytest.mark.parametrize(
    ("kind", "scale", "offset"),
    [
        ("float", 1, 0),
        ("float", 1, 3000),
        ("float", 4e18, 0),
        ("float", 1e-23, 0),
        ("double", 1, 1e8),
    ],
)
def test_exact_search_handles_rounding_errors_ties_and_duplicate_ids(
    spark, kind, scale, offset
):
    grid = np.random.default_rng(4).integers(1, 6, size=(1500, 5))
    points = (
        (grid * scale + offset)
        .astype({"float": np.float32, "double": np.float64}[kind])
        .astype(float)
    )
    ids = np.arange(len(points)) % 700
    schema = {"vec_id": "bigint", "embedding": f"array<{kind}>"}
    vectors_df = create_small_dataframe(
        spark, zip(ids.tolist(), points.tolist()), schema
    )
    expected = []
    for query_id in range(100, 120):
        distances = np.linalg.norm(
            points[:, None] - points[ids == query_id], axis=2
        ).min(axis=1)
        ranked = sorted(
            (distances[ids == vec_id].min(), vec_id)
            for vec_id in range(700)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:3], 1)
        ]
    assert (
        rows(
            exact_neighbours(
                vectors_df, vectors_df.filter("vec_id BETWEEN 100 AND 119"), k=3
            )
        )
        == expected
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (0, [1, 0]),
        (7, [1, 0]),
        (5, [1, 2]),
        (4, [1, -2]),
        (4, [1, -2]),
        (6, [4001, 0]),
        (8, [1, 0, 0]),
    ]
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    df = with_conflicting_columns(
        vector_table(spark, [*valid, *enumerate(invalid, 100), (None, [1, 0])])
    )
    result_df = nearest_neighbours(
        df,
        df.filter("vec_id IN (0, 8) OR vec_id >= 100"),
        tables=MultiProbeLSH(width=0.1),
    )
    assert rows(result_df) == [
        (0, 1, 7, 0.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 2.0),
        (0, 4, 6, 4000.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    df = vector_table(spark, [(n, [1, 2, 3]) for n in range(400)])
    assert rows(nearest_neighbours(df, df.filter("vec_id = 1"), k=3), "vec_id") == [
        (0,),
        (2,),
        (3,),
    ]


def test_limits_duplicate_vectors_before_shuffle_using_numeric_leading_sort_keys(spark):
    duplicates = [(n, [zero, 1]) for n, zero in enumerate([0.0, -0.0] * 3)]
    limited_df = neighbours._limit_duplicate_vectors(
        vector_table(spark, [*duplicates, *duplicates, (9, [0, 2])]), k=2
    )
    plan = get_executed_plan(limited_df)
    leading_sort_keys = re.findall(r"Sort \[(.*?) ASC", plan)
    assert len(leading_sort_keys) == 2 and not any(
        "transform(" in key for key in leading_sort_keys
    )
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert rows(limited_df, "vec_id") == [(0,), (1,), (2,), (9,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(nearest_neighbours(vector_table(spark, []), vector_table(spark, []))) == []
    )


def test_query_reaches_target_recall_with_exact_distances(spark):
    input_dir = data_dir("sf0.1")
    vectors = dict(
        rows(read_table(spark, input_dir, "embeddings"), "vec_id", "embedding")
    )
    exact_pairs = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 100)
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda n: math.dist(vectors[query_id], vectors[n]),
        )[:10]
    }
    actual = rows(queries.multiprobe_neighbours(spark, input_dir))
    assert len(actual) == len(exact_pairs)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    assert all(
        distance == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, distance in actual
    )
    assert len(exact_pairs & {(a, b) for a, _, b, _ in actual}) >= 0.9 * len(
        exact_pairs
    )
