"""Test the general-purpose operators on edge cases against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, rows
from tollscope.models.additive import fit_additive
from tollscope.models.least_squares import coefficient_table, fit_least_squares
from tollscope.operators.graphs import least_costs, pagerank
from tollscope.operators.medians import exact_median
from tollscope.operators.sampling import stratified_sample
from tollscope.operators.tally import AggregationSpec, aggregate_in_single_scan
from tollscope.runtime import create_small_dataframe


def edges_table(spark, edges, value_column):
    records = [(*edge, float(value)) for edge, value in edges.items()]
    return create_small_dataframe(
        spark, records, {"source": "bigint", "target": "bigint", value_column: "double"}
    )


def test_least_costs_prefers_cheap_multi_hop_path_over_expensive_direct_edge(spark):
    edges = {(node, node - 1): 1 for node in range(1, 12)} | {
        (11, 0): 50,
        (0, 20): 1,
        (5, 7): 1,
    }
    targets_df = create_small_dataframe(spark, [(0,)], {"node": "bigint"})
    costs_df = least_costs(edges_table(spark, edges, "cost"), targets_df)
    assert dict(rows(costs_df)) == brute_force.shortest_path_costs({0}, edges)


def test_pagerank_handles_dangling_nodes_self_loops_and_unreachable_nodes(spark):
    weights = {(1, 2): 3, (1, 3): 1, (2, 2): 1, (2, 4): 5, (3, 4): 1, (5, 1): 2}
    edges_df = edges_table(spark, weights, "weight")
    scores_df = pagerank(edges_df, tolerance=1e-6)
    assert dict(rows(scores_df)) == pytest.approx(
        brute_force.stationary_distribution(weights), abs=1e-6
    )


def test_medians_are_exact_across_bucket_boundaries(spark):
    rng = random.Random(4)
    groups = {
        "single": [7.0],
        "middles in distant buckets": [1.0, 2.0, 500.0, 900.0],
        "on the limits": [-10.0, 0.0, 10.0, 20.0],
        "mostly one value": [5.0] * 500 + [1.0, 99.0],
    } | {
        f"random {size}": [rng.randint(0, 400) / 8 for _ in range(size)]
        for size in range(2, 40)
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        create_small_dataframe(spark, records, {"name": "string", "x": "double"}),
        ["name"],
        "x",
        10,
    )
    expected = [
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    ]
    assert_same_rows(rows(medians_df), expected)


def test_single_scan_aggregation_matches_separate_aggregations(spark):
    rng = random.Random(6)
    records = [[rng.choice((None, 1, 2, 3)) for _ in "abc"] for _ in range(60)] + [
        (4, 9, None)
    ]
    df = create_small_dataframe(spark, records, dict.fromkeys("abc", "int"))
    a, b, c = map(F.col, "abc")
    specs = [
        AggregationSpec(
            where=b < 3,
            keys={"a": a},
            counts={"high": c > 2, "none": c > 5},
            means={"mean": c},
        ),
        AggregationSpec(where=a > 1, keys={"a": a, "b": b}, means={"mean": -c}).then(
            lambda agg_df: agg_df.drop("b")
        ),
        AggregationSpec(where=a > 9, keys={"b": b}, counts={"high": c > 0}),
    ]
    for spec, single_scan_df in zip(
        specs, aggregate_in_single_scan(df, specs), strict=True
    ):
        assert single_scan_df.dtypes == spec.of(df).dtypes
        assert_same_rows(rows(single_scan_df), rows(spec.of(df)))


def test_stratified_sample_ignores_row_order_and_samples_duplicates_proportionally(
    spark,
):
    records = (
        [("large", value) for value in range(2000)]
        + [("large", None)] * 1000
        + [("small", 1)] * 3
    )
    schema = {"stratum": "string", "value": "int"}
    sample = rows(
        stratified_sample(
            create_small_dataframe(spark, records, schema), ["stratum"], 30, buckets=64
        )
    )
    reordered_df = create_small_dataframe(spark, records[::-1], schema).repartition(5)
    assert rows(stratified_sample(reordered_df, ["stratum"], 30, buckets=64)) == sample
    counts = Counter(sample)
    assert (counts.pop(("large", None, 100.0)), counts.pop(("small", 1, 1.0))) == (
        10,
        3,
    )
    assert list(counts.values()) == [1] * 20


def test_stratified_sample_selects_rows_uniformly(spark):
    records = [(stratum, value) for stratum in range(2000) for value in (0, 1, 2, 3, 3)]
    df = create_small_dataframe(spark, records, {"stratum": "int", "value": "int"})
    sample_counts = Counter(
        value for (value,) in rows(stratified_sample(df, ["stratum"], 2), "value")
    )
    assert sample_counts == pytest.approx({0: 800, 1: 800, 2: 800, 3: 1600}, rel=0.1)


def test_least_squares_reports_only_full_rank_fits(spark):
    rng = random.Random(5)
    groups = defaultdict(list)
    for _ in range(30):
        a, b = rng.gauss(100, 3), rng.random()
        groups["sound"].append((2 * a - b + rng.gauss(0, 1), a, b))
        groups["collinear"].append((a, a, 0.1 * a + 3))
        groups["constant"].append((a, a, 0.1))
    records = [
        (name, *record)
        for name, group in groups.items()
        for record in [*group, (1.0, None, 1.0)]
    ]
    df = create_small_dataframe(
        spark, records, {"name": "string", "y": "double", "a": "double", "b": "double"}
    )
    terms = {"a": F.col("a"), "b": F.col("b")}
    fits_df = fit_least_squares(df.repartition(7), F.col("y"), terms, by=["name"])
    expected = zip(
        ["sound"] * 3,
        ["intercept", "a", "b"],
        *brute_force.least_squares(groups["sound"]),
    )
    actual = rows(
        coefficient_table(fits_df, terms), "name", "term", "coefficient", "std_error"
    )
    assert_same_rows(actual, list(expected))
    assert dict(rows(fits_df, "name", "coefficients"))["collinear"] == pytest.approx(
        (0, 1, 0), abs=1e-9
    )


def test_additive_model_falls_back_for_unseen_categories_and_empty_training_data(spark):
    schema = {"kind": "string", "rows": "bigint", "total": "double"}
    training_df = create_small_dataframe(
        spark, [("low", 10, 10.0), ("high", 10, 30.0)], schema
    )
    test_df = create_small_dataframe(
        spark, [("low",), ("new",), (None,)], {"kind": "string"}
    )
    model = fit_additive(training_df, [("kind",)], prior_rows=10, default=0.0)
    assert dict(rows(model.predict(test_df))) == {"low": 1.5, "new": 2.0, None: 2.0}
    untrained_model = fit_additive(
        training_df.limit(0), [("kind",)], prior_rows=10, default=0.5
    )
    assert rows(untrained_model.predict(test_df), "prediction") == [(0.5,)] * 3
