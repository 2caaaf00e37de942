"""Test the query plan, scalability and fault-tolerance properties that the jobs need on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_survives_shuffle_loss,
    data_dir,
    get_executed_plan,
    rows,
)
from tollscope.operators import bloom, dimensions
from tollscope.operators.bloom import bloom_join, bloom_filter_rows
from tollscope.operators.settlement import get_billable_trips
from tollscope.queries import (
    cleaning,
    compliance,
    data_quality,
    fleets,
    rain,
    reports,
    speed,
)
from tollscope.runtime import broadcast_if_small, get_checkpoint_dir, collect_small
from tollscope.sources.data_folder import DataFolder


@pytest.mark.parametrize(
    "query",
    [
        cleaning.ghost_bias_on_findings,
        compliance.entering_trip_compliance,
        fleets.revenue_with_imputed_december,
        rain.demand_weather_regression,
        speed.speed_before_after,
        speed.speed_change_bootstrap,
    ],
)
def test_trips_are_scanned_once_without_python_udfs_or_cross_joins(spark, query):
    plan = get_executed_plan(query(spark, data_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet \[[^\]]*tpep_", plan)) <= 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def get_executed_plan_nodes(spark, query):
    """Yield the final plan nodes of every SQL execution that a query triggers, read from Spark's status store."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_execution_id = list_executions().last().executionId()
    query(spark, data_dir("sf0.001")).collect()
    newest_first = list_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_execution_id:
        tree, *nodes = execution.physicalPlanDescription().split("\n\n")
        final_node_ids = tuple(
            re.findall(r"\(\d+\)", tree.partition("== Initial Plan ==")[0])
        )
        yield from (node for node in nodes if node.lstrip().startswith(final_node_ids))


@pytest.mark.parametrize(
    ("query", "location"),
    [
        (reports.phased_audit_run, "output=clean|output=audit"),
        (reports.dashboard_tables, "yellow_tripdata"),
        (data_quality.refund_matching, "yellow_tripdata"),
        (speed.toll_trips_under_way, "yellow_tripdata"),
    ],
)
def test_multi_step_jobs_scan_trips_twice(spark, query, location):
    plans = "\n".join(get_executed_plan_nodes(spark, query))
    assert len(re.findall(f"Location: .*({location})", plans)) == 2
    assert not re.search("Python|CartesianProduct|NestedLoop", plans)


@pytest.mark.parametrize(
    "query", [data_quality.refund_matching, speed.toll_trips_under_way]
)
def test_trips_are_filtered_to_candidates_before_any_shuffle(spark, query):
    plan_above_scan = get_executed_plan(query(spark, data_dir("sf0.001"))).partition(
        "FileScan"
    )[0]
    assert (
        re.findall(r"BroadcastHashJoin|Exchange hash", plan_above_scan)[-1]
        == "BroadcastHashJoin"
    )


@pytest.mark.parametrize(
    "query",
    [
        data_quality.refund_matching,
        data_quality.stratified_trip_sample,
        speed.toll_trips_under_way,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    assert_survives_shuffle_loss(spark, lambda: query(spark, data_dir("sf0.001")))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr("id", "nullif(id % 3, 0) AS part")
    filtered_df = bloom_filter_rows(
        keys_df, keys_df.filter("id % 100 = 0"), keys_df.columns
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1000 <= filtered_df.count() < 1010
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(dimensions, "MAX_BUSY_KEYS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_join_matches_null_safe_join(without_broadcasts, how):
    large_df = without_broadcasts.range(500).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id"
    )
    small_df = large_df.filter("id % 50 = 0").withColumnRenamed("id", "value")
    expected_df = large_df.join(
        small_df.toDF("other", "value"), F.expr("key <=> other"), how
    ).drop("other")
    assert rows(bloom_join(large_df, small_df, ["key"], how)) == rows(expected_df)


def test_matched_and_unmatched_hot_keys_bypass_shuffle_in_large_dimension_join(
    without_broadcasts,
):
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_zone_expr = "CASE WHEN id % 6 < 2 THEN 8 WHEN id % 6 = 2 THEN NULL WHEN id % 6 = 3 THEN -1 ELSE id END AS zone"
    trips_df = without_broadcasts.range(0, 6000, 1, 8).selectExpr(
        "id", skewed_zone_expr
    )
    zones_df = without_broadcasts.range(3000).selectExpr(
        "nullif(id, 0) AS zone", "string(id) AS name"
    )
    joined_df = dimensions.with_dimension(trips_df, zones_df, ["zone"])
    assert rows(joined_df) == rows(
        trips_df.join(zones_df, "zone", "left"), "id", "zone", "name"
    )
    assert max(rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")) <= (
        500,
    )
    assert rows(dimensions.with_dimension(trips_df.limit(0), zones_df, ["zone"])) == []


def test_trip_scores_are_unchanged_when_routes_exceed_broadcast_limit(spark, request):
    def collect_scores(session):
        scored_df = data_quality.suspicious_trip_scores(session, data_dir("sf0.001"))
        return sorted(
            score
            for (score,) in scored_df.select(F.coalesce("score", F.lit(-1.0))).collect()
        )

    expected = collect_scores(spark)
    assert collect_scores(
        request.getfixturevalue("without_broadcasts")
    ) == pytest.approx(expected)


def test_charges_without_refund_candidates_are_shuffled_once(without_broadcasts):
    data = DataFolder(without_broadcasts, data_dir("sf0.001"))
    plan = get_executed_plan(get_billable_trips(data.yellow_trips, data.toll_zone))
    plan_above_union, _, branches = plan.partition("Union")
    unmatched_branch = re.split(r"\n *\+- ", branches, maxsplit=1)[1].partition(
        "FileScan"
    )[0]
    assert (
        plan_above_union.count("Exchange hash"),
        unmatched_branch.count("Exchange hash"),
    ) == (1, 0)


def test_toll_zone_filter_and_column_pruning_are_pushed_down_to_scan(spark):
    plan = get_executed_plan(compliance.leakage_by_pickup(spark, data_dir("sf0.001")))
    [(columns, pushed_filters)] = re.findall(
        r"FileScan parquet \[(pulocationid[^\]]*)\].*PushedFilters: (.*)", plan
    )
    assert (
        re.sub(r"#\w+", "", columns) == "pulocationid,dolocationid,congestion_surcharge"
    )
    assert "In(pulocationid" in pushed_filters


def test_label_trips_does_not_shuffle(spark):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        compliance.label_trips(spark, data_dir("sf0.001"))
    )


def test_trip_duration_is_computed_once(spark):
    plan = get_executed_plan(speed.speed_matrix(spark, data_dir("sf0.001")))
    assert len(re.findall(r"dropoff_datetime#\w+ - \w*pickup_datetime", plan)) == 1


@pytest.mark.parametrize(
    "query", [data_quality.suspicious_trip_scores, speed.toll_trips_under_way]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, query):
    result_df = query(spark, data_dir("sf0.001"))
    result_df.collect()
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_only_small_tables_are_broadcast_or_collected(spark):
    def is_broadcast(max_rows):
        return (
            "broadcast"
            in broadcast_if_small(spark.range(3), max_rows)
            ._jdf.logicalPlan()
            .toString()
        )

    assert is_broadcast(3) and not is_broadcast(2)
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_small(spark.range(3), "numbers", max_rows=2)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
