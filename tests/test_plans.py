"""Tests for physical plan properties that affect performance on a cluster."""

import re
from collections import Counter

import pytest

from fairtouch import settings
from fairtouch.cli import get_builtin_queries
from fairtouch.functions.times import GRAINS
from fairtouch.plans.attribution import build_event_reports, build_path_reports
from fairtouch.queries.presets import (
    STANDARD_OPTIONS,
    STANDARD_WINDOW,
    read_converting_paths,
    touch_events,
)
from fairtouch.reports.path_credit import credit_by_grain
from fairtouch.runtime import configured
from tests.support import T0, assert_same_rows, data_dir, physical_plan


def get_query_plan(spark, name):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        return physical_plan(get_builtin_queries()[name](spark, data_dir("sf0.001")))


def find_shuffles(plan):
    return re.findall(r"- Exchange (.*)", plan)


def get_shuffle_row_counts(executed_df):
    """Yield the number of rows written by each shuffle of an already collected DataFrame."""
    nodes = [executed_df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()


def test_all_three_reports_share_one_scan_and_one_shuffle(spark):
    plan = physical_plan(
        build_path_reports(read_converting_paths(spark, data_dir("sf0.001")), "day")
    )
    assert plan.count("FileScan") == len(find_shuffles(plan)) == 1
    assert "ReadSchema: struct<user_pathr:string,timeline:string>" in plan


@pytest.mark.parametrize(
    "name", ["shapley_touch_credit", "sql_shapley_credit", "sql_bucket_timeline"]
)
def test_per_touch_queries_split_each_path_once_without_shuffle_or_python_udf(
    spark, name
):
    plan = get_query_plan(spark, name)
    assert plan.count("split(") == 1
    assert not find_shuffles(plan)
    assert "Python" not in plan


def test_window_bounds_are_pushed_down(spark):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", get_query_plan(spark, "carry_in_trim")
    ).group(1)
    assert f"GreaterThanOrEqual(ts_ms,{STANDARD_WINDOW.hold_ms})" in pushed_filters
    assert f"LessThan(ts_ms,{STANDARD_WINDOW.finish_ms})" in pushed_filters


def test_deduplication_and_journey_split_share_one_shuffle(spark):
    assert len(find_shuffles(get_query_plan(spark, "journey_split"))) == 1


def test_skewed_users_are_partitioned_by_slice(spark, as_if_large):
    assert "_slice" in find_shuffles(get_query_plan(spark, "journey_split"))[0]


def test_skew_handling_reshuffles_only_journeys_at_slice_boundaries(spark):
    conf = {settings.MIN_SLICE_ROWS.key: 1_000, settings.BROADCAST_BYTES.key: 0}
    with configured(spark, conf | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        reports = build_event_reports(
            touch_events(spark, data_dir("sf0.1")), STANDARD_OPTIONS, "day"
        )
        reports.collect()
    plan = physical_plan(reports)
    assert "_slice" in plan and "ExistingRDD" not in plan
    event_count, aggregate_count, *other_counts = sorted(
        get_shuffle_row_counts(reports), reverse=True
    )
    assert aggregate_count < event_count / 2 and sum(other_counts) < event_count / 10


@pytest.mark.parametrize("hot_paths", [0, 5_000])
def test_fine_grains_are_aggregated_in_small_tasks_without_extra_shuffle(
    spark, hot_paths
):
    timeline_expr = (
        f"string({T0} + IF(id < {hot_paths}, id % 7, id * 9001)) AS timeline"
    )
    paths = spark.range(20_000).selectExpr(
        "IF(id % 1000 = 0, 'A=>B', 'A') AS user_pathr", timeline_expr
    )
    with configured(
        spark, {settings.MIN_SLICE_ROWS.key: 100, settings.TASK_ROWS.key: 500}
    ):
        report = credit_by_grain(paths, GRAINS, "+03:00")
        report = report.selectExpr("*", "spark_partition_id() AS task")
        rows = report.collect()
    assert max(get_shuffle_row_counts(report)) <= 20_020
    assert max(Counter(row.task for row in rows).values()) < 6_000
    for grain in GRAINS:
        expected = (
            build_path_reports(paths, grain, "+03:00")
            .filter("report = 'date_touch'")
            .drop("report")
        )
        assert_same_rows([row[1:4] for row in rows if row.grain == grain], expected)


def test_missing_value_filter_is_pushed_down(spark):
    pushed_filters = get_query_plan(spark, "missing_value_filter").split(
        "PushedFilters"
    )[1]
    assert "IsNotNull(utm_source)" in pushed_filters


@pytest.mark.parametrize(
    ("name", "hot_key"),
    [("credit_trend", "date_conv"), ("channel_transitions", "from_state")],
)
def test_shuffles_never_partition_by_hot_key_alone(spark, name, hot_key):
    assert not re.search(
        rf"hashpartitioning\({hot_key}#\d+, \d+\)", get_query_plan(spark, name)
    )


def test_channel_pairs_are_generated_without_a_join(spark, as_if_large):
    plan = get_query_plan(spark, "channel_pair_interaction")
    assert "Generate" in plan and "Join" not in plan


def test_source_pair_parallelism_scales_with_shuffle_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 64}):
        pairs = get_builtin_queries()["approx_audience_overlap"](
            spark, data_dir("sf0.01")
        )
        assert pairs.selectExpr("spark_partition_id()").distinct().count() > 48


def test_bucket_labels_are_formatted_after_aggregation(spark):
    plan = physical_plan(
        build_path_reports(read_converting_paths(spark, data_dir("sf0.001")), "day")
    )
    assert plan.rindex("to_csv") < plan.index("Exchange")


def test_top_paths_apply_partial_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(spark, "top_conversion_paths")
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_audience_overlap",
        "channel_pair_interaction",
        "converted_versus_open_credit",
    ],
)
def test_no_cross_joins(spark, name):
    assert not re.search("Cartesian|NestedLoop", get_query_plan(spark, name))
