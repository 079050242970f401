"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from fairtouch import settings
from fairtouch.operators.components import connected_components
from fairtouch.operators.ranking import exact_median
from fairtouch.operators.running import (
    after,
    before,
    onward,
    overall,
    with_running_aggregates,
)
from fairtouch.operators.skew import SLICE, Lookup, Slicing
from fairtouch.runtime import configured, create_local_df
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def one_third_hot(spark):
    with configured(spark, {settings.MIN_SLICE_ROWS.key: 100}):
        key_expr = "IF(id % 3 = 0, -1, id % 5000) AS key"
        yield spark.range(90_000).selectExpr(key_expr, "0 AS time", "id")


def max_rows_per_task(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize("aggregates", [{F.sum: sum}, {F.min: min, F.max: max}])
@pytest.mark.parametrize("left_out", [(), (before,), (onward, after)])
def test_running_aggregates_match_python_reference(
    spark, either_size, aggregates, left_out
):
    rng = random.Random(1)
    values = [None] * 6 + [-3, 1, 8]
    rows = [
        (rng.choice([0, 0, 0, 1, time]), time, rng.choice(values))
        for time in range(400)
    ]
    duplicates = rng.choices(rows, k=100) + [rows[7]] * 200
    frames = {
        before: lambda index: slice(index),
        onward: lambda index: slice(index, None),
        after: lambda index: slice(index + 1, None),
        overall: lambda index: slice(None),
    }
    frames = {
        frame: slice_fn for frame, slice_fn in frames.items() if frame not in left_out
    }
    running_aggs = {
        f"{frame.__name__}_{aggregate.__name__}": frame(aggregate, col("value"))
        for frame in frames
        for aggregate in aggregates
    }

    expected = []
    for row in rows:
        partition = [other for other in rows if other[0] == row[0]]
        results = []
        for slice_fn in frames.values():
            frame_values = [
                value
                for *_, value in partition[slice_fn(partition.index(row))]
                if value is not None
            ]
            results += [
                python_agg(frame_values) if frame_values else None
                for python_agg in aggregates.values()
            ]
        expected.append((*row, *results))
    df = create_local_df(spark, rows + duplicates, "key long, time long, value long")
    assert_same_rows(
        with_running_aggregates(df, ["key"], ["time"], **running_aggs), expected
    )


def test_hot_key_slices_are_balanced_and_ordered_with_tied_timestamps(one_third_hot):
    slicing = Slicing.measure(one_third_hot, ["key"], ["time", "id"])
    slices = (
        slicing.split(one_third_hot, hot_only=True)
        .groupBy("key", SLICE)
        .agg(
            count("*").alias("rows"),
            F.min("id").alias("first"),
            F.max("id").alias("last"),
        )
        .orderBy(SLICE)
        .collect()
    )
    assert {row.key for row in slices} == {-1}
    assert max(row.rows for row in slices) < 90_000 / 30
    assert all(earlier.last < later.first for earlier, later in zip(slices, slices[1:]))


def test_hot_key_is_distributed_across_tasks(spark, one_third_hot):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_running_aggregates(
            one_third_hot, ["key"], ["time", "id"], seq=before(F.sum, lit(1))
        )
        task_sizes_df = (
            numbered_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert max(row["count"] for row in task_sizes_df.collect()) < 90_000 / 4


@pytest.mark.parametrize("kept", ["true", "key >= 0"])
def test_running_aggregates_limit_rows_per_task(spark, one_third_hot, kept):
    df = one_third_hot.filter(kept)
    with configured(spark, {settings.TASK_ROWS.key: 1_000}):
        numbered_df = with_running_aggregates(
            df, ["key"], ["id"], seq=before(F.sum, lit(1))
        )
    assert max_rows_per_task(numbered_df) < 2_000
    assert_same_rows(
        numbered_df,
        with_running_aggregates(df, ["key"], ["id"], seq=before(F.sum, lit(1))),
    )


def test_uniform_data_is_not_sliced(one_third_hot):
    assert (
        Slicing.measure(one_third_hot.filter("key >= 0"), ["key"], ["id"]).cuts is None
    )


def test_detects_heavy_duplication(one_third_hot):
    assert Slicing.measure(one_third_hot, ["key"], ["time"]).heavy_copies
    assert not Slicing.measure(one_third_hot, ["key"], ["id"]).heavy_copies


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, either_size, how):
    key_expr = "nullif(IF(id % 2 = 0, 1, id % 20), 3) AS key"
    df = spark.range(300).selectExpr(key_expr, "id % 70 AS x")
    lookup_df = spark.range(24).selectExpr("id % 12 AS key", "string(id) AS y")
    assert_same_rows(
        Lookup(lookup_df).join(df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("kept", ["true", "key >= 0"])
def test_large_lookup_join_limits_rows_per_task(spark, one_third_hot, kept):
    df = one_third_hot.filter(kept)
    lookup_df = spark.range(-1, 5_000).toDF("key")
    limits = {settings.TASK_ROWS.key: 1_000, settings.BROADCAST_BYTES.key: 0}
    with configured(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = Lookup(lookup_df).join(df, ["key"])
        assert max_rows_per_task(joined_df) < 2_000
    assert_same_rows(joined_df, df)


def test_lookup_broadcasts_by_measured_bytes(spark):
    df = spark.range(10)
    with configured(spark, {settings.BROADCAST_BYTES.key: 1_000}):
        narrow, wide = (
            Lookup(df.withColumn("text", lit("x" * width))) for width in (1, 500)
        )
    assert narrow.is_small and not wide.is_small
    assert "BroadcastHashJoin" in physical_plan(narrow.join(df, ["id"]))


def test_exact_median(spark, either_size):
    rng = random.Random(2)
    groups = {size: rng.choices(range(60), k=size) for size in (1, 2, 3, 4, 200, 201)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    assert_same_rows(
        exact_median(
            create_local_df(spark, rows, "key long, value long"), ["key"], "value"
        ),
        [
            (key, len(values), float(statistics.median(values)))
            for key, values in groups.items()
        ],
    )


def test_connected_components_on_chains_stars_and_cycles(spark, either_size):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**62), 2**62, 2**40), 150)
    edges = [*zip(chain, chain[1:]), *((5, leaf) for leaf in range(100, 200))]
    edges += [(1, 2), (2, 1), (2, 3), (3, 1), (8, 8), (9, None)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)

    expected, unvisited = [], set(neighbours) - {None}
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        expected += [(node, min(component), len(component)) for node in component]
    edges_df = create_local_df(spark, edges, "x long, y long")
    assert_same_rows(connected_components(edges_df, "x", "y"), expected)
