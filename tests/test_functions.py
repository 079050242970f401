"""Tests for channel keys, time labels, credit allocation and the SQL functions."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array_distinct, col, lit

from fairtouch.functions.arrays import deduplicate_consecutive, item_counts
from fairtouch.functions.channels import channel_key
from fairtouch.functions.credit import touch_credits
from fairtouch.functions.spelling import normalize_channel
from fairtouch.functions.sql import register_sql_functions
from fairtouch.functions.times import parse_grain, time_label
from fairtouch.operators.events import (
    drop_nulls,
    matches_goals,
    require_known_platforms,
)
from fairtouch.runtime import create_local_df
from tests.support import make_event, create_table_df

TAGS = "s_>>_m_>>_c_>>_null_>>_t"
ATTRIBUTES = {
    "interaction_type": "click",
    "utm_medium": "m",
    "utm_campaign": "c",
    "utm_term": "t",
    "profile_id": "P",
    "ga_sessioncount": "3",
    "creative_id": "CR",
    "ad_id": "AD",
}


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def compute_expected_credits(path):
    channel_counts = Counter(path)
    return [1 / len(channel_counts) / channel_counts[channel] for channel in path]


@pytest.mark.parametrize(
    ("src", "depth", "key"),
    [
        ("adriver", "profile", f"click_>>_{TAGS}_>>_P"),
        ("dcm", "ad", f"click_>>_{TAGS}_>>_P_>>_AD"),
        ("dcm", "creative", f"click_>>_{TAGS}_>>_P_>>_AD_>>_CR"),
        ("dcm", "session", TAGS),
        ("ga", "session", f"{TAGS}_>>_3"),
        ("bq", "creative", TAGS),
        ("bq", "Session", TAGS),
    ],
)
def test_channel_key(spark, src, depth, key):
    events_df = create_table_df(
        spark, "touch_events", [make_event(1, 1, 0, src=src, **ATTRIBUTES)]
    )
    static_depth_key = channel_key(depth, strict=True)
    column_depth_key = channel_key(lit(depth))
    assert events_df.select(static_depth_key, column_depth_key).first() == (key, key)


@pytest.mark.parametrize("src", ["GA", "dcm ", None])
def test_strict_validation_rejects_unknown_platform(spark, src):
    events_df = create_table_df(
        spark, "touch_events", [make_event(1, 1, 0), make_event(2, 1, 0, src=src)]
    )
    with pytest.raises(ValueError, match="event 2"):
        require_known_platforms(events_df)
    with pytest.raises(SparkRuntimeException, match="no channel rule"):
        events_df.select(channel_key(strict=True)).collect()
    assert require_known_platforms(events_df.filter("event_id = 1")).count() == 1


def test_drop_nulls_removes_only_null_empty_and_lowercase_null(spark):
    df = create_local_df(
        spark, [[v] for v in (None, "", "null", " ", "NULL", "0")], "tag string"
    )
    assert [row.tag for row in drop_nulls(df, ["tag"]).collect()] == [" ", "NULL", "0"]


def test_goal_zero_never_converts(spark):
    df = create_local_df(
        spark, [[goal] for goal in ("0", "1", "01", None)], "goal string"
    )
    conversion_flags = [
        row[0] for row in df.select(matches_goals(["0", "1"])).collect()
    ]
    assert conversion_flags == [False, True, False, False]


@pytest.mark.parametrize(
    ("grain", "label"),
    [
        ("YEAR", "2024"),
        ("month", "2024-01"),
        ("Day", "2024-01-02"),
        ("hour", "2024-01-02:03"),
        ("minute", "2024-01-02:03-04"),
        ("second", "2024-01-02:03-04-05"),
        ("milisecond", "2024-01-02:03-04-05=45"),
        ("millisecond", "2024-01-02:03-04-05=678"),
        ("raw", "1704164645678"),
    ],
)
def test_time_label(spark, grain, label):
    assert evaluate_expression(spark, time_label(lit(1704164645678), grain)) == label


def test_time_label_uses_requested_timezone_during_session_dst_gap(spark):
    ts_ms = lit(1710037800000)
    assert evaluate_expression(spark, time_label(ts_ms, "minute")) == "2024-03-10:02-30"
    assert (
        evaluate_expression(spark, time_label(ts_ms, "minute", "Asia/Kolkata"))
        == "2024-03-10:08-00"
    )
    assert (
        evaluate_expression(spark, time_label(lit(-1), "millisecond"))
        == "1969-12-31:23-59-59=999"
    )


def test_rejects_unknown_grain():
    with pytest.raises(ValueError, match="unknown grain"):
        parse_grain("week")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["A", "a", "", "B", "C"]), min_size=1), min_size=1
    )
)
def test_array_functions_match_python_reference(spark, paths):
    paths += [path * 50 for path in paths]
    df = create_local_df(spark, [[path] for path in paths], "items array<string>")
    result_df = df.select(
        "items",
        touch_credits("items"),
        item_counts("items"),
        deduplicate_consecutive(col("items")),
    )
    for path, credits, counts, deduplicated in result_df.collect():
        assert credits == compute_expected_credits(path)
        assert counts == sorted(Counter(path).items())
        assert deduplicated == [
            item for i, item in enumerate(path) if i == 0 or item != path[i - 1]
        ]


def test_touch_credits_is_not_quadratic_in_path_length(spark):
    path_df = spark.range(1).selectExpr(
        "transform(sequence(id, 299999), i -> string(i % 100000)) c"
    )
    credits = path_df.select(array_distinct(touch_credits("c"))).first()[0]
    assert credits == [1 / 100_000 / 3]


def test_sql_functions(spark):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    register_sql_functions(spark)
    row = spark.sql(
        r"""SELECT shapley_anchor_udf('A=>B=>A=>=>', '=>'), shapley_anchor_udf('A;a,,B', '[;,]'),
                   shapley_anchor_udf('=>', '=>'), shapley_anchor_udf(NULL, '=>'),
                   unix_to_date_udf('1710037800000|0|', r'\|', 'dd.MM.yy HH'),
                   unix_to_date_udf('1=>x', '=>', 'yyyy')"""
    ).first()
    assert row == (
        [0.25, 0.5, 0.25],
        [0.25] * 4,
        [],
        None,
        ["10.03.24 02", "01.01.70 00"],
        None,
    )
    assert spark.conf.get("spark.sql.session.timeZone") == original_timezone


def test_normalize_channel():
    assert (
        normalize_channel(" CAFÉ _>>_ _>>_NULL_>>_\tΟΔΟΣ")
        == "café_>>_null_>>_null_>>_\tοδος"
    )
