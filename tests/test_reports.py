"""Test reports on small inputs with hand-computed expected results."""

from datetime import date

from fairtouch.functions.times import DAY_MS
from fairtouch.reports.path_credit import credit_anomalies
from fairtouch.reports.timing import goal_funnel
from tests.support import (
    T0,
    assert_same_rows,
    make_event,
    create_table_df,
    create_paths_df,
)


def make_daily_paths(source, *daily_counts):
    return [
        (source, str(T0 + day * DAY_MS))
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]


def test_path_timestamp_in_seconds_triggers_no_alert(spark):
    paths = [*make_daily_paths("steady", *[50] * 20), ("steady", str(T0 // 1000))]
    assert credit_anomalies(create_paths_df(spark, paths)).isEmpty()


def test_spikes_and_low_volume_source_outages_trigger_alerts(spark):
    paths = make_daily_paths("small", *[8] * 16) + make_daily_paths(
        "jumping", *[20] * 18, 60
    )
    alerts_df = credit_anomalies(create_paths_df(spark, paths))
    assert_same_rows(
        alerts_df.select("source", "date_conv", "days", "credit", "expected"),
        [
            ("small", date(2024, 1, 18), 2, 0.0, 8.0),
            ("small", date(2024, 1, 19), 3, 0.0, 8.0),
            ("jumping", date(2024, 1, 19), 1, 60.0, 20.0),
        ],
    )


def test_funnel_counts_contract_as_closed_only_after_application(spark):
    goals_by_user = {1: "021", 2: "012", 3: "01", 4: "0"}
    events = [
        make_event(
            10 * user_id + step,
            user_id,
            T0 + step,
            "later" if step else "first",
            goal=goal,
        )
        for user_id, goals in goals_by_user.items()
        for step, goal in enumerate(goals)
    ]
    funnel_df = goal_funnel(create_table_df(spark, "touch_events", events * 2))
    assert_same_rows(funnel_df, [("first", 4, 2, 3, 1, 0.5)])
