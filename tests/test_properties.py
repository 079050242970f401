"""Property-based tests for attribution invariants that hold for any event log."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairtouch.functions.times import HOUR_MS
from fairtouch.operators.credit import bucket_journey_touches, credit_reports
from fairtouch.operators.events import add_channel_keys
from fairtouch.operators.journeys import (
    JOURNEY_KEY,
    conversion_paths,
    get_converting_events,
)
from fairtouch.plans.attribution import build_path_reports
from fairtouch.runtime import configured
from tests.support import (
    LARGE_DATA_CONF,
    T0,
    assert_same_rows,
    make_event,
    create_table_df,
    create_paths_df,
)

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
sources = st.sampled_from(["a", "A", " ", None, "singleGoal"])
goals = st.sampled_from(["1", "0", None])
events = st.tuples(st.integers(0, 2), st.integers(0, 40), sources, goals)


@few_examples
@given(st.lists(events, min_size=20, max_size=60), st.randoms())
def test_credit_is_invariant_to_encoding_duplicates_row_order_and_slicing(
    spark, event_log, rng
):
    rows = [
        make_event(event_id, user, T0 + hour * HOUR_MS, source, goal=goal)
        for event_id, (user, hour, source, goal) in enumerate(event_log)
    ]
    conversion_count = sum(row["goal"] == "1" for row in rows)
    paths = conversion_paths(
        get_converting_events(
            add_channel_keys(create_table_df(spark, "touch_events", rows))
        )
    )
    path_reports = build_path_reports(paths, "day").collect()
    assert paths.count() == conversion_count
    assert sum(row.shapley_value for row in path_reports) == pytest.approx(
        3 * conversion_count
    )

    duplicated_df = create_table_df(
        spark, "touch_events", rng.sample(rows * 2, 2 * len(rows))
    )
    with configured(spark, LARGE_DATA_CONF):
        touches = bucket_journey_touches(
            get_converting_events(add_channel_keys(duplicated_df)), JOURNEY_KEY, "day"
        )
        assert_same_rows(credit_reports(touches, "day"), path_reports)


@few_examples
@given(st.lists(st.text("abc", min_size=1), min_size=5))
def test_channel_totals_match_across_reports_regardless_of_touch_order_and_repeats(
    spark, paths
):
    expected = Counter()
    for path in paths:
        expected.update(dict.fromkeys(path, 1 / len(set(path))))
    perturbed_paths = [path[::-1] + path[:2] for path in paths]
    rows = [
        ("=>".join(path), "=>".join(map(str, range(len(path)))))
        for path in perturbed_paths
    ]
    totals = (
        build_path_reports(create_paths_df(spark, rows), "raw")
        .groupBy("report", "channels")
        .sum()
    )
    assert_same_rows(totals.drop("report"), list(expected.items()) * 3)
