"""Tests for trimming, splitting and encoding journeys from events and archived histories."""

import pytest
from pyspark.sql.functions import lit

from fairtouch.operators.histories import (
    CONVERSION_TAG,
    NO_CONVERSION_TAG,
    encode_history_journeys,
)
from fairtouch.operators.journeys import (
    JOURNEY_KEY,
    encode_journeys,
    number_journeys,
    select_report_events,
    trim_carry_in,
)
from fairtouch.runtime import create_local_df
from tests.support import assert_same_rows, create_table_df

START = 100
# "A10" is channel A at time 10; X marks a conversion.
HISTORIES = {
    1: "A10 X20 B30 C40 D110 X120 X130 E140 F150",
    2: "A50 X100",
    3: "A110",
    4: "A10 X20",
    5: "A10 B20",
    6: "A110 X110 B110 C120",
}
PATHS = [
    (1, True, "B=>C=>D", "30=>40=>110"),
    (1, True, "singleGoal", "0"),
    (1, False, "E", "140"),
    (2, True, "A", "50"),
    (3, False, "singleGoal", "0"),
    (5, False, "A", "10"),
    (6, True, "A", "110"),
    (6, False, "B", "110"),
]
COLUMNS = ("user_id", "converted", "user_pathr", "timeline")


@pytest.fixture
def events(spark):
    rows = [
        (user_id, int(item[1:]), user_id * 100 + index, item[0], item[0] == "X")
        for user_id, history in HISTORIES.items()
        for index, item in enumerate(history.split())
    ]
    schema = (
        "user_id long, ts_ms long, event_id long, channel string, is_conversion boolean"
    )
    return create_local_df(spark, rows[::-1] + rows[::3], schema)


def test_trim_drops_only_journeys_converted_before_window_start(events, either_size):
    trimmed_df = trim_carry_in(events, START)
    dropped_df = events.subtract(trimmed_df.drop("carried_in"))
    assert_same_rows(dropped_df.select("event_id"), [[100], [101], [400], [401]])
    assert_same_rows(trim_carry_in(trimmed_df.drop("carried_in"), START), trimmed_df)


def test_numbered_journeys_encode_as_paths(events, either_size):
    numbered_df = number_journeys(trim_carry_in(events, START))
    paths = encode_journeys(numbered_df, ["user_id", "journey_no", "converted"])
    assert_same_rows(paths.select(*COLUMNS), PATHS)


@pytest.mark.parametrize("converting", [True, False])
def test_select_report_events_returns_expected_journeys(
    events, either_size, converting
):
    report_events = select_report_events(events, lit(converting), lit(START))
    paths = encode_journeys(report_events, JOURNEY_KEY).withColumn(
        "converted", lit(converting)
    )
    assert_same_rows(
        paths.select(*COLUMNS), [path for path in PATHS if path[1] == converting]
    )


def test_archived_history_paths_match_event_paths(spark):
    def make_tagged_entry(item):
        return {
            item[0]
            + (CONVERSION_TAG if item[0] == "X" else NO_CONVERSION_TAG): int(item[1:])
        }

    history_rows = [
        {
            "user_id": user_id,
            "history": [make_tagged_entry(item) for item in history.split()],
        }
        for user_id, history in HISTORIES.items()
    ]
    journeys = encode_history_journeys(
        create_table_df(spark, "tagged_histories", history_rows), START
    )
    assert_same_rows(journeys.select(*COLUMNS), PATHS)
