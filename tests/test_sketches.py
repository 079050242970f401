"""Test approximate reach, overlap and percentiles against exact values."""

from datetime import date
from itertools import combinations

import pytest

from fairtouch.functions.times import DAY_MS
from fairtouch.reports.audiences import (
    estimate_audience_overlap,
    build_daily_reach_sketches,
    estimate_reach_between,
    estimate_reach_by_period,
)
from fairtouch.reports.timing import lag_percentiles
from fairtouch.sources.tables import write_table
from tests.support import T0, make_event, create_table_df


@pytest.fixture(scope="module")
def visits(spark):
    """Return visits with enough users to force sketch estimation, plus rare and null sources."""
    return spark.range(200_000).selectExpr(
        "nullif(pmod(hash(id), 90000), 5) AS user_id",
        f"{T0} + id % 9 * {DAY_MS} AS ts_ms",
        "IF(id < 8, array('', 'null', NULL, ' ')[id % 4], array('a', 'A')[id % 2]) AS utm_source",
    )


def test_reach_from_stored_sketches(visits, tmp_path):
    sketches_df = write_table(
        build_daily_reach_sketches(visits), str(tmp_path / "sketches")
    )
    visits_pdf = visits.toPandas().dropna(subset="user_id").fillna("null")
    day = (visits_pdf.ts_ms - T0) // DAY_MS
    exact_reach = {
        (
            source,
            period,
            None if period == "all" else date(2024, 1, 1 + start_day),
        ): user_count
        for period, start_days in {
            "day": day,
            "week": day // 7 * 7,
            "all": day * 0,
        }.items()
        for (source, start_day), user_count in visits_pdf.groupby(
            ["utm_source", start_days]
        )
        .user_id.nunique()
        .items()
    }
    estimated_reach = {
        tuple(row[:3]): row.reach
        for row in estimate_reach_by_period(sketches_df).collect()
    }
    assert estimated_reach == pytest.approx(exact_reach, rel=0.04)

    exact_range_reach = (
        visits_pdf[day.between(2, 7)].groupby("utm_source").user_id.nunique().to_dict()
    )
    range_reach_df = estimate_reach_between(
        sketches_df, date(2024, 1, 3), date(2024, 1, 8)
    )
    assert dict(range_reach_df.collect()) == pytest.approx(exact_range_reach, rel=0.04)


def test_pairwise_audience_overlap(visits):
    audiences = visits.toPandas().dropna().groupby("utm_source").user_id.agg(set)
    estimated = {
        tuple(row[:2]): tuple(row[2:])
        for row in estimate_audience_overlap(visits).collect()
    }
    assert sorted(estimated) == list(combinations([" ", "A", "a"], 2))
    for (left, right), counts in estimated.items():
        union_size = len(audiences[left] | audiences[right])
        overlap_size = len(audiences[left] & audiences[right])
        assert counts == pytest.approx(
            (union_size, overlap_size), abs=0.04 * union_size
        )


def test_lag_percentiles_are_within_rank_tolerance(spark):
    rows = [make_event(lag, 1, T0 - lag, "a") for lag in range(1, 10_001)]
    rows += [
        make_event(-1, 1, T0, None),
        make_event(0, 1, T0, goal="1"),
        make_event(-2, 1, T0 + 1, "open"),
    ]
    result = lag_percentiles(
        create_table_df(spark, "touch_events", rows + rows[:3_000])
    ).collect()
    assert {row.utm_source: tuple(row[1:]) for row in result} == {
        "a": (10_000, *(pytest.approx(rank, abs=10) for rank in (5_000, 9_000, 9_900))),
        "null": (1, 0, 0, 0),
    }
