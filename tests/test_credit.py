"""Test the three reports against hand-computed values and credit against the Shapley definition."""

import random
from collections import Counter
from itertools import permutations

import pytest

from fairtouch.functions.times import DAY_MS
from fairtouch.operators.credit import explode_labelled_touches
from fairtouch.operators.paths import decode_paths, find_rejected_paths
from fairtouch.plans.attribution import build_path_reports
from tests.support import T0, assert_same_rows, create_paths_df

T1, T2, T3 = (T0 + days * DAY_MS for days in range(3))


def test_path_reports_match_hand_computed_values(spark):
    paths = [
        ("A=>B=>A", f"{T1}=>{T2}=>{T3}"),
        ("A", f"{T1}"),
        ("A", f"{T1}"),
        ("A=>B=>C", f"{T1}=>{T1}=>{T2}"),
        ("B=>B", f"{T2}=>{T3}"),
        ("singleGoal", "0"),
    ]
    expected = [
        ("general", "A", None, 17 / 6),
        ("general", "B", None, 11 / 6),
        ("general", "C", None, 1 / 3),
        ("general", "singleGoal", None, 1.0),
        ("date_touch", "A", "2024-01-01", 31 / 12),
        ("date_touch", "A", "2024-01-03", 1 / 4),
        ("date_touch", "B", "2024-01-01", 1 / 3),
        ("date_touch", "B", "2024-01-02", 1.0),
        ("date_touch", "B", "2024-01-03", 1 / 2),
        ("date_touch", "C", "2024-01-02", 1 / 3),
        ("date_touch", "singleGoal", "1970-01-01", 1.0),
        ("date_conv", "A", "2024-01-01", 2.0),
        ("date_conv", "A", "2024-01-02", 1 / 3),
        ("date_conv", "A", "2024-01-03", 1 / 2),
        ("date_conv", "B", "2024-01-02", 1 / 3),
        ("date_conv", "B", "2024-01-03", 3 / 2),
        ("date_conv", "C", "2024-01-02", 1 / 3),
        ("date_conv", "singleGoal", "1970-01-01", 1.0),
    ]
    assert_same_rows(build_path_reports(create_paths_df(spark, paths), "day"), expected)


@pytest.mark.parametrize(
    ("path", "timeline", "touches"),
    [
        ("A=>B", "1", [("A", "1", "1", 0.5), ("B", None, "1", 0.5)]),
        ("A", "1=>2", [("A", "1", "2", 1.0), (None, "2", "2", None)]),
        ("A=>a", "2=>1", [("A", "2", "1", 0.5), ("a", "1", "1", 0.5)]),
        ("=>B=>=>", "1=>2=>", [("", "1", "2", 0.5), ("B", "2", "2", 0.5)]),
    ],
)
def test_irregular_paths(spark, path, timeline, touches):
    touches_df = explode_labelled_touches(
        decode_paths(create_paths_df(spark, [(path, timeline)])), "raw"
    )
    assert_same_rows(touches_df.drop("position"), touches)


def test_every_path_is_either_decoded_or_rejected(spark):
    paths_df = create_paths_df(
        spark, [(None, "1"), ("=>", "1"), ("A", None), ("A", "1=>=>2"), ("A", "1")]
    )
    reasons = [(1, "no_path"), (2, "no_path"), (3, "no_timeline"), (4, "bad_time")]
    assert_same_rows(find_rejected_paths(paths_df).select("path_id", "reason"), reasons)
    assert_same_rows(decode_paths(paths_df).select("path_id"), [[5]])


def test_channel_credit_matches_brute_force_shapley_value(spark):
    rng = random.Random(4)
    paths = [rng.choices("ABCDE", k=rng.randint(1, 7)) for _ in range(40)]

    def compute_coalition_value(coalition):
        return sum(set(path) <= set(coalition) for path in paths)

    orderings = list(permutations("ABCDE"))
    shapley_values = Counter()
    for ordering in orderings:
        for i, channel in enumerate(ordering):
            marginal_contribution = compute_coalition_value(
                ordering[: i + 1]
            ) - compute_coalition_value(ordering[:i])
            shapley_values[channel] += marginal_contribution / len(orderings)
    reports_df = build_path_reports(
        create_paths_df(spark, [("=>".join(path), "0") for path in paths]), "year"
    )
    general_df = reports_df.filter("report = 'general'").select(
        "channels", "shapley_value"
    )
    assert_same_rows(general_df, list(shapley_values.items()))
