"""Validate models against brute-force results, simulated effects and holdout data."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from fairtouch import settings
from fairtouch.functions.times import DAY_MS, HOUR_MS
from fairtouch.models import decay, logistic, markov
from fairtouch.models.bootstrap import credit_intervals
from fairtouch.models.budget import reallocate_budget
from fairtouch.models.decay import BASE_RATE, fit_time_decay
from fairtouch.models.lift import exposure_lift
from fairtouch.models.next_source import NextSourceModel
from fairtouch.models.propensity import PropensityModel, holdout_quality
from fairtouch.models.sampled_shapley import sampled_rate_shapley
from fairtouch.models.segments import segment_paths
from fairtouch.models.solvers import NotConverged
from fairtouch.operators.components import strongly_connected_components
from fairtouch.queries import models as queries
from fairtouch.queries.presets import (
    read_converting_paths,
    read_all_paths,
    touch_events,
)
from fairtouch.runtime import configured, create_local_df
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    T0,
    assert_same_rows,
    data_dir,
    make_event,
    create_table_df,
    create_pooled_paths_df,
)

CONVERTED_PATHS = [
    "a_>>_1=>b",
    "a_>>_2",
    "b=>b=>c=>a_>>_1",
    "=>c=>=>",
    "singleGoal",
    "c=>b",
    "c",
    None,
    "=>",
]
UNCONVERTED_PATHS = [
    "a_>>_1",
    "b=>a_>>_1=>b",
    "d=>e=>d",
    "c=>d",
    "b",
    "singleGoal",
    " ",
    "",
]


def parsed(paths_df):
    """Yield (channels, sources, converted) for each non-empty path."""
    for row in paths_df.orderBy("path_id").collect():
        channels = (row.user_pathr or "").split("=>")
        while channels and not channels[-1]:
            channels.pop()
        if channels:
            yield channels, [name.split("_>>_")[0] for name in channels], row.converted


def compute_conversion_probabilities(paths, removed_state=None):
    """Compute each state's conversion probability by iteration. None is the start state."""
    transitions = defaultdict(list)
    for states, converted in paths:
        for state, successor in pairwise([None, *states, converted]):
            transitions[state].append(successor)
    probs = defaultdict(float, {True: 1.0})
    for _ in range(500):
        for state in transitions.keys() - ({removed_state} - {None}):
            probs[state] = sum(
                probs[successor] for successor in transitions[state]
            ) / len(transitions[state])
    return probs


def shapley_values(players, value_fn):
    values = dict.fromkeys(players, 0.0)
    for player in players:
        for size in range(len(players)):
            for coalition in combinations(set(players) - {player}, size):
                marginal = value_fn({*coalition, player}) - value_fn(set(coalition))
                values[player] += (
                    marginal / len(players) / math.comb(len(players) - 1, size)
                )
    return values


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.fixture(
    params=[None, settings.MAX_DENSE_STATES.key, settings.MAX_LOCAL_TRANSITIONS.key]
)
def each_solver(request, spark):
    with configured(spark, {request.param: 0} if request.param else {}):
        yield


def test_markov_conversion_probability(spark, each_solver):
    paths_df = create_pooled_paths_df(spark, CONVERTED_PATHS, UNCONVERTED_PATHS)
    paths = [(channels, converted) for channels, _, converted in parsed(paths_df)]
    touch_counts = Counter(c for channels, _ in paths for c in channels)
    probs = compute_conversion_probabilities(paths)
    result = markov.conversion_probability(paths_df).collect()
    assert_same_rows(
        result, [(name, count, probs[name]) for name, count in touch_counts.items()]
    )
    assert ("e", 1, 0.0) in result


def test_markov_removal_effect(spark, each_solver):
    paths_df = create_pooled_paths_df(spark, CONVERTED_PATHS, UNCONVERTED_PATHS)
    paths = [(sources, converted) for _, sources, converted in parsed(paths_df)]
    effects = {
        source: 1
        - compute_conversion_probabilities(paths, source)[None]
        / compute_conversion_probabilities(paths)[None]
        for source in {source for sources, _ in paths for source in sources}
    }
    credit_scale = sum(converted for _, converted in paths) / sum(effects.values())
    expected = [
        (name, effect, effect * credit_scale) for name, effect in effects.items()
    ]
    assert_same_rows(markov.removal_effect(paths_df), expected)


def test_markov_solvers_agree_on_long_cyclic_bot_path(spark):
    bot_path_df = create_pooled_paths_df(spark, ["x=>y=>z=>" * 3_000], [])
    paths_df = (
        read_all_paths(spark, data_dir("sf0.01"))
        .select(bot_path_df.columns)
        .union(bot_path_df)
    )
    dense_result = markov.removal_effect(paths_df).collect()
    for limit in (settings.MAX_DENSE_STATES, settings.MAX_LOCAL_TRANSITIONS):
        with configured(spark, {limit.key: 0}):
            assert_same_rows(
                markov.removal_effect(paths_df), dense_result, tolerance=1e-7
            )


@pytest.mark.parametrize("edges", [0, 40, 70, 200])
def test_strongly_connected_components_match_mutual_reachability(edges):
    src, dst = np.random.default_rng(edges).integers(50, size=(2, edges))
    reachable = np.eye(50, dtype=bool)
    reachable[src, dst] = True
    reachable = np.linalg.matrix_power(reachable, 64)
    expected = (np.arange(50) * (reachable & reachable.T)).max(axis=1)
    assert strongly_connected_components(src, dst, 50).tolist() == expected.tolist()


@pytest.mark.parametrize("back", ["=>a{0}", ""], ids=["loops", "no loop"])
def test_removal_effects_match_dense_solver_with_many_components(spark, back):
    paths = [
        f"a{{0}}=>b{{0}}=>c{{0}}{back}=>a{{1}}".format(i, i // 3) for i in range(1, 90)
    ]
    paths_df = create_pooled_paths_df(spark, paths[::2], paths)
    dense_result = markov.removal_effect(paths_df).collect()
    with configured(spark, {settings.MAX_DENSE_STATES.key: 0}):
        assert_same_rows(markov.removal_effect(paths_df), dense_result)


def test_removal_effects_are_zero_without_conversions(spark):
    effects = markov.removal_effect(create_pooled_paths_df(spark, [], ["a=>b"]))
    assert_same_rows(effects, [("a", 0.0, 0.0), ("b", 0.0, 0.0)])


def test_sampled_shapley_approximates_exact_values_and_is_deterministic(spark):
    paths_df = create_pooled_paths_df(spark, CONVERTED_PATHS, UNCONVERTED_PATHS)
    paths = [(set(sources), converted) for _, sources, converted in parsed(paths_df)]

    def compute_conversion_rate(coalition):
        outcomes = [converted for sources, converted in paths if sources <= coalition]
        return np.mean(outcomes) if outcomes else 0.0

    path_counts = Counter(source for sources, _ in paths for source in sources)
    exact = shapley_values(list(path_counts), compute_conversion_rate)
    result = sampled_rate_shapley(paths_df).collect()
    expected = [(name, path_counts[name], exact[name]) for name in path_counts]
    assert_same_rows(result, expected, tolerance=0.01)
    assert sum(row.shapley_value for row in result) == pytest.approx(
        compute_conversion_rate(set(path_counts))
    )
    assert_same_rows(sampled_rate_shapley(paths_df.repartition(3)), result)


def test_bootstrap_intervals_match_the_normal_approximation(spark):
    paths_df = read_converting_paths(spark, data_dir("sf0.01")).withColumn(
        "converted", lit(True)
    )
    shares = pd.DataFrame(
        pd.Series(Counter(name.split("_>>_")[0] for name in set(channels)))
        / len(set(channels))
        for channels, _, _ in parsed(paths_df)
    )
    result = credit_intervals(paths_df).collect()
    assert {row.source for row in result} == set(shares.columns)
    for row in result:
        x = shares[row.source].fillna(0)
        std_error = x.std(ddof=0) / math.sqrt(len(x))
        assert (row.paths, row.share) == ((x > 0).sum(), pytest.approx(x.mean()))
        assert 0 <= row.low <= row.high <= 1
        if row.paths >= 100:
            normal_interval = (x.mean() - 1.96 * std_error, x.mean() + 1.96 * std_error)
            assert (row.low, row.high) == pytest.approx(
                normal_interval, abs=0.5 * std_error
            )
    assert_same_rows(credit_intervals(paths_df.repartition(5)), result)


def test_single_source_gets_full_credit_with_zero_width_interval(spark):
    intervals = credit_intervals(
        create_pooled_paths_df(spark, ["a_>>_1=>a_>>_2", "a", None], [])
    )
    assert_same_rows(intervals, [("a", 2, 1.0, 1.0, 1.0)])


@pytest.mark.parametrize("tables", ["odd rows", "sf0.01"])
def test_logistic_effects_match_newtons_method(spark, tables):
    paths_df = create_pooled_paths_df(spark, CONVERTED_PATHS, UNCONVERTED_PATHS)
    if tables != "odd rows":
        paths_df = read_all_paths(spark, data_dir(tables))
    paths = list(parsed(paths_df))
    names = sorted({source for _, sources, _ in paths for source in sources})
    x = np.array(
        [[True, *(name in sources for name in names)] for _, sources, _ in paths], float
    )
    y = np.array([converted for *_, converted in paths])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0] + [0.001] * len(names))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)

    base_odds, *odds_ratios = np.exp(weights).tolist()
    path_counts = x[:, 1:].sum(axis=0).astype(int).tolist()
    expected = zip(names, path_counts, odds_ratios, [base_odds] * len(names))
    assert_same_rows(logistic.source_effects(paths_df), list(expected), tolerance=0.002)


def test_single_class_input_yields_no_source_effects(spark):
    paths_df = create_pooled_paths_df(spark, ["a=>b"], [None])
    assert logistic.source_effects(paths_df).isEmpty()
    assert [
        row.contribution for row in logistic.model_attribution(paths_df).collect()
    ] == [0, 0]


def test_models_handle_many_long_source_names(spark, as_if_large):
    # Synthetic junk source tags, 9 MiB in total.
    names = [f"{i}{'x' * 9_500}" for i in range(1_000)]
    paths_df = create_pooled_paths_df(spark, names[:600], names[400:])
    assert logistic.source_effects(paths_df).count() == 1_000
    assert logistic.model_attribution(paths_df).count() == 1_000
    assert segment_paths(paths_df).members.count() == 1_200
    events = [make_event(user, user, T0, name) for user, name in enumerate(names)]
    events += [
        make_event(-user, user, T0 + user * HOUR_MS, goal="1") for user in range(1, 100)
    ]
    assert (
        fit_time_decay(create_table_df(spark, "touch_events", events)).count() == 1_001
    )


def test_model_contributions_match_shapley_values_of_predicted_probability(spark):
    paths_df = create_pooled_paths_df(
        spark, [*CONVERTED_PATHS, "=>".join("abcdefghijk")], UNCONVERTED_PATHS
    )
    model, weights, _ = logistic.fit_source_model(paths_df)
    weights = dict(weights.select("source", "weight").collect())

    def predict_probability(sources):
        return 1 / (1 + math.exp(-model.intercept - sum(map(weights.get, sources))))

    result = logistic.model_attribution(paths_df).toPandas()
    assert set(result.sources) == {
        "=>".join(sorted(set(s))) for _, s, _ in parsed(paths_df)
    }
    for _, group in result.groupby("sources"):
        exact = shapley_values(list(group.source), predict_probability)
        tolerance = 1e-6 if len(group) <= 10 else 0.03
        assert list(group.contribution) == pytest.approx(
            list(exact.values()), abs=tolerance
        )
        assert group.contribution.sum() == pytest.approx(
            (group.score - group.baseline).max()
        )


def test_propensity_outperforms_base_rate_on_holdout(spark):
    scored_df = queries.conversion_propensity(spark, data_dir("sf0.01"))
    holdout = scored_df.filter("held_out").toPandas()
    metrics = holdout_quality(scored_df)
    assert metrics["paths"] == len(holdout) > 1_000
    assert metrics["auc"] == pytest.approx(
        area_under_curve(holdout.converted, holdout.score), abs=1e-3
    )
    assert metrics["auc"] > 0.75
    assert metrics["log_loss"] < 0.85 * metrics["base_log_loss"]


@pytest.mark.parametrize(
    ("won", "lost"),
    [(CONVERTED_PATHS, UNCONVERTED_PATHS), (CONVERTED_PATHS, []), ([], [])],
)
def test_reloaded_propensity_model_scores_edge_case_paths(spark, tmp_path, won, lost):
    model = PropensityModel.train(create_pooled_paths_df(spark, won, lost))
    model.save(spark, tmp_path)
    paths_df = create_pooled_paths_df(spark, ["unseen", "c=>" * 3_000, "=>x"], [None])
    scores = PropensityModel.load(spark, tmp_path).score(paths_df, "path_id").collect()
    assert scores == model.score(paths_df, "path_id").collect()
    assert [0 < row.score < 1 for row in scores] == [True] * 3


def test_segments_are_compact_deterministic_and_match_profiles(spark):
    paths_df = read_converting_paths(spark, data_dir("sf0.01")).withColumn(
        "converted", lit(True)
    )
    source_shares = pd.DataFrame(
        pd.Series(Counter(s)) / len(s) for _, s, _ in parsed(paths_df)
    ).fillna(0)
    members, profiles = segment_paths(paths_df)
    segments = source_shares.groupby(members.orderBy("path_id").toPandas().segment)

    inertia = ((source_shares - segments.transform("mean")) ** 2).to_numpy().sum()
    assert (
        inertia < 0.55 * ((source_shares - source_shares.mean()) ** 2).to_numpy().sum()
    )
    assert sorted(segments.groups) == list(range(8))
    means = segments.mean().stack()
    sizes = segments.size()
    expected = [
        (n, int(sizes[n]), name, share) for (n, name), share in means[means > 0].items()
    ]
    assert_same_rows(profiles, expected)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(segment_paths(paths_df.repartition(5)).members, members)


@pytest.mark.parametrize("others", ["", "cd", "cdefghi"])
def test_small_input_gets_one_segment_per_distinct_source_mix(spark, others):
    paths_df = create_pooled_paths_df(
        spark, ["a=>b", "b_>>_x=>a=>a=>b=>", None, *others], []
    )
    segments = [
        row.segment
        for row in segment_paths(paths_df).members.orderBy("path_id").collect()
    ]
    assert segments[0] == segments[1]
    assert len(set(segments)) == len(segments) - 1 == len(others) + 1


def test_next_source_predictions_outperform_most_frequent_baseline(spark):
    predictions = queries.next_source_prediction(spark, data_dir("sf0.01")).toPandas()
    top_three = predictions[["guess_1", "guess_2", "guess_3"]]
    baseline_hit_rate = predictions.actual.value_counts(normalize=True).head(3).sum()
    assert (top_three.nunique(axis=1) == 3).all()
    assert (
        top_three.eq(predictions.actual, axis=0).any(axis=1).mean()
        > baseline_hit_rate + 0.25
    )


def test_next_source_uses_fallback_and_pads_with_null(spark, either_size):
    model = NextSourceModel(
        create_pooled_paths_df(spark, ["a=>b", "a=>b=>", "a"], [None])
    )
    predictions = model.predict(
        create_pooled_paths_df(spark, ["a_>>_x=>=>a", "lone"], [])
    )
    assert_same_rows(predictions, [(2, "", "b", "a", None), (3, "a", "a", "b", None)])


def test_learned_decay_recovers_simulated_effects_despite_shared_user_id(spark):
    rng = random.Random(6)
    true_params = {"fast": (0.6, 4), "slow": (0.3, 60), "idle": (0, 1)}
    events = [(0, T0 + 40 * DAY_MS, "idle", "0")]
    for user in range(1, 9_000):
        source = rng.choice(list(true_params))
        touch_ms = T0 + rng.randrange(10 * DAY_MS)
        (strength, half_life), hazard_threshold = true_params[source], rng.expovariate(
            1
        )
        events.append((user, touch_ms, source, "0"))
        if hazard_threshold < strength:
            delay_hours = -half_life * math.log2(1 - hazard_threshold / strength)
            events.append((user, touch_ms + int(delay_hours * HOUR_MS), None, "1"))
    events += [
        (-1, T0 + step * 600_000, "idle", "0" if step % 9 else "1")
        for step in range(5_000)
    ]
    rows = [
        make_event(event_id, *row[:3], goal=row[3])
        for event_id, row in enumerate(events)
    ]

    shared_id_df = create_local_df(spark, [[-1]], "user_id long")
    result = fit_time_decay(
        create_table_df(spark, "touch_events", rows * 2), robots=shared_id_df
    )
    fitted = {row.source: row for row in result.collect()}
    for source in ("fast", "slow"):
        estimate = (fitted[source].strength, fitted[source].half_life_hours)
        assert estimate == pytest.approx(true_params[source], rel=0.15)
    assert fitted["idle"].strength < 0.01
    assert fitted[BASE_RATE].credit < 100
    conversion_count = sum(goal == "1" for *_, goal in events)
    assert sum(row.credit for row in fitted.values()) == pytest.approx(conversion_count)


def test_learned_decay_is_batch_invariant_and_raises_if_not_converged(
    spark, monkeypatch
):
    events = touch_events(spark, data_dir("sf0.001"))
    expected = fit_time_decay(events).collect()
    monkeypatch.setattr(decay, "_CELLS_PER_TASK", 400)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            fit_time_decay(events.repartition(3)), expected, tolerance=1e-4
        )
    with pytest.raises(NotConverged):
        fit_time_decay(events, max_passes=2)


def test_lift_excludes_conversions_before_exposure(spark):
    rng, events = random.Random(8), [(0, 20 * 24, {})]
    for user in range(1, 4_000):
        converts_early = rng.random() < 0.3
        events += [(user, 24, {})] + [
            (user, 3 * 24 + 9, {"goal": "1"})
        ] * converts_early
        if rng.random() < (0.6 if converts_early else 0.05):
            events.append(
                (user, 3 * 24 + 18, {"src": "dcm", "utm_campaign": "evening"})
            )
        if rng.random() < 0.05:
            events.append((user, 6 * 24, {"goal": "1"}))
    rows = [
        make_event(n, user, T0 + hour * HOUR_MS, **fields)
        for n, (user, hour, fields) in enumerate(events)
    ]
    (lift,) = exposure_lift(create_table_df(spark, "touch_events", rows)).collect()
    assert -50 < lift.extra_low < 0 < lift.extra_high < 50


def test_lift_distinguishes_campaign_effect_from_selection_bias(spark):
    rng, events = random.Random(7), [(0, 20, {})]
    for user in range(1, 12_000):
        is_high_intent = user % 2
        events += [(user, day, {}) for day in ([0, 1, 2] if is_high_intent else [2])]
        conversion_prob = 0.5 if is_high_intent else 0.05
        if rng.random() < (0.4 if is_high_intent else 0.02):
            events.append((user, 3, {"src": "dcm", "utm_campaign": "targeted"}))
        elif rng.random() < 0.1:
            events.append((user, 3, {"src": "dcm", "utm_campaign": "working"}))
            conversion_prob += 0.2
        if rng.random() < conversion_prob:
            events.append((user, 6, {"goal": "1"}))
    rows = [
        make_event(n, user, T0 + day * DAY_MS, **fields)
        for n, (user, day, fields) in enumerate(events)
    ]

    result = exposure_lift(create_table_df(spark, "touch_events", rows))
    lift = {row.utm_campaign: row for row in result.collect()}
    assert lift["targeted"].exposed_rate > 0.4
    assert lift["targeted"].lift == pytest.approx(0, abs=0.05)
    working = lift["working"]
    assert working.matched_users == working.exposed_users
    assert working.lift == pytest.approx(0.2, abs=0.05)
    assert 0 < working.extra_low < 0.2 * working.matched_users < working.extra_high


def test_budget_allocation_matches_or_outperforms_grid_search(spark):
    valid_fits = [
        ("a", 0.8, 900.0, 7.0),
        ("", 0.6, 500.0, 5.0),
        ("null", 0.05, 300.0, 4.0),
    ]
    invalid_fits = [("falling", -2.0, 300.0, 4.0), ("soaring", 1.4, 200.0, 9.0)]
    curves = create_local_df(
        spark,
        [("s", "m", *fit) for fit in valid_fits + invalid_fits],
        "utm_source string, utm_medium string, utm_campaign string, elasticity double, "
        "typical_cost_cents double, typical_credit double",
    )
    plan = reallocate_budget(curves)
    plan_columns = (
        "utm_campaign",
        "elasticity",
        "planned_cost_cents",
        "planned_credit",
    )
    assert_same_rows(plan.filter("held").select(*plan_columns), invalid_fits)
    plan = plan.filter("NOT held").toPandas()
    cost = plan.typical_cost_cents.to_numpy()
    credit = plan.typical_credit.to_numpy()
    grid = np.array(list(product(np.linspace(0.7, 1.3, 601), repeat=2)))
    factors = np.column_stack([(cost.sum() - grid @ cost[1:]) / cost[0], grid])
    feasible_factors = factors[abs(factors[:, 0] - 1) <= 0.3]

    assert plan.planned_cost_cents.sum() == pytest.approx(cost.sum())
    assert (plan.planned_cost_cents / cost).between(0.7, 1.3).all()
    best_grid_credit = (feasible_factors ** plan.elasticity.to_numpy() @ credit).max()
    assert credit.sum() < best_grid_credit <= plan.planned_credit.sum() + 1e-9


def test_event_models_handle_edge_case_rows(spark, tmp_path):
    input_dir = write_edge_case_tables(tmp_path)
    fitted = (
        queries.learned_decay_attribution(spark, input_dir)
        .toPandas()
        .set_index("source")
    )
    assert np.isfinite(fitted.drop(BASE_RATE)).all(axis=None)
    lift = queries.ad_exposure_lift(spark, input_dir).toPandas()
    assert (lift.matched_users <= lift.exposed_users).all()
    assert lift.control_rate.dropna().between(0, 1).all()
