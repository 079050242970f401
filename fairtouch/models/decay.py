"""Time-decay attribution that fits each source's strength and half-life from conversion times.

Users convert at a base rate, and each touch adds an effect that decays exponentially until the
journey ends (Zhang, Wei and Ren, "Multi-touch Attribution in Online Advertising with Survival
Theory", 2014). Open journeys count as censored observations: exposure without a conversion.
Each pass aggregates the likelihood and its gradient on the cluster, so the driver holds only
per-source values. A prior shrinks the parameters of rare sources toward the global values.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    isnull,
    lit,
    log2,
    size,
    struct,
    zeroifnull,
)

from fairtouch.functions.channels import fill_null_text
from fairtouch.functions.times import HOUR_MS, MINUTE_MS, epoch_ms_floor
from fairtouch.models.solvers import minimise
from fairtouch.models.vocabulary import build_vocabulary_index, with_values
from fairtouch.operators.events import (
    CONTRACT_GOALS,
    filter_attributable,
    flag_conversions,
    repair_timestamps,
)
from fairtouch.operators.journeys import USER_KEY, link_conversions
from fairtouch.operators.running import after
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import create_local_df, materialize, materialize_with_metrics

BASE_RATE = "(base rate)"

# Ages are binned, so that a journey of any length has a bounded number of cells per source.
_BINS_PER_DOUBLING = 3
# Most conversions occur minutes after the visit's last page view. This immediate effect is fitted
# separately so that it does not mask the lasting effect, whose half-life exceeds one hour.
_IMMEDIATE_DECAY_PER_HOUR = np.log(2) / 0.1
# Variances of the normal prior, centered on the global values, for each source's log-scale
# parameters: immediate strength, lasting strength and half-life in excess of one hour.
_PRIOR_VARIANCE = np.array([2.0, 2.0, 1.0])
_COMMON_VARIANCE = 10.0
_CELLS_PER_TASK = 200_000

_RESULT_SCHEMA = (
    "source string, touches long, immediate_strength double, strength double, "
    "half_life_hours double, credit double"
)
_LIKELIHOOD_TERM_NAMES = (
    "immediate",
    "lasting",
    "immediate_due",
    "lasting_due",
    "pull",
    "log_rates",
)


def fit_time_decay(
    events: DataFrame,
    goals: Iterable[str] = CONTRACT_GOALS,
    robots: DataFrame | None = None,
    tolerance: float = 2e-3,
    max_passes: int = 500,
) -> DataFrame:
    """Fit the model and return each source's touch count, effects and attributed conversions.

    A touch yields ``immediate_strength`` expected conversions within minutes, plus ``strength``
    if its lasting effect decays fully. An extra row holds the base rate's credit, so total credit
    equals the number of conversions. Users whose ``user_id`` is in ``robots``, such as shared IDs,
    are excluded from training, but their conversions are still attributed.

    The fit converges when every parameter's relative change is below ``tolerance``. Raises
    :class:`~fairtouch.models.solvers.NotConverged` instead of returning an unconverged fit.
    """
    cells, totals = _journey_cells(events, goals, robots)
    if not totals["conversions"]:
        return create_local_df(events.sparkSession, [], _RESULT_SCHEMA)
    touch_cells = cells.dropna(subset="source")
    touch_counts = touch_cells.groupBy("source").agg(
        F.sum("touches").alias("all_touches")
    )
    source_index = build_vocabulary_index(touch_counts, "source")
    observations = _group_likelihood_cells(source_index.join(touch_cells, ["source"]))
    training_data = observations.filter("teaches")
    num_sources = source_index.row_count

    # Initial estimate: assign half the conversions to the base rate and half to sources with
    # equal strength and a one-day half-life.
    conversions = totals["teaching_conversions"]
    user_hours = max(totals["user_hours"], 1)
    initial_strength = (conversions + 1) / 4 / (totals["teaching_events"] + 1)
    prior_mean = np.log(
        [(conversions + 1) / 2 / user_hours, initial_strength, initial_strength, 23]
    )

    def evaluate_objective(
        log_params: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the penalized loss, its gradient and an approximate Hessian diagonal.

        ``log_params`` holds the base rate, the global values and each source's offsets from them.
        """
        sums = _sum_likelihood_terms(training_data, *_unpack_parameters(log_params))
        offsets = log_params[4:].reshape(num_sources, 3)
        base_expected = np.exp(log_params[0]) * user_hours
        attributed = np.column_stack([sums["immediate"], sums["lasting"]])
        expected = np.column_stack([sums["immediate_due"], sums["lasting_due"]])
        loss = (
            base_expected
            + expected.sum()
            - sums["log_rates"].sum()
            - conversions * log_params[0]
        )
        source_grad = np.column_stack([expected - attributed, -sums["pull"]])
        curvature = np.column_stack([expected, expected[:, 1]]) / 2
        global_grad = np.append(
            base_expected - conversions + attributed.sum(), source_grad.sum(axis=0)
        )
        deviation = log_params[:4] - prior_mean
        return (
            loss
            + (offsets**2 / _PRIOR_VARIANCE).sum() / 2
            + deviation @ deviation / _COMMON_VARIANCE / 2,
            np.append(
                global_grad + deviation / _COMMON_VARIANCE,
                source_grad + offsets / _PRIOR_VARIANCE,
            ),
            np.append(
                np.append(base_expected, curvature.sum(axis=0)) + 1,
                curvature + 1 / _PRIOR_VARIANCE,
            ),
        )

    initial_params = np.append(prior_mean, np.zeros(3 * num_sources))
    base_rate, source_params = _unpack_parameters(
        minimise(evaluate_objective, initial_params, tolerance, max_passes)
    )
    sums = _sum_likelihood_terms(observations, base_rate, source_params)
    credit = sums["immediate"] + sums["lasting"]
    columns = dict(
        zip(("immediate_strength", "strength", "half_life_hours"), source_params.T)
    )
    base_rate_row = (
        BASE_RATE,
        0,
        None,
        None,
        None,
        max(totals["conversions"] - credit.sum(), 0),
    )
    return create_local_df(events.sparkSession, [base_rate_row], _RESULT_SCHEMA).union(
        with_values(source_index, **columns, credit=credit).select(
            "source", "all_touches", *columns, "credit"
        )
    )


def _unpack_parameters(log_params: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the hourly base rate and each source's two strengths and half-life."""
    return np.exp(log_params[0]), np.exp(
        log_params[1:4] + log_params[4:].reshape(-1, 3)
    ) + [0, 0, 1]


def _journey_cells(
    events: DataFrame, goals: Iterable[str], robots: DataFrame | None
) -> tuple[DataFrame, dict]:
    """Count touches by conversion (null for open journeys), source and age at the journey's end.

    Returns the aggregated cells and a dict of overall totals.
    """
    received_ms = epoch_ms_floor("received_at")
    start_ms, end_ms = (
        ms or 0 for ms in events.select(F.min(received_ms), F.max(received_ms)).first()
    )
    source = fill_null_text("utm_source").alias("source")
    flagged = flag_conversions(
        repair_timestamps(filter_attributable(events)), source, goals=goals
    )
    linked = link_conversions(flagged, followed=after(F.max, lit(True)))
    is_training = lit(True)
    if robots is not None:
        robot_lookup = Lookup(
            robots.select(*USER_KEY, lit(True).alias("robot")).distinct()
        )
        linked = robot_lookup.join(linked, USER_KEY, "left")
        is_training = isnull("robot")
    age_minutes = expr(
        f"greatest(coalesce(terminal.ts_ms, {end_ms}) - ts_ms, 0) / {MINUTE_MS}"
    )
    age_bin = floor(log2(1 + age_minutes) * _BINS_PER_DOUBLING)
    return materialize_with_metrics(
        linked.groupBy(
            is_training.alias("teaches"),
            col("terminal.event_id").alias("conversion"),
            expr("IF(is_touch, source, NULL) AS source"),
            ((F.pow(2, (age_bin + 0.5) / _BINS_PER_DOUBLING) - 1) / 60).alias(
                "age_hours"
            ),
        ).agg(count("*").alias("touches"), expr("count_if(followed IS NULL) AS users")),
        conversions=expr("count_if(source IS NULL)"),
        teaching_conversions=expr("count_if(teaches AND source IS NULL)"),
        teaching_events=expr("sum(IF(teaches, touches, 0))"),
        user_hours=expr("sum(IF(teaches, users, 0))")
        * max((end_ms - start_ms) / HOUR_MS, 1),
    )


def _group_likelihood_cells(cells: DataFrame) -> DataFrame:
    """Collect cells into arrays: one per conversion, and one per source with all its touches."""
    cell_list = collect_list(struct("number", "age_hours", "touches")).alias("cells")
    conversions = (
        cells.dropna(subset="conversion")
        .groupBy("teaches", "conversion")
        .agg(cell_list)
    )
    exposures = (
        cells.groupBy("teaches", "number", "age_hours")
        .agg(F.sum("touches").alias("touches"))
        .groupBy("teaches", "number")
        .agg(cell_list)
    )
    observations, metrics = materialize_with_metrics(
        conversions.selectExpr("teaches", "true AS converts", "cells").union(
            exposures.selectExpr("teaches", "false", "cells")
        ),
        cells=zeroifnull(F.sum(size("cells"))),
    )
    return materialize(
        observations.repartition(metrics["cells"] // _CELLS_PER_TASK + 1)
    )


def _sum_likelihood_terms(
    observations: DataFrame, base_rate: float, source_params: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum each term from :func:`_compute_likelihood_terms` by source in a single pass."""
    broadcast_params = observations.sparkSession.sparkContext.broadcast(source_params)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_ids, terms = _compute_likelihood_terms(
                batch, base_rate, broadcast_params.value
            )
            unique_ids, group_indices = np.unique(source_ids, return_inverse=True)
            totals = [np.bincount(group_indices, term) for term in terms]
            yield pa.record_batch(
                [unique_ids, *totals], ["number", *_LIKELIHOOD_TERM_NAMES]
            )

    schema = ", ".join(
        ["number int", *(f"{name} double" for name in _LIKELIHOOD_TERM_NAMES)]
    )
    sums = (
        observations.mapInArrow(aggregate_batches, schema)
        .groupBy("number")
        .sum(*_LIKELIHOOD_TERM_NAMES)
        .toArrow()
    )
    broadcast_params.destroy()
    source_ids, *totals = (column.to_numpy() for column in sums.columns)
    return {
        name: np.bincount(source_ids, total, len(source_params))
        for name, total in zip(_LIKELIHOOD_TERM_NAMES, totals)
    }


def _compute_likelihood_terms(
    batch: pa.RecordBatch, base_rate: float, source_params: np.ndarray
) -> tuple:
    """Return each cell's source ID and likelihood terms.

    The terms are the conversions attributed to the immediate and lasting effects, the expected
    conversions from each effect, the log-likelihood gradient for the half-life parameter, and the
    cell's share of its conversion's log rate relative to the base rate.
    """
    row_indices = batch["cells"].value_parent_indices().to_numpy()
    source_ids, age, touches = (
        field.to_numpy() for field in batch["cells"].flatten().flatten()
    )
    is_conversion = batch["converts"].to_numpy(zero_copy_only=False)[row_indices]
    immediate_strength, strength, half_life = source_params[source_ids].T
    immediate_decay = _IMMEDIATE_DECAY_PER_HOUR
    lasting_decay = np.log(2) / half_life

    immediate = (
        touches * immediate_strength * immediate_decay * np.exp(-immediate_decay * age)
    )
    lasting = touches * strength * lasting_decay * np.exp(-lasting_decay * age)
    rate = base_rate + np.bincount(row_indices, immediate + lasting)[row_indices]
    half_life_grad = (
        lasting
        * np.where(is_conversion, (lasting_decay * age - 1) / rate, age)
        * (1 - 1 / half_life)
    )
    return source_ids, (
        is_conversion * immediate / rate,
        is_conversion * lasting / rate,
        ~is_conversion
        * touches
        * immediate_strength
        * -np.expm1(-immediate_decay * age),
        ~is_conversion * touches * strength * -np.expm1(-lasting_decay * age),
        half_life_grad,
        is_conversion
        * np.log(rate / base_rate)
        / np.bincount(row_indices)[row_indices],
    )
