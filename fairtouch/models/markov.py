"""First-order Markov chains over journeys, with conversion and drop-out as absorbing states.

See Anderl et al., "Mapping the customer journey" (2016). Spark aggregates the paths into a table
of transitions between indexed states. Small chains are solved in memory. For larger chains, the
transitions stay on the cluster and the solver runs tens of distributed matrix-vector products.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from fairtouch import settings
from fairtouch.functions.arrays import items_after
from fairtouch.models.solvers import solve_linear
from fairtouch.models.vocabulary import build_vocabulary_index, with_values
from fairtouch.operators.components import strongly_connected_components
from fairtouch.operators.paths import count_outcomes, with_channels, with_sources
from fairtouch.runtime import materialize, materialize_with_metrics, get_parallelism

# Iteration stops once every state's residual is within this tolerance.
_TOLERANCE = 1e-12
# Limits the array size per block of targets, across all states or all in-memory transitions.
_BLOCK_VALUES = 2**20
_NEGLIGIBLE_EFFECT = 1e-9


def conversion_probability(pooled_paths: DataFrame) -> DataFrame:
    """Return each channel's touch count and the probability that a walk from it converts."""
    solution = _solve(with_channels(pooled_paths), "channels")
    return solution.selectExpr("state AS channel", "touches", "conversion_probability")


def removal_effect(pooled_paths: DataFrame) -> DataFrame:
    """Return each source's removal effect and attribution credit.

    The removal effect is the fraction of conversions lost if reaching the source caused drop-out.

    A single solve covers all sources. In the fitted chain, the expected number of visits to a
    source equals its touch count. Dividing by the expected visits per walk that reaches it gives
    the number of such walks, each of which loses its conversion probability.
    """
    solution = materialize(
        _solve(with_sources(pooled_paths), "sources", with_visits=True)
    )
    conversions = solution.select(F.sum("conversions")).scalar()
    lost_share = try_divide(
        expr("touches / visits * conversion_probability"), conversions
    )
    effect = when(
        lost_share >= _NEGLIGIBLE_EFFECT, least(lost_share, lit(1.0))
    ).otherwise(0.0)
    effects = solution.select(
        col("state").alias("source"), effect.alias("removal_effect")
    )
    share = try_divide(
        "removal_effect", effects.select(F.sum("removal_effect")).scalar()
    )
    return effects.withColumn("credit", zeroifnull(share) * conversions)


def _solve(
    pooled_paths: DataFrame, states_col: str, with_visits: bool = False
) -> DataFrame:
    """Return counts and ``conversion_probability`` for each ``state`` in an array column.

    ``with_visits`` computes ``visits``, the expected visits to a state by a walk starting there.
    """
    successors = items_after(col(states_col), lit(1))
    steps = arrays_zip(col(states_col).alias("state"), successors.alias("successor"))
    # A null successor ends the walk.
    transitions, metrics = materialize_with_metrics(
        count_outcomes(
            pooled_paths.select("converted", inline(steps)), "state", "successor"
        ),
        moves=count("*"),
    )
    state_index = build_vocabulary_index(
        transitions.groupBy("state").agg(
            F.sum("paths").alias("touches"),
            expr("sum(IF(successor <=> state, 0, paths)) AS departures"),
            expr("sum(IF(successor IS NULL, conversions, 0)) AS conversions"),
        ),
        "state",
    )
    # Self-loops do not affect the outcome, so drop them before solving.
    outgoing = state_index.join(
        transitions.filter("successor != state"), ["state"], rescanned=True
    ).selectExpr(
        "number AS origin", "successor AS state", "paths / departures AS chance"
    )
    onward = state_index.join(outgoing, ["state"]).selectExpr(
        "origin", "number AS successor", "chance"
    )
    counts = (
        state_index.table.select("number", "departures", "conversions")
        .toArrow()
        .sort_by("number")
    )
    departures = counts["departures"].to_numpy()
    direct_probs = (counts["conversions"].to_numpy() / departures)[:, None]

    spark = pooled_paths.sparkSession
    if metrics["moves"] > settings.MAX_LOCAL_TRANSITIONS.get(spark):
        solver = _solve_on_cluster
    else:
        is_dense = state_index.row_count <= settings.MAX_DENSE_STATES.get(spark)
        solver = _solve_by_squaring if is_dense else _solve_in_memory
    probs, visits = solver(onward, departures, direct_probs, with_visits)
    solution = with_values(
        state_index, conversion_probability=probs[:, 0].clip(0, 1), arrivals=visits
    )
    return solution.withColumn("visits", expr("arrivals * touches / departures"))


class _Moves(NamedTuple):
    """Transition probabilities between indexed states, in sparse coordinate (COO) format."""

    origin: np.ndarray
    successor: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "_Moves":
        return cls(*(column.to_numpy() for column in table.sort_by("origin").columns))

    def expected(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the origin states and their expected ``values`` after one transition."""
        starts = np.flatnonzero(np.diff(self.origin, prepend=-1))
        weighted = self.chance[:, None] * values[self.successor]
        return self.origin[starts], np.add.reduceat(weighted, starts)

    def on_cycles(self, num_states: int) -> tuple["_Moves", np.ndarray]:
        """Return transitions on cycles and each state's index in its strongly connected component.

        Dropping the other transitions makes the components independent, so one solve covers all
        states with the same index. States that are not on a cycle have index -1.
        """
        component = strongly_connected_components(
            self.origin, self.successor, num_states
        )
        order = np.argsort(component)
        local_indices = np.empty(num_states, np.int64)
        local_indices[order] = np.arange(num_states) - component[order].searchsorted(
            component[order]
        )
        local_indices[np.bincount(component)[component] == 1] = -1
        same_component = component[self.origin] == component[self.successor]
        return _Moves(*(column[same_component] for column in self)), local_indices


def _solve_by_squaring(
    onward: DataFrame, departures: np.ndarray, direct: np.ndarray, with_visits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's conversion probability and expected self-visits, including the start.

    Each squaring of the transition matrix doubles the number of steps covered. Unlike inversion,
    this never subtracts, so entries for unreachable states stay exactly 0. It also avoids LU
    factorization, which deadlocks in some OpenBLAS builds after a fork.
    """
    transitions = _Moves.of(onward.toArrow())
    num_states = len(departures)
    matrix_power = np.zeros((num_states, num_states))
    series_sum = np.eye(num_states) if with_visits else direct
    matrix_power[transitions.origin, transitions.successor] = transitions.chance
    while matrix_power.sum(axis=1).max(initial=0) > _TOLERANCE:
        series_sum = series_sum + matrix_power @ series_sum
        matrix_power = matrix_power @ matrix_power
    return (
        (series_sum @ direct, series_sum.diagonal())
        if with_visits
        else (series_sum, np.ones(num_states))
    )


def _solve_in_memory(
    onward: DataFrame, departures: np.ndarray, direct: np.ndarray, with_visits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a sparse chain in memory for conversion probabilities and expected visits.

    To compute visits, the chain is broadcast and blocks of targets are distributed across tasks.
    """
    spark = onward.sparkSession
    transitions = _Moves.of(onward.toArrow())
    visits = np.ones(len(departures))
    if with_visits:
        cyclic_transitions, local_indices = transitions.on_cycles(len(departures))
        broadcast_chain = spark.sparkContext.broadcast(
            (*cyclic_transitions, departures, local_indices)
        )

        def compute_visits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            *coo_arrays, weights, columns = broadcast_chain.value
            size = max(len(coo_arrays[0]), len(weights))
            for batch in batches:
                targets = np.flatnonzero(np.isin(columns, batch["id"].to_numpy()))
                counts = _solve_expected_visits(
                    _Moves(*coo_arrays).expected,
                    weights,
                    targets,
                    columns[targets],
                    size,
                )
                yield pa.record_batch({"number": targets, "arrivals": counts})

        column_ids = spark.range(
            int(local_indices.max(initial=-1)) + 1, numPartitions=get_parallelism(spark)
        )
        result = column_ids.mapInArrow(
            compute_visits, "number long, arrivals double"
        ).toArrow()
        visits[result[0].to_numpy()] = result[1].to_numpy()
    return _solve_expected_rewards(transitions.expected, departures, direct), visits


def _solve_on_cluster(
    onward: DataFrame, departures: np.ndarray, direct: np.ndarray, with_visits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a chain with any number of transitions on the cluster, partitioned by origin state."""
    onward = materialize(onward.repartition("origin").sortWithinPartitions("origin"))
    expectation_fn = partial(_expected_on_cluster, onward)
    visits = np.ones(len(departures))
    if with_visits:
        targets = _intermediate_states(onward).toArrow()[0].to_numpy()
        columns = np.arange(len(targets))
        visits[targets] = _solve_expected_visits(
            expectation_fn, departures, targets, columns, len(departures)
        )
    return _solve_expected_rewards(expectation_fn, departures, direct), visits


def _expected_on_cluster(
    onward: DataFrame, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_values = onward.sparkSession.sparkContext.broadcast(values)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origins, sums = _Moves.of(batch).expected(broadcast_values.value)
            list_array = pa.FixedSizeListArray.from_arrays(sums.ravel(), sums.shape[1])
            yield pa.record_batch(
                {"origin": origins, "sums": list_array.cast(pa.list_(pa.float64()))}
            )

    result = onward.mapInArrow(multiply, "origin int, sums array<double>").toArrow()
    broadcast_values.destroy()
    sums = result["sums"].combine_chunks().flatten().to_numpy()
    return result["origin"].to_numpy(), sums.reshape(-1, values.shape[1])


def _intermediate_states(onward: DataFrame) -> DataFrame:
    """Return states with both incoming and outgoing transitions. Only these can be revisited."""
    return onward.select("origin").intersect(onward.select("successor").distinct())


def _solve_expected_rewards(
    expectation_fn: Callable, departures: np.ndarray, rewards: np.ndarray
) -> np.ndarray:
    """Return the expected total reward for each starting state and column of ``rewards``.

    This converges because the transition operator is non-expansive when states are weighted by
    their departure counts.
    """

    def subtract_expected(values: np.ndarray) -> np.ndarray:
        result = values.copy()
        np.subtract.at(result, *expectation_fn(values))
        return result

    return solve_linear(subtract_expected, rewards, departures, _TOLERANCE)


def _solve_expected_visits(
    expectation_fn: Callable,
    departures: np.ndarray,
    targets: np.ndarray,
    columns: np.ndarray,
    values_per_column: int,
) -> np.ndarray:
    """Return the expected visits to each target by a walk starting there, solving in blocks.

    Targets may share an index in ``columns`` if neither is reachable from the other.
    """
    visits = np.ones(len(targets))
    block_width = _BLOCK_VALUES // max(values_per_column, 1) + 1
    for block in np.unique(columns // block_width):
        in_block = columns // block_width == block
        target_indices = (
            targets[in_block],
            columns[in_block] - columns[in_block].min(),
        )
        rewards = np.zeros((len(departures), target_indices[1].max() + 1))
        rewards[target_indices] = 1
        visits[in_block] = _solve_expected_rewards(expectation_fn, departures, rewards)[
            target_indices
        ]
    return visits
