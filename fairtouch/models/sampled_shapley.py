"""Estimate each source's Shapley value for the conversion rate by permutation sampling.

See Castro, Gomez and Tejada, "Polynomial calculation of the Shapley value based on sampling"
(2009). Within a permutation, a path counts once all its sources have joined the coalition. One sum
per permutation and source, followed by a running total, therefore gives the value of every prefix
coalition.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from fairtouch.operators.paths import count_paths_per_source, aggregate_source_sets
from fairtouch.runtime import materialize, materialize_with_metrics, get_parallelism

_PERMUTATIONS_PER_BLOCK = 256
_INITIAL_BLOCKS = 8
_SETS_PER_BUCKET = 100_000


def sampled_rate_shapley(paths: DataFrame, standard_error: float = 0.002) -> DataFrame:
    """Return each source's path count and Shapley value. Values sum to the overall conversion rate.

    Permutations are sampled until no value's estimated standard error exceeds ``standard_error``.
    They depend only on the source names, so results are reproducible.
    """
    source_sets, metrics = materialize_with_metrics(
        aggregate_source_sets(paths), sets=count("*")
    )
    num_buckets = metrics["sets"] // _SETS_PER_BUCKET + 1
    moment_dfs, blocks = [], range(_INITIAL_BLOCKS)
    while blocks:
        moment_dfs.append(
            materialize(
                _marginal_contribution_moments(source_sets, num_buckets, blocks)
            )
        )
        estimates = (
            reduce(DataFrame.unionByName, moment_dfs)
            .groupBy("player")
            .agg(
                expr("sum(total) / sum(orders) AS shapley_value"),
                expr(
                    "sum(squares) / sum(orders) - pow(sum(total) / sum(orders), 2) AS variance"
                ),
            )
        )
        max_variance = estimates.agg(F.max("variance")).collect()[0][0] or 0
        blocks = range(
            blocks.stop,
            math.ceil(max_variance / standard_error**2 / _PERMUTATIONS_PER_BLOCK),
        )
    return (
        count_paths_per_source(source_sets)
        .join(estimates, xxhash64("source") == col("player"))
        .select("source", "paths", "shapley_value")
    )


def _marginal_contribution_moments(
    sets: DataFrame, num_buckets: int, blocks: range
) -> DataFrame:
    """Compute the moments of each player's marginal contribution over the permutation blocks."""
    completed_counts = (
        sets.select(
            transform("sources", lambda source: xxhash64(source)).alias("players"),
            "paths",
            "conversions",
            pmod(xxhash64("sources"), num_buckets).alias("bucket"),
            explode(sequence(lit(blocks[0]), lit(blocks[-1]))).alias("block"),
        )
        .repartition(get_parallelism(sets.sparkSession), "bucket", "block")
        .groupBy("bucket", "block")
        .applyInPandas(
            _count_completed_paths,
            "draw long, player long, turn long, paths double, conversions double",
        )
        .groupBy("draw", "player", "turn")
        .agg(F.sum("paths").alias("paths"), F.sum("conversions").alias("conversions"))
    )
    window = Window.partitionBy("draw").orderBy("turn")
    coalition_value = try_divide(
        F.sum("conversions").over(window), F.sum("paths").over(window)
    )
    return (
        completed_counts.withColumn("worth", zeroifnull(coalition_value))
        .withColumn("change", col("worth") - lag("worth", default=0.0).over(window))
        .groupBy("player")
        .agg(
            count("*").alias("orders"),
            F.sum("change").alias("total"),
            expr("sum(change * change) AS squares"),
        )
    )


def _count_completed_paths(sets: pd.DataFrame) -> pd.DataFrame:
    """Return each player's sort key and the paths it completes, for each permutation in a block."""
    players, player_indices = np.unique(
        np.concatenate(sets["players"].to_list()), return_inverse=True
    )
    sizes = sets["players"].map(len).to_numpy()
    offsets = sizes.cumsum() - sizes
    permutation_ids = int(sets["block"].iloc[0]) * _PERMUTATIONS_PER_BLOCK + np.arange(
        _PERMUTATIONS_PER_BLOCK
    )
    sort_keys = _hash_to_int64(
        players[None, :] ^ _hash_to_int64(permutation_ids + 1)[:, None]
    )
    ranks = sort_keys.argsort(axis=1).argsort(axis=1)

    weights = {name: sets[name].to_numpy(float) for name in ("paths", "conversions")}
    sums = {name: np.empty(sort_keys.shape) for name in weights}
    for i, rank in enumerate(ranks):
        completion_ranks = np.maximum.reduceat(rank[player_indices], offsets)
        for name, weight in weights.items():
            sums[name][i] = np.bincount(completion_ranks, weight, len(players))[rank]
    return pd.DataFrame(
        {
            "draw": permutation_ids.repeat(len(players)),
            "player": np.tile(players, len(permutation_ids)),
        }
        | {
            name: values.ravel()
            for name, values in (sums | {"turn": sort_keys}).items()
        }
    )


def _hash_to_int64(values: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(values.ravel()).view(np.int64).reshape(values.shape)
