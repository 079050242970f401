"""Bootstrap confidence intervals for each source's share of the attribution credit.

Paths are hashed into a fixed number of groups, and the groups are resampled instead of individual
paths (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). The data is
therefore aggregated once rather than once per replicate.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from fairtouch.functions.arrays import item_counts
from fairtouch.functions.channels import source_of
from fairtouch.operators.paths import with_channels
from fairtouch.runtime import materialize

_GROUPS = 4_096


def credit_intervals(
    paths: DataFrame, confidence: float = 0.95, replicates: int = 1_000, seed: int = 0
) -> DataFrame:
    """Return each source's path count, exact credit ``share`` and ``low``/``high`` bounds."""
    group_credits = materialize(
        with_channels(paths)
        .select(
            pmod(xxhash64("path_id"), _GROUPS).alias("group"),
            transform(array_distinct("channels"), source_of).alias("sources"),
        )
        .select(
            "group", size("sources").alias("channels"), inline(item_counts("sources"))
        )
        .groupBy("group", col("item").alias("source"))
        .agg(count("*").alias("paths"), expr("sum(count / channels) AS credit"))
    )
    # Each path's credit sums to 1, so a group's total credit equals its path count.
    path_counts = dict(
        group_credits.groupBy("group").agg(F.round(F.sum("credit"))).collect()
    )
    group_ids = np.array(sorted(path_counts))
    group_sizes = np.array([path_counts[group_id] for group_id in group_ids])
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uniform_probs = np.full(len(group_ids), 1 / len(group_ids))
            sample_counts = np.random.default_rng(seed).multinomial(
                len(group_ids), uniform_probs, replicates
            )
            weights = sample_counts.T / (sample_counts @ group_sizes)
            shares = [
                credit @ weights[group_ids.searchsorted(source_groups)]
                for source_groups, credit in zip(batch["groups"], batch["credits"])
            ]
            low, high = np.quantile(shares, quantiles, axis=1).clip(0, 1)
            yield batch[["source", "paths", "share"]].assign(low=low, high=high)

    return (
        group_credits.groupBy("source")
        .agg(
            F.sum("paths").alias("paths"),
            try_divide(F.sum("credit"), lit(sum(path_counts.values()))).alias("share"),
            sort_array(collect_list(struct("group", "credit"))).alias("parts"),
        )
        .selectExpr(
            "source",
            "paths",
            "share",
            "parts.group AS groups",
            "parts.credit AS credits",
        )
        .mapInPandas(
            resample, "source string, paths long, share double, low double, high double"
        )
    )
