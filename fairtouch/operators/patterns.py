"""Mine frequent subsequences from weighted sequences, extending patterns one item at a time.

Implements prefix projection (Pei et al., "PrefixSpan", 2001) with joins and sums. Spark's built-in
miners don't support weights, so they can't pre-aggregate identical paths or count conversions.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    col,
    explode,
)

from fairtouch.functions.arrays import sorted_distinct, items_after
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize, materialize_with_metrics


def mine_frequent_subsequences(
    sequences: DataFrame, min_support: float, max_length: int | None = None
) -> DataFrame:
    """Find every ``pattern`` whose items occur in order in at least ``min_support`` of all paths.

    ``sequences`` has an ``items`` array, the number of ``paths`` it represents, and optional extra
    weight columns. The result has each weight summed over the supporting rows, plus ``support``.
    Pass sequences of sorted, distinct items to mine frequent itemsets.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    weight_cols = [name for name in sequences.columns if name != "items"]
    empty_prefix_df = sequences.withColumn("pattern", F.slice("items", 1, 0))
    projected_df, metrics = materialize_with_metrics(
        _sum_weights(empty_prefix_df, ["pattern", "items"], weight_cols),
        paths=F.sum("paths"),
    )
    total_paths = metrics["paths"] or 1
    min_paths = math.ceil(Fraction(str(min_support)) * total_paths)

    levels = []
    while True:
        candidates_df = projected_df.withColumn(
            "item", explode(array_distinct("items"))
        ).withColumn("pattern", array_append("pattern", col("item")))
        frequent_patterns = Lookup(
            _sum_weights(candidates_df, ["pattern"], weight_cols).filter(
                col("paths") >= min_paths
            )
        )
        levels.append(frequent_patterns.table)
        if not frequent_patterns.row_count or len(levels) == max_length:
            break
        # Project on the item's first occurrence, which leaves the longest suffix.
        suffix = items_after(col("items"), array_position("items", col("item")))
        if len(levels) + 1 == max_length:
            suffix = sorted_distinct(suffix)
        suffixes_df = frequent_patterns.join(
            candidates_df, ["pattern"], "semi"
        ).withColumn("items", suffix)
        projected_df = materialize(
            _sum_weights(suffixes_df, ["pattern", "items"], weight_cols)
        )
    return reduce(DataFrame.unionByName, levels).withColumn(
        "support", col("paths") / total_paths
    )


def _sum_weights(
    df: DataFrame, keys: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in weight_cols))
