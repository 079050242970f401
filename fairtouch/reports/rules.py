"""Standard rule-based attribution models, compared with Shapley credit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    count,
    element_at,
    expr,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from fairtouch.functions.arrays import bind
from fairtouch.functions.times import DAY_MS
from fairtouch.operators.credit import path_shares, path_touches
from fairtouch.operators.paths import decode_aligned_paths, with_channels


def compare_rules(paths: DataFrame, endpoint_weight: float = 0.4) -> DataFrame:
    """Compute each channel's Shapley, first-touch, last-touch, linear and position-based credit.

    The position-based model gives ``endpoint_weight`` each to the first and last touches, and
    splits the remainder evenly across the middle touches.
    """
    length = col("length")
    is_first = col("position") == 1
    is_last = col("position") == length
    rules = {
        "shapley": col("credit"),
        "first_touch": is_first.cast("double"),
        "last_touch": is_last.cast("double"),
        "linear": 1 / length,
        "position_based": when(length <= 2, 1 / length)
        .when(is_first | is_last, endpoint_weight)
        .otherwise((1 - 2 * endpoint_weight) / (length - 2)),
    }
    return (
        path_touches(with_channels(paths), size("channels").alias("length"))
        .groupBy("channel")
        .agg(*(F.sum(credit).alias(rule) for rule, credit in rules.items()))
    )


def time_decay_credit(paths: DataFrame, half_life_days: float = 7) -> DataFrame:
    """Compute credit with exponential time decay, measured back from the path's latest touch."""
    half_life_ms = half_life_days * DAY_MS
    weights = bind(
        array_max("times"),
        lambda latest: transform(
            "times", lambda ms: F.pow(0.5, (latest - ms) / half_life_ms)
        ),
    )
    total_weight = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    touches = path_touches(
        decode_aligned_paths(paths),
        array_max("times").alias("latest"),
        total_weight.alias("total"),
        timed=True,
    )
    decay_credit = F.pow(0.5, expr("latest - ts_ms") / half_life_ms) / col("total")
    return touches.groupBy("channel").agg(
        F.sum(decay_credit).alias("decay_credit"), F.sum("credit").alias("shapley")
    )


def count_assists(paths: DataFrame) -> DataFrame:
    """Count each channel's paths: in total, and as first touch, assist, last touch or only channel."""
    last_channel = element_at("channels", -1)
    shares = path_shares(
        with_channels(paths),
        element_at("channels", 1).alias("opener"),
        last_channel.alias("closer"),
        (array_position("channels", last_channel) < size("channels")).alias(
            "closer_assisted"
        ),
    )
    return (
        shares.groupBy("channel")
        .agg(
            count("*").alias("paths"),
            expr("count_if(channel = opener) AS opened"),
            expr("count_if(channel != closer OR closer_assisted) AS assisted"),
            expr("count_if(channel = closer) AS closed"),
            expr("count_if(share = 1) AS alone"),
        )
        .withColumn("assist_ratio", try_divide("assisted", "closed"))
    )
