"""Path analysis reports: top routes, path lengths, transitions and frequent patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    size,
    when,
)

from fairtouch.functions.arrays import (
    sorted_distinct,
    deduplicate_consecutive,
    item_counts,
)
from fairtouch.functions.paths import NO_TOUCH_CHANNEL, PATH_SEPARATOR
from fairtouch.operators.paths import (
    decode_aligned_paths,
    count_outcomes,
    with_channels,
    with_sources,
)
from fairtouch.operators.patterns import mine_frequent_subsequences
from fairtouch.operators.ranking import exact_median, top_n_per_group
from fairtouch.operators.skew import with_group_totals

START = "(start)"
CONVERSION = "(conversion)"
OPEN = "(open)"


def compact_paths(pooled_paths: DataFrame) -> DataFrame:
    """Deduplicate consecutive channels and count outcomes per distinct path. Credit is unchanged."""
    path = array_join(deduplicate_consecutive(col("channels")), PATH_SEPARATOR).alias(
        "path"
    )
    return count_outcomes(with_channels(pooled_paths), path).selectExpr(
        "path", "conversions", "paths - conversions AS non_conversions"
    )


def top_routes(paths: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each product's most frequent source sequences and their share of its paths."""
    route = array_join(deduplicate_consecutive(col("sources")), PATH_SEPARATOR).alias(
        "route"
    )
    route_counts = (
        with_sources(paths)
        .groupBy("product_name", route)
        .agg(count("*").alias("conversions"))
    )
    totals = route_counts.groupBy(col("product_name").alias("product")).agg(
        F.sum("conversions").alias("total")
    )
    top_ranked = top_n_per_group(
        route_counts, ["product_name"], [desc("conversions"), "route"], top_n
    )
    return top_ranked.join(totals, expr("product_name <=> product")).selectExpr(
        "product_name", "place", "route", "conversions", "conversions / total AS share"
    )


def length_distribution(pooled_paths: DataFrame) -> DataFrame:
    """Compute path count, cumulative share and median duration by outcome and number of touches."""
    has_no_touches = col("channels") == array(lit(NO_TOUCH_CHANNEL))
    path_metrics = decode_aligned_paths(pooled_paths).select(
        "converted",
        when(has_no_touches, 0)
        .otherwise(size("channels"))
        .cast("long")
        .alias("touches"),
        (array_max("times") - array_min("times")).alias("duration"),
    )
    outcome_window = Window.partitionBy("converted")
    share = F.sum("rows").over(outcome_window.orderBy("touches")) / F.sum("rows").over(
        outcome_window
    )
    return exact_median(path_metrics, ["converted", "touches"], "duration").select(
        "converted",
        "touches",
        col("rows").alias("paths"),
        share.alias("cumulative_share"),
        col("median").alias("median_duration_ms"),
    )


def transitions(pooled_paths: DataFrame) -> DataFrame:
    """Compute channel transition counts and probabilities, including start and outcome states."""
    outcome = when(col("converted"), CONVERSION).otherwise(OPEN)
    state_pairs = arrays_zip(
        array_prepend("channels", START).alias("from_state"),
        array_append("channels", outcome).alias("to_state"),
    )
    transition_counts = (
        with_channels(pooled_paths)
        .select(inline(state_pairs))
        .groupBy("from_state", "to_state")
        .agg(count("*").alias("moves"))
    )
    with_totals = with_group_totals(
        transition_counts, ["from_state"], moves_out=F.sum("moves")
    )
    return with_totals.select(
        *transition_counts.columns, expr("moves / moves_out AS probability")
    )


def frequency_response(pooled_paths: DataFrame) -> DataFrame:
    """Compute conversion rates for paths with exactly N and at least N touches from each source."""
    source_frequencies = with_sources(pooled_paths).select(
        "converted", inline(item_counts("sources")).alias("source", "frequency")
    )
    cumulative_window = Window.partitionBy("source").orderBy(desc("frequency"))
    frequency = col("frequency").cast("long").alias("frequency")
    return count_outcomes(source_frequencies, "source", frequency).withColumns(
        {
            "conversion_rate": expr("conversions / paths"),
            "rate_at_least": F.sum("conversions").over(cumulative_window)
            / F.sum("paths").over(cumulative_window),
        }
    )


def mine_frequent_sets(pooled_paths: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find source itemsets in at least ``min_support`` of the paths, with their conversion rates."""
    itemsets = with_sources(pooled_paths).select(
        sorted_distinct("sources").alias("items"),
        lit(1).alias("paths"),
        col("converted").cast("int").alias("conversions"),
    )
    return mine_frequent_subsequences(itemsets, min_support).select(
        array_join("pattern", PATH_SEPARATOR).alias("sources"),
        size("pattern").cast("long").alias("set_size"),
        "paths",
        expr("conversions / paths AS conversion_rate"),
    )


def mine_frequent_sequences(
    paths: DataFrame, min_support: float = 0.01, max_length: int = 3
) -> DataFrame:
    """Find sequences of two or more sources, gaps allowed, in at least ``min_support`` of paths."""
    sequences = with_sources(paths).selectExpr("sources AS items", "1 AS paths")
    return (
        mine_frequent_subsequences(sequences, min_support, max_length)
        .filter("size(pattern) > 1")
        .select(
            array_join("pattern", PATH_SEPARATOR).alias("sources"),
            size("pattern").cast("long").alias("sequence_length"),
            "paths",
            "support",
        )
    )
