"""Analytical queries over the exported paths."""

from pyspark.sql import DataFrame, SparkSession

from fairtouch.functions.times import ADVERTISER_ZONE, LABELLED_GRAINS
from fairtouch.queries.presets import (
    read_converting_paths,
    save_output_table,
    read_all_paths,
)
from fairtouch.reports import coalitions, path_credit, path_shapes, rules, spend
from fairtouch.sources.tables import read_table


def credit_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit by channel and touch time at every grain, in the advertiser's time zone."""
    paths = read_converting_paths(spark, data_dir)
    return path_credit.credit_by_grain(paths, LABELLED_GRAINS, ADVERTISER_ZONE)


def normalized_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit by normalized channel name."""
    return path_credit.normalized_credit(read_converting_paths(spark, data_dir))


def credit_utm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up credit by campaign, medium and source, with a grand total."""
    return path_credit.utm_rollup(read_converting_paths(spark, data_dir))


def credit_lag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down credit by conversion lag for each source and touch-date cohort."""
    return path_credit.lag_cohorts(read_converting_paths(spark, data_dir))


def credit_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit by channel and position in the journey."""
    return path_credit.credit_by_position(read_converting_paths(spark, data_dir))


def credit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily credit with rolling seven-day and prior-week figures."""
    return path_credit.credit_trend(read_converting_paths(spark, data_dir))


def credit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each source's daily credit against its trailing two weeks."""
    return path_credit.credit_anomalies(read_converting_paths(spark, data_dir))


def converted_versus_open_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's credit in converting and open journeys."""
    return path_credit.compare_converted_and_open(read_all_paths(spark, data_dir))


def nested_source_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate credit to sources first, so granular tagging does not inflate a source's share."""
    return path_credit.nested_credit(read_converting_paths(spark, data_dir))


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's credit under five attribution rules."""
    return rules.compare_rules(read_converting_paths(spark, data_dir))


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decay credit with a seven-day half-life, alongside Shapley credit."""
    return rules.time_decay_credit(read_converting_paths(spark, data_dir))


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's first-touch, assisted, last-touch and single-channel conversions."""
    return rules.count_assists(read_converting_paths(spark, data_dir))


def channel_pair_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence, interaction index and lift for channel pairs in converting paths."""
    return coalitions.pair_interaction(read_converting_paths(spark, data_dir))


def coalition_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each coalition of the top ten sources, count conversions involving no other source."""
    return coalitions.coalition_worth(read_converting_paths(spark, data_dir))


def conversion_rate_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact conversion-rate Shapley values for the top ten sources."""
    return coalitions.conversion_rate_shapley(read_all_paths(spark, data_dir))


def path_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact converting and open paths into one saved table of weighted distinct paths."""
    compacted = path_shapes.compact_paths(read_all_paths(spark, data_dir))
    return save_output_table(compacted, output, "compact-paths")


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent conversion paths per product."""
    return path_shapes.top_routes(read_converting_paths(spark, data_dir))


def path_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of journey touch counts and durations."""
    return path_shapes.length_distribution(read_all_paths(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel transition graph."""
    return path_shapes.transitions(read_all_paths(spark, data_dir))


def frequent_source_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine source sets with at least 1% support across all paths, with their conversion rates."""
    return path_shapes.mine_frequent_sets(read_all_paths(spark, data_dir))


def frequent_source_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequences of two or three sources with at least 1% support in converting paths."""
    return path_shapes.mine_frequent_sequences(read_converting_paths(spark, data_dir))


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by source and touch frequency."""
    return path_shapes.frequency_response(read_all_paths(spark, data_dir))


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign's response curve of credit against daily spend."""
    costs = read_table(spark, data_dir, "ad_costs")
    return spend.response_curves(read_converting_paths(spark, data_dir), costs)
