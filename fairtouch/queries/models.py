"""Queries that fit models and return their estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairtouch.models import logistic, markov
from fairtouch.models.bootstrap import credit_intervals
from fairtouch.models.budget import reallocate_budget
from fairtouch.models.decay import fit_time_decay
from fairtouch.models.lift import exposure_lift
from fairtouch.models.next_source import NextSourceModel
from fairtouch.models.propensity import PropensityModel, holdout_quality
from fairtouch.models.sampled_shapley import sampled_rate_shapley
from fairtouch.models.segments import segment_paths
from fairtouch.queries.presets import (
    read_converting_paths,
    save_output_table,
    resolve_output_folder,
    read_all_paths,
    touch_events,
)
from fairtouch.reports.spend import response_curves
from fairtouch.runtime import create_local_df
from fairtouch.sources.tables import read_table

_HOLDOUT_START_DATE = "2024-01-29"


def markov_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a journey converts, given its current channel."""
    return markov.conversion_probability(read_all_paths(spark, data_dir))


def markov_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute credit by the drop in conversion probability when each source is removed."""
    return markov.removal_effect(read_all_paths(spark, data_dir))


def approx_conversion_rate_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's conversion-rate Shapley value by sampling."""
    return sampled_rate_shapley(read_all_paths(spark, data_dir))


def credit_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each source's credit share."""
    return credit_intervals(read_converting_paths(spark, data_dir))


def conversion_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on pre-holdout exports, score all paths, and save model, scores and holdout metrics."""
    paths = _read_paths_with_holdout(spark, data_dir)
    model = PropensityModel.train(paths.filter("NOT held_out"))
    model.save(spark, resolve_output_folder(spark, output, "model"))
    scores = save_output_table(
        model.score(paths, "converted", "path_id", "held_out"), output, "scores"
    )
    metrics = create_local_df(
        spark, holdout_quality(scores).items(), "measure string, value double"
    )
    save_output_table(metrics, output, "quality")
    return scores


def logistic_source_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's effect on conversion odds with logistic regression."""
    return logistic.source_effects(read_all_paths(spark, data_dir))


def model_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each source set's predicted conversion probability to its sources."""
    return logistic.model_attribution(read_all_paths(spark, data_dir))


def journey_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster converting paths into eight segments and save each segment's size and mean mix."""
    segmentation = segment_paths(read_converting_paths(spark, data_dir))
    save_output_table(segmentation.profiles, output, "segments")
    return segmentation.members


def next_source_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-holdout exports and predict the top three next sources per holdout path step."""
    paths = _read_paths_with_holdout(spark, data_dir)
    model = NextSourceModel(paths.filter("NOT held_out"))
    return model.predict(paths.filter("held_out"), "converted", "path_id")


def learned_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each source's strength and half-life, and use them to attribute contracts."""
    return fit_time_decay(touch_events(spark, data_dir))


def ad_exposure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad campaign's incremental contracts against matched unexposed users."""
    return exposure_lift(touch_events(spark, data_dir))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate daily budget across campaigns to increase credit at the same total spend."""
    costs = read_table(spark, data_dir, "ad_costs")
    return reallocate_budget(
        response_curves(read_converting_paths(spark, data_dir), costs)
    )


def _read_paths_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    is_holdout = col("exported_at") >= lit(_HOLDOUT_START_DATE).cast("timestamp_ntz")
    return read_all_paths(spark, data_dir).withColumn("held_out", is_holdout)
