"""Segment journeys by source mix using k-means.

A path's mix is each source's share of its touches. Identical mixes are aggregated into one
weighted point.
"""

from functools import partial
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fairtouch.functions.arrays import item_counts
from fairtouch.models.vocabulary import build_vocabulary_index, sparse_vector
from fairtouch.operators.paths import with_sources
from fairtouch.operators.ranking import top_n_per_group
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize, materialize_with_metrics, run_concurrently

_MIXES_PER_PARTITION = 50_000
_FEW_MIXES = 1_000
_CENTRE_TOLERANCE = 0.01


class Segmentation(NamedTuple):
    """Segment assignments per path, and segment profiles (``paths``, ``mean_share`` per source)."""

    members: DataFrame
    profiles: DataFrame


def segment_paths(
    paths: DataFrame, num_segments: int = 8, num_restarts: int = 2
) -> Segmentation:
    """Cluster paths using the best of several seeded k-means fits. Results are reproducible."""

    def to_source_share(entry: Column) -> Column:
        share = entry["count"] / size("sources")
        return struct(entry["item"].alias("source"), share.alias("share"))

    shares = transform(item_counts("sources"), to_source_share).alias("shares")
    touch_count = size("sources").cast("long").alias("touches")
    paths = with_sources(paths).select("path_id", touch_count, shares)
    paths = paths.withColumn("mix", xxhash64("shares"))
    mixes, metrics = materialize_with_metrics(
        paths.groupBy("mix", "shares").agg(count("*").alias("paths")), mixes=count("*")
    )
    source_shares = mixes.select("mix", "paths", inline("shares"))
    source_index = build_vocabulary_index(
        source_shares.select("source").distinct(), "source"
    )
    features = sparse_vector(source_index.row_count, col("share")).alias("features")
    points = (
        source_index.join(source_shares, ["source"])
        .groupBy("mix", "paths")
        .agg(features)
    )
    # K-means initialisation samples by position, so partition and sort by mix for determinism.
    num_partitions = metrics["mixes"] // _MIXES_PER_PARTITION + 1
    points = materialize(
        points.repartition(num_partitions, "mix").sortWithinPartitions("mix")
    )

    predictions = _fit_best_clustering(
        points, metrics["mixes"], num_segments, num_restarts
    ).transform(points)
    segment = (
        _fill_unused_segments(predictions, num_segments).cast("long").alias("segment")
    )
    segment_lookup = Lookup(predictions.select("mix", segment))
    members = segment_lookup.join(paths.drop("shares"), ["mix"]).select(
        "path_id", "touches", "segment"
    )
    return Segmentation(
        members, _build_segment_profiles(segment_lookup.join(mixes, ["mix"]))
    )


def _fit_best_clustering(
    mixes: DataFrame, num_mixes: int, num_segments: int, num_restarts: int
) -> Transformer:
    if num_mixes <= num_segments:
        return SQLTransformer(statement="SELECT *, 0 AS prediction FROM __THIS__")
    # Small inputs need more initialisation steps to sample enough distinct centres.
    init_steps = 2 if num_mixes > _FEW_MIXES else num_segments
    make_estimator = partial(
        KMeans,
        k=num_segments,
        weightCol="paths",
        initSteps=init_steps,
        tol=_CENTRE_TOLERANCE,
    )
    fit_tasks = [
        partial(make_estimator(seed=seed).fit, mixes) for seed in range(num_restarts)
    ]
    return min(
        run_concurrently(mixes.sparkSession, fit_tasks),
        key=lambda model: round(model.summary.trainingCost, 3),
    )


def _fill_unused_segments(predictions: DataFrame, num_segments: int) -> Column:
    """Return the predicted segment, reassigning one mix to each empty segment where possible."""
    predictions = predictions.select("prediction", "paths", "mix")
    top_mixes = top_n_per_group(
        predictions, ["prediction"], [desc("paths"), "mix"], num_segments
    ).collect()
    empty_segments = sorted(
        set(range(num_segments)) - {row.prediction for row in top_mixes}
    )
    candidates = sorted((-row.paths, row.mix) for row in top_mixes if row.place > 1)
    segment = col("prediction")
    for segment_id, (_, mix) in zip(empty_segments, candidates):
        segment = when(col("mix") == mix, segment_id).otherwise(segment)
    return segment


def _build_segment_profiles(mixes: DataFrame) -> DataFrame:
    # Safe to broadcast: there is only one row per segment.
    segment_sizes = broadcast(
        mixes.groupBy("segment").agg(F.sum("paths").alias("paths"))
    )
    return (
        mixes.select("segment", "paths", inline("shares"))
        .groupBy("segment", "source")
        .agg(expr("sum(paths * share) AS total"))
        .join(segment_sizes, "segment")
        .selectExpr("segment", "paths", "source", "total / paths AS mean_share")
    )
