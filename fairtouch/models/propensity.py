"""Predict a journey's conversion probability from its path."""

import json
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    count,
    element_at,
    exp,
    explode,
    expr,
    floor,
    from_json,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    transform,
)

from fairtouch.operators.paths import with_sources
from fairtouch.runtime import create_local_df, materialize
from fairtouch.sources.tables import write_table

_NUM_HASH_BUCKETS = 2**12
_TABLE = "coefficients"
_SCORE_MARGIN = 1e-6
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class PropensityModel:
    """Logistic regression on the sources touched, the latest source and the path's length.

    Feature hashing gives the model a fixed size and lets it score unseen sources.
    """

    intercept: float
    weights: list[float]

    @classmethod
    def train(cls, paths: DataFrame, reg_param: float = 0.001) -> "PropensityModel":
        """Fit the model to paths, using ``converted`` as the label."""
        training_df = materialize(
            _with_hashed_features(paths)
            .selectExpr("CAST(slots AS array<string>)", "double(converted) AS label")
            .groupBy("slots", "label")
            .agg(count("*").alias("weight"))
        )
        vocabulary = sorted(
            row[0] for row in training_df.select(explode("slots")).distinct().collect()
        )
        weights = np.zeros(_NUM_HASH_BUCKETS)
        if not vocabulary:
            return cls(0.0, weights.tolist())

        # Add one pseudo-observation per class to keep the fit finite if a class is missing.
        prior_df = create_local_df(
            paths.sparkSession, [([], 0.0, 1), ([], 1.0, 1)], training_df.schema
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "slots", "features"
        )
        model = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            tol=1e-4,
            maxIter=40,
        ).fit(vectorizer.transform(training_df.unionByName(prior_df)))
        weights[list(map(int, vocabulary))] = model.coefficients.toArray()
        return cls(model.intercept, weights.tolist())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PropensityModel":
        """Load a model written by :meth:`save`."""
        return cls(*spark.read.parquet(f"{model_dir}/{_TABLE}").first())

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        model_df = create_local_df(
            spark, [astuple(self)], "intercept double, weights array<double>"
        )
        write_table(model_df, f"{model_dir}/{_TABLE}", replace=True)

    def score(self, paths: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` and a ``score`` strictly between 0 and 1 for each path with a channel."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        intercept = lit(self.intercept)
        log_odds = aggregate(
            "slots", intercept, lambda acc, index: acc + weights[index]
        )
        score = _SCORE_MARGIN + (1 - 2 * _SCORE_MARGIN) / (1 + exp(-log_odds))
        return _with_hashed_features(paths).select(*columns, score.alias("score"))


def holdout_quality(scored_paths: DataFrame) -> dict[str, float | None]:
    """Compute the ``paths`` count, ``auc`` and ``log_loss`` for the ``held_out`` rows.

    ``base_log_loss`` is the loss of a baseline that always predicts the training conversion rate.
    Metrics that are undefined for the data are None.
    """
    bins = (
        scored_paths.groupBy("held_out", floor(col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            expr("double(count_if(converted)) AS won"),
            expr("double(count_if(NOT converted)) AS lost"),
            expr("-sum(ln(IF(converted, score, 1 - score))) AS loss"),
        )
        .toArrow()
        .to_pandas()
        .sort_values("bin")
    )
    holdout = bins.loc[bins["held_out"]]
    train = bins.loc[~bins["held_out"]]
    positives = holdout["won"].sum()
    negatives = holdout["lost"].sum()
    base_rate = (train["won"].sum() + 1) / (
        train["won"].sum() + train["lost"].sum() + 2
    )
    concordant_pairs = (
        holdout["won"] * (holdout["lost"].cumsum() - holdout["lost"] / 2)
    ).sum()
    base_loss = -positives * np.log(base_rate) - negatives * np.log1p(-base_rate)
    return {
        "paths": int(positives + negatives),
        "auc": _safe_divide(concordant_pairs, positives * negatives),
        "log_loss": _safe_divide(holdout["loss"].sum(), positives + negatives),
        "base_log_loss": _safe_divide(base_loss, positives + negatives),
    }


def _with_hashed_features(paths: DataFrame) -> DataFrame:
    feature_hashes = concat(
        transform(
            array_distinct("sources"), lambda source: F.hash(lit("touched"), source)
        ),
        array(
            F.hash(lit("latest"), element_at("sources", -1)),
            F.hash(lit("length"), floor(log2(size("sources")))),
        ),
    )
    feature_indices = sort_array(
        transform(feature_hashes, lambda x: pmod(x, _NUM_HASH_BUCKETS))
    )
    return with_sources(paths).withColumn("slots", feature_indices)


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return float(numerator / denominator) if denominator else None
