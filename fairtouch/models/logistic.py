"""Logistic regression of conversion on the set of sources touched, with Shapley attribution.

Paths with the same sources form one weighted training row, so fitting never rescans the paths.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    collect_list,
    exp,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    sort_array,
    struct,
    zeroifnull,
)

from fairtouch.functions.paths import PATH_SEPARATOR
from fairtouch.models.vocabulary import (
    build_vocabulary_index,
    sparse_vector,
    with_values,
)
from fairtouch.operators.paths import count_paths_per_source, aggregate_source_sets
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize, materialize_with_metrics

_MAX_EXACT_SET_SIZE = 10
_SAMPLED_PERMUTATIONS = 256
_EXPLANATION_SCHEMA = "score double, contribution array<double>"


@dataclass(frozen=True)
class SourceModel:
    """Logistic model whose conversion log-odds are the intercept plus the source weights."""

    intercept: float

    @property
    def baseline(self) -> float:
        """The probability of converting without any source."""
        return float(_sigmoid(self.intercept))

    def explain(self, weights: pd.Series) -> pd.DataFrame:
        """Compute each source set's ``score`` and Shapley ``contribution`` from its weights."""
        contribution = pd.Series(None, weights.index, object)
        for size, group in weights.groupby(weights.map(len)):
            compute_shapley = (
                self._exact_values
                if size <= _MAX_EXACT_SET_SIZE
                else self._sampled_values
            )
            shapley_values = compute_shapley(np.array(group.to_list()))
            contribution[group.index] = pd.Series(list(shapley_values), group.index)
        score = _sigmoid(self.intercept + weights.map(sum).astype(float))
        return pd.DataFrame({"score": score, "contribution": contribution})

    def _exact_values(self, weights: np.ndarray) -> np.ndarray:
        size = weights.shape[1]
        is_member = np.arange(2**size)[:, None] >> np.arange(size) & 1
        num_other_members = is_member.sum(axis=1, keepdims=True) - is_member
        shapley_weights = 1 / (
            size * np.array([math.comb(size - 1, k) for k in range(size)])
        )
        coalition_values = _sigmoid(
            self.intercept + weights @ is_member.T.astype(float)
        )
        return coalition_values @ (
            (2 * is_member - 1) * shapley_weights[num_other_members]
        )

    def _sampled_values(self, weights: np.ndarray) -> np.ndarray:
        """Estimate Shapley values by averaging marginal contributions over random permutations.

        Each permutation's contributions sum exactly to the score minus the baseline. Rotating and
        reversing the permutations balances each source across early and late positions.
        """
        size = weights.shape[1]
        rng = np.random.default_rng(0)
        shifts = range(0, size, math.ceil(2 * size / _SAMPLED_PERMUTATIONS))
        permutations = []
        while len(permutations) < _SAMPLED_PERMUTATIONS:
            sample = rng.permutation(size)
            permutations += [
                np.roll(sample, shift)[::step] for shift in shifts for step in (1, -1)
            ]
        contributions = np.zeros_like(weights)
        for permutation in permutations:
            coalition_values = _sigmoid(
                self.intercept + weights[:, permutation].cumsum(axis=1)
            )
            contributions[:, permutation] += np.diff(
                coalition_values, prepend=self.baseline
            )
        return contributions / len(permutations)


def fit_source_model(
    pooled_paths: DataFrame, l2_penalty: float = 0.0005
) -> tuple[SourceModel, DataFrame, DataFrame]:
    """Minimize the mean log loss plus ``l2_penalty`` times the sum of squared weights.

    Returns the model, each ``source`` with its ``paths`` and ``weight``, and the training source
    sets exploded to one row per source. The weights DataFrame is empty unless there are both
    converting and non-converting paths, since source effects cannot be estimated from one class.
    """
    source_sets, totals = materialize_with_metrics(
        aggregate_source_sets(pooled_paths).withColumn(
            "set", monotonically_increasing_id()
        ),
        won=zeroifnull(F.sum("conversions")),
        lost=expr("zeroifnull(sum(paths - conversions))"),
    )
    set_members = source_sets.select(
        "set", "paths", "conversions", explode("sources").alias("source")
    )
    if not totals["won"] or not totals["lost"]:
        empty_weights = (
            count_paths_per_source(source_sets).withColumn("weight", lit(0.0)).limit(0)
        )
        return (
            SourceModel(math.log((totals["won"] + 1) / (totals["lost"] + 1))),
            empty_weights,
            set_members,
        )

    source_index = build_vocabulary_index(
        count_paths_per_source(source_sets).withColumnRenamed("paths", "holders"),
        "source",
    )
    outcomes = "stack(2, 1D, conversions, 0D, paths - conversions)"
    training_data = (
        source_index.join(set_members, ["source"])
        .groupBy("set", "paths", "conversions")
        .agg(sparse_vector(source_index.row_count, lit(1)).alias("features"))
        .selectExpr("features", f"{outcomes} AS (label, weight)")
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-9,
        maxIter=500,
    ).fit(materialize(training_data.filter("weight > 0")))
    weights = with_values(source_index, weight=lr_model.coefficients.toArray())
    return (
        SourceModel(lr_model.intercept),
        weights.withColumnRenamed("holders", "paths"),
        set_members,
    )


def source_effects(pooled_paths: DataFrame) -> DataFrame:
    """Return each source's path count and conversion odds ratio, along with the baseline odds."""
    model, weights, _ = fit_source_model(pooled_paths)
    base_odds = lit(math.exp(model.intercept)).alias("base_odds")
    return weights.select(
        "source", "paths", exp("weight").alias("odds_ratio"), base_odds
    )


def model_attribution(pooled_paths: DataFrame) -> DataFrame:
    """Return each source's contribution to the predicted probability of each observed set."""
    model, weights, set_members = fit_source_model(pooled_paths)
    source_weight = struct("source", zeroifnull("weight").alias("weight"))
    explanations = (
        Lookup(weights.select("source", "weight"))
        .join(set_members, ["source"], "left")
        .groupBy("set", "conversions")
        .agg(sort_array(collect_list(source_weight)).alias("members"))
        .withColumn(
            "fit", pandas_udf(model.explain, _EXPLANATION_SCHEMA)("members.weight")
        )
        .withColumn("sources", array_join("members.source", PATH_SEPARATOR))
    )
    contributions = inline(arrays_zip("members.source", "fit.contribution"))
    baseline = lit(model.baseline).alias("baseline")
    return explanations.select(
        "sources", "conversions", "fit.score", contributions
    ).select("sources", "source", "conversions", "score", baseline, "contribution")


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
