"""A document quality classifier with a hierarchical empirical Bayes prior on host and path.

Logistic regression on text statistics gives each document's likelihood ratio. The prior it updates
is the mean quality of the other documents in the same folder of the same host. Each folder is
shrunk toward the rest of its parent folder, recursively up to the host, and the host toward the
corpus mean, so a site with few documents has little influence. The shrinkage strength at each level
is estimated from the between-group variance (a beta-binomial model, fitted by the method of
moments). Everything is computed with grouped aggregations over the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fairtouch.llm.batches import list_array, to_matrix, slice_by_bytes
from fairtouch.llm.frames import lookup_join
from fairtouch.llm.learning import collect_examples, labelled_sample, minimise, sigmoid
from fairtouch.llm.words import Words, in_range, is_ascii_letter, is_whitespace
from fairtouch.runtime import materialize, materialize_with_metrics

# Each feature is expanded into a piecewise linear basis with knots at these quantiles.
_KNOT_QUANTILES = (0, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 1)
_NUM_FEATURES = 12
_L2_PENALTY = 0.1
# Bounds on a prior's concentration, expressed as a pseudo-count of documents.
_LEAST_CONCENTRATION = 2.0
_MOST_CONCENTRATION = 10_000.0


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model on a piecewise linear expansion of text features."""

    knots: np.ndarray
    weights: np.ndarray
    # Log odds of a good document in the training labels.
    base_odds: float

    def evidence(self, text: Column) -> Column:
        """Return the whole text's log likelihood ratio of good to bad, treating null as empty."""

        def log_likelihood_ratios(texts: pa.Array) -> pa.Array:
            return pa.array(
                _piecewise_linear_basis(_extract_text_features(texts), self.knots)
                @ self.weights
                - self.base_odds
            )

        return arrow_udf(log_likelihood_ratios, "double")(text)


def train_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is good).

    At most ``sample_rows`` labelled documents are used. Rows with a null id or label are ignored.
    With no training examples, the model's log likelihood ratio is always 0.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return list_array(
            _extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * _NUM_FEATURES,
        )

    sample = labelled_sample(docs, labels, sample_rows)
    examples, targets = collect_examples(
        sample, arrow_udf(extract_features, "array<double>")("text")
    )
    features = to_matrix(examples, _NUM_FEATURES)
    knots = np.quantile(
        features if len(targets) else np.zeros((1, _NUM_FEATURES)),
        _KNOT_QUANTILES,
        axis=0,
    )
    design = _piecewise_linear_basis(features, knots)

    def gradient(weights: np.ndarray) -> np.ndarray:
        return design.T @ (sigmoid(design @ weights) - targets) + _L2_PENALTY * weights

    weights = minimise(gradient, lowest=np.full(design.shape[1], -np.inf))
    base_log_odds = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    return QualityModel(knots, weights, float(base_log_odds))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Score each row's ``text`` using a prior from its ``host`` and every folder in its ``path``.

    Returns the id, ``host``, full ``folder``, the text-only ``text_score``, the mean quality of the
    host and folder as ``host_posterior`` and ``path_posterior``, and the final ``score``. All scores
    are probabilities of being good. The prior behind ``score`` is computed leave-one-out.

    Rows with a null host are grouped as one site, and a null path maps to the root folder. The id
    is only passed through: every row, including duplicates, is scored and counts toward its site.
    """
    folder = regexp_extract(coalesce(path, lit("")), "(?s)^/?+(.*)/", 1)
    evidence = model.evidence(col("text"))
    scored = docs.select(id_column, struct(host.alias("name")), folder, evidence)
    scored = scored.toDF("id", "host", "folder", "evidence")
    scored, metrics = materialize_with_metrics(
        scored.withColumn("good", _sigmoid(col("evidence") + model.base_odds)),
        docs=F.count("*"),
        good=zeroifnull(F.sum("good")),
    )
    corpus_mean = (metrics["good"] + 1) / (metrics["docs"] + 2)

    text_score = col("good")
    aggregates = [F.count("*").alias("docs"), F.sum(text_score).alias("good")]
    site_key = struct("host", xxhash64("folder").alias("folder"))
    folder_stats = materialize(
        scored.groupBy("host", "folder").agg(*aggregates).withColumn("site", site_key)
    )
    posteriors = _build_site_hierarchy(folder_stats, corpus_mean).select(
        "site", _posterior(col("levels"), corpus_mean)
    )
    prior = (col("site.good") - text_score) / (col("site.docs") - 1)
    prior = least(greatest(prior, lit(1e-9)), lit(1 - 1e-9))
    return lookup_join(scored, site_key, materialize(posteriors), "site").select(
        col("id").alias(id_column),
        col("host.name").alias("host"),
        "folder",
        text_score.alias("text_score"),
        col("site.host_mean").alias("host_posterior"),
        (col("site.good") / col("site.docs")).alias("path_posterior"),
        _sigmoid(col("evidence") + log(prior / (1 - prior))).alias("score"),
    )


def _build_site_hierarchy(folder_stats: DataFrame, corpus_mean: float) -> DataFrame:
    """Return each ``site`` with its ``levels`` (totals and prior weight), from the host down.

    Documents directly inside a folder form an extra group alongside its subfolders.
    """
    folder = when(col("folder") == "", "").otherwise(concat("folder", lit("/")))

    def build_level_key(depth: Column) -> Column:
        parent, prefix = (
            xxhash64(call_function("substring_index", folder, lit("/"), count))
            for count in (greatest(depth - 1, lit(0)), depth)
        )
        return struct(
            depth.alias("depth"), parent.alias("parent"), prefix.alias("prefix")
        )

    depths = sequence(lit(0), size(split(folder, "/")))
    site_levels = folder_stats.select(
        "site", "host", "docs", "good", inline(transform(depths, build_level_key))
    )
    keys = ["host", "depth", "parent", "prefix"]
    totals = (F.sum(name).alias(name) for name in ("docs", "good"))
    groups = materialize(site_levels.groupBy(*keys).agg(*totals))
    # At depth 0 the groups are the hosts, which all have the corpus as their parent.
    by_parent = groups.groupBy("depth", "parent", when(col("depth") > 0, col("host")))
    weights = (
        by_parent.agg(*_anova_aggregates())
        .groupBy("depth")
        .agg(_concentration(corpus_mean))
    )
    groups = lookup_join(groups, col("depth"), materialize(weights), "weight")

    group_key = struct(*keys)
    level = struct("depth", "docs", "good", "weight")
    return (
        lookup_join(site_levels, group_key, groups.select(group_key, level), "level")
        .groupBy("site")
        .agg(sort_array(collect_list("level")).alias("levels"))
    )


def _posterior(levels: Column, corpus_mean: float) -> Column:
    """Return ``host_mean`` and the deepest level's posterior ``good`` and total ``docs`` counts.

    Each level's prior uses only documents outside that level, to avoid double counting. A
    subfolder's prior concentration is capped by its parent's effective sample size, and a subfolder
    with no siblings inherits its parent's prior.
    """

    def with_prior(level: Column, prior: Column, weight: Column) -> Column:
        return level.withField("weight", weight).withField("prior", prior)

    def propagate_prior(parent: Column, level: Column) -> Column:
        sibling_docs = parent["docs"] - level["docs"]
        effective_size = sibling_docs + parent["weight"]
        prior = (
            parent["good"] - level["good"] + parent["weight"] * parent["prior"]
        ) / effective_size
        combined_weight = greatest(
            1 / (1 / effective_size + 1 / level["weight"]), lit(_LEAST_CONCENTRATION)
        )
        weight = when(level["depth"] == 1, level["weight"]).when(
            sibling_docs == 0, effective_size
        )
        return with_prior(level, prior, weight.otherwise(combined_weight))

    def posterior_counts(level: Column) -> tuple[Column, Column]:
        return (
            level["good"] + level["weight"] * level["prior"],
            level["docs"] + level["weight"],
        )

    def finish(level: Column) -> Column:
        (host_good, host_docs), (level_good, level_docs) = posterior_counts(
            host
        ), posterior_counts(level)
        host_mean = host_good / host_docs
        return struct(
            host_mean.alias("host_mean"),
            level_good.alias("good"),
            level_docs.alias("docs"),
        )

    host = with_prior(levels[0], lit(corpus_mean), levels[0]["weight"])
    return aggregate(F.slice(levels, 2, size(levels)), host, propagate_prior, finish)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _anova_aggregates() -> list[Column]:
    """Return aggregate expressions for the totals and ANOVA terms of one parent's child groups."""
    return [
        F.sum("docs").alias("docs"),
        F.sum("good").alias("good"),
        expr("sum(good * good / docs) - pow(sum(good), 2) / sum(docs) AS squares"),
        expr("greatest(count(*) - 1, 0) AS freedom"),
        expr("sum(docs) - sum(pow(docs, 2)) / sum(docs) AS reach"),
    ]


def _concentration(corpus_mean: float) -> Column:
    """Estimate the prior concentration, as a document pseudo-count, by aggregating over parents."""
    sum_squares, dof, adjusted_size = map(F.sum, ("squares", "freedom", "reach"))
    overdispersion = sum_squares / (corpus_mean * (1 - corpus_mean)) - dof
    lower = lit(_LEAST_CONCENTRATION)
    upper = lit(_MOST_CONCENTRATION)
    estimate = least(
        greatest(try_divide(adjusted_size - dof, overdispersion) - 1, lower), upper
    )
    return when((overdispersion > 0) & (adjusted_size > dof), estimate).otherwise(upper)


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: one clipped ramp per feature and knot interval, plus an intercept."""
    widths = np.maximum(np.diff(knots, axis=0), 1e-9)
    basis = np.clip((features[:, None, :] - knots[:-1]) / widths, 0, 1) - 0.5
    return np.column_stack(
        [basis.reshape(len(features), widths.size), np.ones(len(features))]
    )


def _extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix of language-agnostic text statistics with one row per text."""
    features = np.zeros((len(texts), _NUM_FEATURES))
    for row_slice in slice_by_bytes(texts):
        features[row_slice] = np.column_stack(
            _compute_feature_columns(Words.of(texts[row_slice]))
        )
    return features


def _compute_feature_columns(words: Words) -> list[np.ndarray]:
    data, text_offsets = words.data, words.text_edges
    lines = Words.runs(data, text_offsets, data != ord("\n"))

    def match_ratio(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        match_counts = np.diff(np.flatnonzero(mask).searchsorted(offsets))
        return match_counts / np.maximum(np.diff(offsets), 1)

    def distinct_ratio(runs: Words) -> np.ndarray:
        distinct_counts = np.bincount(
            runs.distinct()[0], minlength=len(text_offsets) - 1
        )
        return distinct_counts / np.maximum(runs.counts(), 1)

    is_letter = is_ascii_letter(data) | (data >= 0x80)
    is_digit = in_range(data, ord("0"), ord("9"))
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    return [
        np.log1p(words.counts()),
        np.log1p(np.diff(text_offsets) / np.maximum(words.counts(), 1)),
        np.log1p(words.counts() / np.maximum(lines.counts(), 1)),
        match_ratio(in_range(data, ord("A"), ord("Z")), text_offsets),
        match_ratio(is_digit, text_offsets),
        match_ratio(is_period_or_comma, text_offsets),
        match_ratio(
            ~(is_letter | is_digit | is_period_or_comma | is_whitespace(data)),
            text_offsets,
        ),
        match_ratio(words.ends - words.starts <= 3, words.word_edges),
        match_ratio(~is_letter[words.starts], words.word_edges),
        match_ratio(is_period_or_comma[lines.ends - 1], lines.word_edges),
        distinct_ratio(words),
        distinct_ratio(lines),
    ]
