"""Predict the next source in a journey from its previous two sources.

Predictions come from the longest context with enough support, backing off to shorter contexts to
fill the remaining positions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    concat,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from fairtouch.operators.paths import with_sources
from fairtouch.operators.ranking import top_n_per_group
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize

# Contexts from longest to shortest, each with the minimum count needed to predict a next source.
_CONTEXTS = {"last_two": 10, "last_one": 2}


class NextSourceModel:
    """N-gram backoff model of the most frequent next sources per context in the training paths."""

    def __init__(self, training_paths: DataFrame, top_k: int = 3):
        self._guesses = top_k
        counts = materialize(
            _touches_with_context(training_paths)
            .groupBy(*_CONTEXTS, "actual")
            .agg(count("*").alias("seen"))
        )
        self._followers = {
            context: Lookup(self._best_followers(counts, context, min_count))
            for context, min_count in _CONTEXTS.items()
        }
        source_counts = counts.groupBy("actual").agg(F.sum("seen").alias("seen"))
        top_sources = source_counts.orderBy(desc("seen"), "actual").head(top_k)
        self._commonest = [row.actual for row in top_sources]

    def predict(self, paths: DataFrame, *columns: str) -> DataFrame:
        """Return ``position``, ``actual`` source and predictions for each touch after the first."""
        touches = _touches_with_context(paths, *columns).filter("position > 1")
        for context, lookup in self._followers.items():
            touches = lookup.join(touches, [context], "left", rescanned=True)
        ranked = concat(
            *(coalesce(f"after_{context}", array()) for context in _CONTEXTS),
            lit(self._commonest).cast("array<string>"),
        )
        predictions = (
            get("ranked", i).alias(f"guess_{i + 1}") for i in range(self._guesses)
        )
        return touches.withColumn("ranked", array_distinct(ranked)).select(
            *columns, "position", "actual", *predictions
        )

    def _best_followers(
        self, counts: DataFrame, context: str, min_count: int
    ) -> DataFrame:
        context_counts = counts.groupBy(context, "actual").agg(
            F.sum("seen").alias("seen")
        )
        order_by = [desc("seen"), "actual"]
        top_sources = top_n_per_group(
            context_counts.filter(f"seen >= {min_count}"),
            [context],
            order_by,
            self._guesses,
        )
        ranked = sort_array(collect_list(struct("place", "actual")))["actual"]
        return top_sources.groupBy(context).agg(ranked.alias(f"after_{context}"))


def _touches_with_context(paths: DataFrame, *columns: str) -> DataFrame:
    """Explode paths into one row per touch with its preceding sources.

    Contexts are structs so that they remain non-null join keys at the start of a path.
    """
    touches = expr(
        "transform(sources, (source, i) -> struct(i + 1L AS position, source AS actual, "
        "struct(get(sources, i - 2) AS a, get(sources, i - 1) AS b) AS last_two, "
        "struct(get(sources, i - 1) AS a) AS last_one))"
    )
    return with_sources(paths).select(*columns, inline(touches))
