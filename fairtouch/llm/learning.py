"""Training utilities shared by the text classifiers: bounded labelled sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from fairtouch.llm.frames import sample_by_hash
from fairtouch.runtime import materialize

_NUM_ITERATIONS = 400
_INITIAL_LEARNING_RATE = 0.2
_MOMENTUM, _MEMORY = 0.9, 0.99


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the fixed 20% holdout set used to evaluate classifiers."""
    return crc32(doc_id.cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_docs`` ids without shuffling text.

    Labels other than 0 and 1 are ignored, and an id with both is labelled 1. Exact duplicates are
    collapsed into one example so that a large group of them cannot dominate training.
    """
    valid_labels = labels.filter(col("label").cast("int").isin(0, 1)).dropna(
        subset="doc_id"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sampled_labels = materialize(
        sample_by_hash(materialize(valid_labels), "doc_id", max_docs)
    )
    texts = docs.select("doc_id", "text")
    deduplicated = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("label", xxhash64("text"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return texts.join(
        broadcast(materialize(deduplicated.select("doc_id", "label"))), "doc_id"
    )


def collect_examples(
    sample: DataFrame, features: Column
) -> tuple[pa.Array, np.ndarray]:
    """Collect the features and label of each id in a :func:`labelled_sample`, ordered by id."""
    examples = sample.select("doc_id", "label", features.alias("features"))
    examples = examples.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = examples.toArrow().sort_by("doc_id")
    return table["features"].combine_chunks(), table["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray], lowest: np.ndarray
) -> np.ndarray:
    """Minimise a convex loss with Adam, starting at zero, with ``lowest`` as weight lower bounds."""
    weights, first_moment, second_moment = np.zeros((3, len(lowest)))
    for step in range(1, _NUM_ITERATIONS + 1):
        grad = gradient_fn(weights)
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _MEMORY) * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-9)
        )
        weights = np.maximum(
            weights - _INITIAL_LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction,
            lowest,
        )
    return weights
