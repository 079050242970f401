"""A toxicity classifier trained not to flag text just for mentioning an identity group.

The model is a logistic regression on binary term features. In labelled data, identity terms occur
mostly in abusive text, so a naive model learns to flag them. To counter this, each labelled sentence
with such a term is paired with counterfactuals that name another group, and the squared logit
difference is added to the loss (counterfactual logit pairing; Garg et al., 2019).

Term weights are non-negative, so surrounding abuse with harmless text cannot lower its score.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, greatest, lit, log

from fairtouch.llm.batches import (
    Batches,
    sizes_to_offsets,
    list_array,
    split_batches,
    slice_by_bytes,
)
from fairtouch.llm.learning import collect_examples, labelled_sample, minimise, sigmoid
from fairtouch.llm.words import Words

# Identity terms within the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "catholic",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "catholics",
    ),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "nigerian",
        "turkish",
        "german",
    ),
    ("gay", "lesbian", "bisexual", "straight", "queer", "homosexual", "heterosexual"),
    ("female", "male", "transgender", "trans", "nonbinary", "cisgender"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

# Critical value of the G-test at p = 0.01.
_G_TEST_THRESHOLD = 6.63
_MIN_TOXIC_RATIO = 2
_SPARSITY = 50.0
# Label noise rate: some toxic labels aren't explained by any term, so the model needn't fit them.
_UNEXPLAINED = 0.03
_L2_PENALTY = 0.003
# With a lower bias, a term seen only alongside others in training would score too low on its own.
_MIN_BIAS = -3.5
_SENTENCE_END = re.compile(r"[.!?\n]")


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights, and the bias (the log odds when no term matches)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, features = _flatten_lists(_extract_term_features(self.terms, texts))
            logits = np.bincount(rows, self.weights[features], len(texts)) + self.bias
            return pa.array(sigmoid(logits))

        return arrow_udf(score_batch, "double")(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sample_rows: int = 50_000,
    vocabulary_size: int = 4096,
) -> ToxicityModel:
    """Train on ``docs`` (``text``) and ``labels`` (``label``, 1 = toxic), joined on ``doc_id``.

    Labelled documents and distinct counterfactuals are each capped at ``sample_rows``. The features
    are the identity terms plus up to ``vocabulary_size`` terms that are significantly more common
    in toxic texts. ``pairing`` is the weight of the counterfactual penalty; 0 disables it.

    The minority class is upweighted by the square root of the class ratio. Rows with a null id or
    label are ignored. If there are no toxic examples, every score is below 0.5.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    groups = [
        Words.terms(pa.array(group, pa.string())).hashes() for group in identity_terms
    ]
    g_statistics = dict.fromkeys(
        (term for group in groups for term in group.tolist()), _G_TEST_THRESHOLD
    )
    g_statistics |= _select_discriminative_terms(sample, vocabulary_size)
    terms = np.array(sorted(g_statistics), np.uint64)

    def extract_features(texts: pa.Array) -> pa.Array:
        return _extract_term_features(terms, texts)

    examples, targets = collect_examples(
        sample, arrow_udf(extract_features, "array<int>")("text")
    )
    schema = "lost array<int>, gained array<int>, weight double"
    pairs = (
        sample.mapInArrow(partial(_counterfactuals, terms, groups), schema)
        .groupBy("lost", "gained")
        .agg((pairing * F.round(F.sum("weight"), 6)).alias("weight"))
        .orderBy(desc("weight"), "lost", "gained")
        .limit(sample_rows)
    )
    # Terms with weaker evidence get a larger L1 penalty.
    l1_penalties = (
        _SPARSITY / np.array([g_statistics[term] for term in terms.tolist()]) ** 2
    )
    weights = _fit(examples, targets, pairs.toArrow(), l1_penalties)
    is_active = weights[:-1] > 0
    return ToxicityModel(terms[is_active], weights[:-1][is_active], float(weights[-1]))


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> dict[int, float]:
    """Return the G statistics of the terms most associated with toxicity, keyed by term hash."""
    class_counts = dict(sample.groupBy("label").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)
    toxic, clean = col("toxic"), col("clean")

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    g_statistic = 2 * (
        sum_xlogx(
            toxic, clean, n_toxic - toxic, n_clean - clean, lit(n_toxic + n_clean)
        )
        - sum_xlogx(toxic + clean, n_toxic + n_clean - toxic - clean)
        - sum_xlogx(lit(n_toxic), lit(n_clean))
    )
    top_terms = (
        sample.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic * n_clean > _MIN_TOXIC_RATIO * clean * n_toxic)
        .select("term", g_statistic.alias("strength"))
        .filter(col("strength") > _G_TEST_THRESHOLD)
        .orderBy(desc("strength"), "term")
        .limit(max_terms)
    )
    return {term % 2**64: strength for term, strength in top_terms.collect()}


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's document frequency in the toxic and clean texts of each batch."""
    for batch in split_batches(batches, "text"):
        text_indices, hashes = Words.terms(batch["text"]).distinct()
        terms, term_indices, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            term_indices[batch["label"].to_numpy()[text_indices] == 1],
            minlength=len(terms),
        )
        yield pa.record_batch(
            {
                "term": terms.view(np.int64),
                "toxic": toxic_counts,
                "clean": counts - toxic_counts,
            }
        )


def _extract_term_features(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return the sorted indices of the ``terms`` present in each text."""
    flat_indices = [np.empty(0, np.int64)]
    n_features = max(len(terms), 1)
    for text_slice in slice_by_bytes(texts):
        words = Words.terms(texts[text_slice])
        term_indices = (
            pc.index_in(words.hashes(), pa.array(terms)).fill_null(-1).to_numpy()
        )
        rows = text_slice.start + words.texts()[term_indices >= 0]
        flat_indices.append(
            np.unique(rows * n_features + term_indices[term_indices >= 0])
        )
    rows, features = np.divmod(np.concatenate(flat_indices), n_features)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    return list_array(features.astype(np.int32), offsets)


def _counterfactuals(
    terms: np.ndarray, groups: list[np.ndarray], batches: Batches
) -> Batches:
    """Yield the features removed and added by swapping the identity terms in each sentence.

    A sentence has one counterfactual per cyclic shift of its identity terms within their groups.
    """
    groups = [terms.searchsorted(group).tolist() for group in groups]
    term_positions = {
        term: (group, index) for group in groups for index, term in enumerate(group)
    }
    swap_weights = Counter()
    for batch in split_batches(batches, "text"):
        rows, features = _flatten_lists(_extract_term_features(terms, batch["text"]))
        texts = (
            batch["text"]
            .take(np.unique(rows[np.isin(features, list(term_positions))]))
            .to_pylist()
        )
        sentences = [
            sentence for text in texts for sentence in _SENTENCE_END.split(text)
        ]
        for sentence_features in _extract_term_features(
            terms, pa.array(sentences, pa.string())
        ).to_pylist():
            mentioned = term_positions.keys() & sentence_features
            shifts = range(
                1, max((len(term_positions[term][0]) for term in mentioned), default=0)
            )
            for shift in shifts:
                swapped = {
                    group[(index + shift) % len(group)]
                    for group, index in map(term_positions.get, mentioned)
                }
                swap = tuple(sorted(mentioned - swapped)), tuple(
                    sorted(swapped - mentioned)
                )
                swap_weights[swap] += 1 / len(shifts)
    list_type = pa.list_(pa.int32())
    yield pa.record_batch(
        {
            "lost": pa.array([lost for lost, _ in swap_weights], list_type),
            "gained": pa.array([gained for _, gained in swap_weights], list_type),
            "weight": pa.array(swap_weights.values(), pa.float64()),
        }
    )


def _fit(
    examples: pa.Array, targets: np.ndarray, pairs: pa.Table, l1_penalties: np.ndarray
) -> np.ndarray:
    """Fit the model and return the term weights followed by the bias."""
    n_features = len(l1_penalties)
    rows, features = _flatten_lists(examples)
    sample_weights = ((np.sum(targets == 0) + 1) / (np.sum(targets == 1) + 1)) ** (
        targets / 2
    )
    lost, gained = (
        _flatten_lists(pairs[name].combine_chunks()) for name in ("lost", "gained")
    )
    pair_rows, pair_features = map(np.concatenate, zip(lost, gained))
    signs = np.repeat([-1, 1], [len(lost[0]), len(gained[0])])
    pair_weights = pairs["weight"].to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        probs = sigmoid(np.bincount(rows, weights[features], len(targets)) + bias)
        soft_targets = targets * probs / (probs + _UNEXPLAINED * (1 - probs))
        errors = sample_weights * (probs - soft_targets)
        logit_diffs = pair_weights * np.bincount(
            pair_rows, signs * weights[pair_features], len(pairs)
        )
        data_grad = np.bincount(features, errors[rows], n_features)
        pairing_grad = 2 * np.bincount(
            pair_features, signs * logit_diffs[pair_rows], n_features
        )
        # The empty text counts as one clean example.
        return np.append(
            data_grad + pairing_grad + l1_penalties + _L2_PENALTY * weights,
            errors.sum() + sigmoid(bias),
        )

    return minimise(compute_gradient, lowest=np.append(np.zeros(n_features), _MIN_BIAS))


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into parent row indices and values."""
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
