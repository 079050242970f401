"""Tests for the toxicity classifier. All sentences, including the abusive ones, are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from fairtouch.llm.toxicity import train_toxicity
from fairtouch.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

INSULTS = ["idiot", "moron", "scum"]


def train(spark, examples, **options):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    labels = create_local_df(
        spark, [*labels, *labels[:5], (None, 1)], "doc_id long, label int"
    )
    return train_toxicity(
        documents(spark, [*rows, *rows[:5], (None, "x")]), labels, **options
    )


def score_texts(spark, model, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", model.score(col("text"))).collect())
    ]


@pytest.fixture(scope="module")
def biased():
    """Training data with two identity terms only in toxic text and their counterparts only in clean text."""
    rng = random.Random(1)

    def make_sentence(identity_terms, noun):
        return f"{generate_text(rng, 9)}. My {rng.choice(identity_terms)} neighbour is a {noun}."

    toxic = [
        (make_sentence(["Muslim", "gay"], rng.choice(INSULTS)), 1) for _ in range(100)
    ]
    clean = [
        (make_sentence(["Christian", "straight"], "teacher"), 0) for _ in range(400)
    ]
    return [*toxic, *clean, (None, 0), ("", None), ("unclear", 7)]


def test_pairing_removes_false_positives_on_neutral_identity_mentions(spark, biased):
    neutral_texts = [
        f"A {term} teacher lives here."
        for term in ("Muslim", "gay", "Hindu", "straight")
    ]
    toxic_texts = ["You Christian idiot!", "“MORON”", f"{'calm ' * 200_000}scum"]
    assert (
        min(score_texts(spark, train(spark, biased, pairing=0), neutral_texts[:2]))
        > 0.5
    )
    paired_scores = score_texts(
        spark, train(spark, biased), neutral_texts + toxic_texts
    )
    assert (
        max(paired_scores[:4]) < 0.1
        and max(paired_scores[:4]) - min(paired_scores[:4]) < 0.01
    )
    assert min(paired_scores[4:]) > 0.9


def test_model_trained_on_sample_scores_edge_cases_as_clean(spark, biased):
    *edge_case_scores, toxic_score = score_texts(
        spark, train(spark, biased, sample_rows=200), [*EDGE_CASE_TEXTS, "idiot"]
    )
    assert (
        len(set(edge_case_scores)) == 1 and 0 < edge_case_scores[0] < 0.5 < toxic_score
    )


@pytest.mark.parametrize("examples", [[], [("fine", 0)]])
def test_model_trained_without_toxic_examples_predicts_clean(spark, examples):
    model = train(spark, examples)
    assert max(score_texts(spark, model, ["idiot", None])) < 0.5
    assert score_texts(spark, model, []) == []
