"""Quality scoring tests using deliberately corrupted text and synthetic sites."""

import random

import pytest
from pyspark.sql.functions import regexp_extract, substring_index

from fairtouch.llm.quality import score_quality, train_quality
from fairtouch.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


class StubClassifier:
    """Stub classifier that parses each text as its log-likelihood ratio."""

    base_odds = 0.0

    def evidence(self, text):
        return text.cast("double")


def score_with_url(spark, rows, model):
    host = substring_index("source", "/", 1)
    path = regexp_extract("source", "/.*", 0)
    return score_quality(documents(spark, rows), model, host, path).collect()


def test_host_and_folder_priors_determine_ambiguous_document_scores(spark, either_size):
    sites = {
        "good/a/": (200, 6),
        "good/b/": (200, 6),
        "good/spam/": (60, -6),
        "tiny/a/": (1, -6),
    }
    sites |= {"bad/a/": (200, -6), "bad/b/": (100, -6)}
    rows = [
        (0, str(log_ratio), site)
        for site, (count, log_ratio) in sites.items()
        for _ in range(count)
    ]
    ambiguous_doc_paths = [
        "good/a/",
        "good/new/",
        "lone/a/",
        "tiny/a/",
        "bad/new/",
        "good/spam/",
    ]
    rows += [
        (doc_id, "0", site) for doc_id, site in enumerate(ambiguous_doc_paths, 1)
    ] + [(9, "12", "bad/a/")]
    scores = {
        row.doc_id: row.score for row in score_with_url(spark, rows, StubClassifier())
    }
    known_folder, known_host, unknown_host, sparse_host, bad_host, bad_folder = map(
        scores.get, range(1, 7)
    )
    assert known_folder > 0.95 > known_host > 0.8
    assert unknown_host == pytest.approx(403 / 768, abs=0.01)
    assert unknown_host > sparse_host > 0.3
    assert max(bad_host, bad_folder) < 0.1 and scores[9] > 0.99


def test_posteriors_of_similar_sites_shrink_to_global_mean(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["9", "-9"]), f"site{i % 200}/a/") for i in range(2000)]
    assert all(
        abs(row.path_posterior - 0.5) < 0.1
        for row in score_with_url(spark, rows, StubClassifier())
    )


def test_detects_corrupted_text_and_scores_edge_case_rows(spark):
    rng = random.Random(2)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:20] * 30,
    ]
    texts = [generate_text(rng, rng.randrange(40, 200)) for _ in range(600)]
    texts = [
        text if i % 2 else rng.choice(corruptions)(text) for i, text in enumerate(texts)
    ]
    rows = [(i, text, f"site{i % 7}/a/") for i, text in enumerate(texts)]
    rows += [
        (None, text, None) for text in [*EDGE_CASE_TEXTS, "long " * 500_000]
    ] + rows[:4]
    labels = [(i, i % 2) for i in range(400)] + [(500, None), (None, 1), (1, 1)]
    labels = create_local_df(spark, labels, "doc_id long, label int")
    result = score_with_url(
        spark, rows, train_quality(documents(spark, rows), labels, sample_rows=300)
    )
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    held_out = [row for row in result if (row.doc_id or 0) >= 400]
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in held_out)


def test_handles_empty_labels_and_documents(spark):
    model = train_quality(
        documents(spark, []), create_local_df(spark, [], "doc_id long, label int")
    )
    assert score_with_url(spark, [], model) == []
    assert score_with_url(spark, [(1, "text", "a/b/")], model)[
        0
    ].score == pytest.approx(0.5)


@pytest.mark.parametrize("above", ["en", "en/a/b/c/d/e/f/g/h"])
def test_low_quality_subfolder_gets_its_own_posterior(spark, either_size, above):
    folders = {"docs/": (200, 6), "spam/": (60, -6), "": (40, 6)}
    rows = [
        (0, str(log_ratio), folder)
        for folder, (count, log_ratio) in folders.items()
        for _ in range(count)
    ]
    ambiguous_doc_paths = ["docs/", "docs/new/", "", "new/", "spam/new/", "spam/"]
    rows += [
        (doc_id, "0", folder) for doc_id, folder in enumerate(ambiguous_doc_paths, 1)
    ]
    rows = [
        (doc_id, text, f"host/{above}/{folder}page") for doc_id, text, folder in rows
    ]
    result = {row.doc_id: row for row in score_with_url(spark, rows, StubClassifier())}
    docs, docs_child, parent, unknown, spam_child, spam = (
        result[doc_id].score for doc_id in range(1, 7)
    )
    assert min(docs, docs_child, parent) > 0.95 and max(spam, spam_child) < 0.1
    assert unknown == pytest.approx(0.8, abs=0.02)
    assert result[6].folder == f"{above}/spam"
