"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import os
import random
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fairtouch.llm import queries
from fairtouch.runtime import create_local_df, materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def folder(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def held_out_labels(scale, column):
    labels = pq.read_table(f"{folder(scale)}/labels.parquet").to_pylist()
    return {
        r["doc_id"]: r[column]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }


@pytest.mark.parametrize("name", ["substring_dedup", "top_k_search"])
def test_query_matches_duckdb_sql(spark, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder()}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_duckdb_sql(name)).fetchall()
    assert sorted(
        map(tuple, getattr(queries, name)(spark, folder()).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.embedding_dedup, "embeddings", "vec_id"),
        (queries.source_mixing, "documents", "doc_id"),
        (queries.token_output, "documents", "doc_id"),
        (queries.simhash_dedup, "documents", "doc_id"),
        (queries.url_filter, "pages", "page_id"),
        (queries.page_quality, "pages", "page_id"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, query, table, key):
    ids = pq.read_table(f"{folder()}/{table}.parquet")[key].to_pylist()
    assert sorted(row[key] for row in query(spark, folder()).collect()) == sorted(ids)


@pytest.mark.parametrize(
    ("query", "label", "verdict", "least_recall"),
    [
        (queries.toxicity, "toxic", "predicted", 0.85),
        (queries.document_quality, "quality", "kept", 0.97),
    ],
)
def test_held_out_accuracy(spark, query, label, verdict, least_recall):
    labels = held_out_labels("sf0.1", label)
    predictions = dict(
        query(spark, folder("sf0.1")).select("doc_id", verdict).collect()
    )
    confusion = Counter(
        (value, int(predictions[doc_id])) for doc_id, value in labels.items()
    )
    assert (confusion[0, 0] + confusion[1, 1]) / len(labels) > 0.96
    for value in (0, 1):
        assert (
            confusion[value, value] / (confusion[value, 0] + confusion[value, 1])
            > least_recall
        )


def test_pipeline_stages_handle_synthetic_documents_and_edge_cases(spark):
    rng = random.Random(1)
    article = generate_text(rng, 3000)
    passage = generate_text(rng, 60)
    # The toxic text is synthetic test data.
    texts = [
        article,
        article,
        f"{article} more",
        f"a {passage}",
        f"{passage} {generate_text(rng, 50)}",
    ]
    texts += [
        "you stupid pathetic idiot moron clown, worthless disgusting trash, loser, scum"
    ]
    texts += [*EDGE_CASE_TEXTS, *(generate_text(rng, 100) for _ in range(30))]
    rows = [
        (i, text, None, "ab"[i > 40], len(text or "")) for i, text in enumerate(texts)
    ]
    rows += [rows[0], rows[20], (None, "no id", "en", None, None)]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, folder("sf0.01")))
        assert (
            stage is corpus_pipeline.pack_windows or result_df.dtypes == docs_df.dtypes
        )
        stage_outputs.append(result_df.collect())
        docs_df = result_df
    non_toxic, deduplicated, trimmed, mixed, segments = stage_outputs

    assert Counter(row[0] for row in rows) - Counter(
        row.doc_id for row in non_toxic
    ) == {5: 1}
    expected_ids = [None, 0, 3, 4, 6, *range(9, len(texts))]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected_ids)
    original_texts = {row[0]: row[1] for row in rows}
    changed = [row for row in trimmed if row.text != original_texts[row.doc_id]]
    suffix = texts[4].removeprefix(f"{passage} ")
    assert [(row.doc_id, row.text, row.n_chars) for row in changed] == [
        (4, suffix, len(suffix))
    ]
    assert len(trimmed) == len(deduplicated)
    assert Counter(row.doc_id for row in mixed if row.source == "b") == {41: 3, 42: 3}
    assert {(row.size, row.n_words, row.row) for row in mixed} == {("extra",) * 3}
    first_segment_counts = Counter(
        segment.doc_id for segment in segments if segment.start == 0
    )
    assert first_segment_counts == Counter(row.doc_id for row in mixed)


def test_pipeline_stages_handle_empty_corpus(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, create_local_df(spark, [], DOCUMENT_SCHEMA), folder()
            ).collect()
            == []
        )


def test_pipeline_packs_full_windows_except_last(spark, tmp_path):
    corpus_pipeline.main([folder(), str(tmp_path / "windows")])
    windows_df = spark.read.parquet(str(tmp_path / "windows")).orderBy("sequence_id")
    *full_windows, last_window = windows_df.collect()
    assert {(window.n_tokens, len(window.ids)) for window in full_windows} == {
        (1024, 4096)
    }
    assert (
        last_window.sequence_id == len(full_windows)
        and 0 < last_window.n_tokens <= 1024
    )
