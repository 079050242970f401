import random
from collections import Counter

import pytest

from fairtouch.llm import substring_dedup
from fairtouch.llm.substring_dedup import longest_repeats, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    result = Counter()
    for doc_id, text in rows:
        removed_positions = {
            i + offset
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        retained_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        result[
            doc_id,
            len(split_words(text)),
            len(removed_positions),
            " ".join(retained_words),
        ] += 1
    return result


def run_substring_dedup(spark, rows, **options):
    result = remove_repeated_passages(documents(spark, rows), **options).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in result
    )
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in result
    )


def generate_corpus():
    rng = random.Random(1)
    passages = [generate_text(rng, n_words) for n_words in (5, 12, 13, 14, 26, 60)] + [
        "ha " * 40
    ]
    texts = [
        rng.choice(" \n\t").join(
            [generate_text(rng, rng.randrange(9)), *rng.sample(passages, 2)][::step]
        )
        for step in (1, -1) * 40
    ]
    long_text = generate_text(rng, 60_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"start {long_text[:200_000]} end",
        "own " * 50,
    ]
    texts += [generate_text(rng, 40)] * 50
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    return [
        *rows,
        *rows[:9],
        (None, texts[0]),
        (rows[5][0], texts[7]),
        (2**63 - 1, texts[1]),
    ]


def test_matches_brute_force_on_edge_cases_and_duplicates(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_BUCKET_WINDOWS", 9000)
    assert run_substring_dedup(spark, generate_corpus()) == brute_force(
        generate_corpus(), 13
    )


def test_multi_stage_shuffle_with_multiple_buckets_per_task(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_BUCKET_WINDOWS", 1000)
    monkeypatch.setattr(substring_dedup, "_MOST_PARCELS_OF_A_CHUNK", 6)
    monkeypatch.setattr(substring_dedup, "_TASKS_PER_PARTITION", 1)
    assert run_substring_dedup(spark, generate_corpus()) == brute_force(
        generate_corpus(), 13
    )


@pytest.mark.parametrize(("window", "first_window"), [(1, 4), (7, 1), (10, 5)])
def test_window_sizes_match_brute_force_on_small_vocabulary(
    spark, window, first_window
):
    rng = random.Random(window)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(60), vocabulary=3))
        for doc_id in range(60)
    ]
    assert run_substring_dedup(
        spark, rows, window=window, first_window=first_window
    ) == brute_force(rows, window)


def test_preserves_whitespace_and_extra_columns(spark):
    passage = generate_text(random.Random(2), 13)
    rows = [
        (1, passage),
        (2, f" a\nb {passage} c\n\nd\n"),
        (3, f"e\tf\n{passage}\n"),
        (4, None),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [passage, " a\nb c\n\nd\n", "e\tf", None]
    assert [row.removed for row in result] == [[], [(2, 15)], [(2, 15)], []]
    assert {(row.spans, row.row, row.fields) for row in result} == {("extra",) * 3}


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a b c d e"), (2, "f g h i j")]]
)
def test_input_without_duplicates(spark, rows):
    assert run_substring_dedup(spark, rows) == brute_force(rows, 13)


def test_window_doubles_until_no_candidates_remain(spark):
    rng = random.Random(3)
    passages = {n_words: generate_text(rng, n_words) for n_words in (3, 4, 15, 16, 40)}
    rows = [
        (
            100 * copy_index + n_words,
            f"{generate_text(rng, 5)} {passage} {generate_text(rng, 5)}",
        )
        for n_words, passage in passages.items()
        for copy_index in (0, 1)
    ]
    repeat_lengths = dict(longest_repeats(documents(spark, rows)).collect())
    assert repeat_lengths == {
        4: 4,
        104: 4,
        15: 8,
        115: 8,
        16: 16,
        116: 16,
        40: 32,
        140: 32,
    }
