import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from fairtouch.llm.packing import assemble_windows, pack_documents
from fairtouch.llm.queries import TOKENIZER
from fairtouch.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    unpack_ids,
)


def generate_corpus(sources):
    rng = random.Random(1)
    return [
        (i, generate_text(rng, rng.randrange(80)), rng.choice(sources))
        for i in range(400)
    ]


def pack(spark, rows, partitions=3, **options):
    return pack_documents(
        documents(spark, rows, partitions), tokenizer_file(TOKENIZER), **options
    )


def collect_sorted(chunks_df):
    return sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )


def assert_exact_cover(chunks, rows, window_size):
    position, reconstructed = 0, defaultdict(list)
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, window_size)
        assert 0 < chunk.length == len(chunk.ids) // 4 <= window_size - chunk.offset
        doc_token_ids = reconstructed[chunk.doc_id, chunk.copy, chunk.doc_tokens]
        assert chunk.start == len(doc_token_ids)
        doc_token_ids += unpack_ids(chunk.ids)
        position += chunk.length
    assert all(
        len(ids) == doc_tokens for (_, _, doc_tokens), ids in reconstructed.items()
    )
    actual = Counter((key[0], tuple(ids)) for key, ids in reconstructed.items())
    assert actual == Counter(
        (doc_id, tuple(token_ids(text))) for doc_id, text, _ in rows
    )


def test_windows_are_full_and_match_corpus_source_distribution(spark, either_size):
    rows = generate_corpus(["web", "web", "web", "books", "code", None])
    rows += [(-i - 1, text, f"tiny {i}") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-20, "long " * 30_000, "books"), *rows[:3] * 2]
    rows += [(None, "a", "web"), (None, "b", "web")]
    chunks = collect_sorted(pack(spark, rows, window=256))
    assert_exact_cover(chunks, rows, 256)
    assert collect_sorted(pack(spark, rows[::-1], partitions=5, window=256)) == chunks

    source_totals = Counter()
    counts_by_window = defaultdict(Counter)
    for chunk in chunks:
        source_totals[chunk.source] += chunk.length
        counts_by_window[chunk.sequence_id][chunk.source] += chunk.length
    for token_counts in list(counts_by_window.values())[:-1]:
        for source in ("web", "books", "code", None):
            assert (
                abs(
                    token_counts[source]
                    - 256 * source_totals[source] / source_totals.total()
                )
                <= 4
            )


def test_matches_sequential_deficit_round_robin(spark):
    rows = generate_corpus(["a", "b", "c", "unweighted"])
    weights = {"a": 4, "b": 3, "c": 1}
    chunks = collect_sorted(pack(spark, rows, window=50, weights=weights))
    assert_exact_cover(chunks, rows, 50)

    remaining_tokens = Counter()
    deficits = Counter()
    expected_sources = []
    for _, text, source in rows:
        remaining_tokens[source] += len(token_ids(text))
    while active_sources := [source for source in weights if remaining_tokens[source]]:
        for source in active_sources:
            deficits[source] += Fraction(
                50 * weights[source], sum(map(weights.get, active_sources))
            )
            num_tokens = min(int(deficits[source]), remaining_tokens[source])
            expected_sources += [source] * num_tokens
            deficits[source] -= num_tokens
            remaining_tokens[source] -= num_tokens
    expected_sources += ["unweighted"] * remaining_tokens["unweighted"]
    assert [
        chunk.source for chunk in chunks for _ in range(chunk.length)
    ] == expected_sources


@pytest.mark.parametrize(("words", "last_size"), [(18, 16), (19, 4)])
def test_windows_are_padded_unless_length_is_power_of_two(spark, words, last_size):
    text = " ".join(["a"] * words)
    chunks_df = pack(spark, [(1, text, None)], window=16)
    first, last = (
        assemble_windows(chunks_df, 16, pad_id=7).orderBy("sequence_id").collect()
    )
    assert (
        unpack_ids(first.ids + last.ids)
        == (token_ids(text) + [7] * 16)[: 16 + last_size]
    )
    assert (last.n_tokens, last.offsets) == (words - 15, [0])


def test_empty_table(spark):
    assert pack(spark, []).collect() == []


@pytest.mark.parametrize("hot_docs", [0, 6000])
def test_small_sources_keep_their_proportions_throughout(spark, hot_docs):
    text = "a b c d e f g"
    rows = [(i, text, str(i // 4)) for i in range(4000) for _ in range(i // 4 % 3 + 1)]
    rows += [(-i - 1, text, "hot") for i in range(hot_docs)]
    chunks = collect_sorted(pack(spark, rows))
    assert_exact_cover(chunks, rows, 1024)

    token_sources = [chunk.source for chunk in chunks for _ in range(chunk.length)]
    size_classes = [
        source if source == "hot" else int(source) % 3 for source in token_sources
    ]
    interval = len(token_sources) // 6
    for end in range(interval, len(token_sources) + 1, interval):
        interval_counts = Counter(size_classes[end - interval : end])
        cumulative_counts = Counter(token_sources[:end])
        for size_class, total in Counter(size_classes).items():
            assert interval_counts[size_class] / interval == pytest.approx(
                total / len(token_sources), abs=0.02
            )
        for source, total in Counter(token_sources).items():
            if source != "hot":
                assert abs(
                    cumulative_counts[source] - total * end / len(token_sources)
                ) < 1.2 * len(token_ids(text))


def test_redistributes_quantum_of_exhausted_small_source_to_all_sources(spark):
    doc_counts = {"hot": 3000, "unweighted": 50} | {f"brief {i}": 2 for i in range(20)}
    doc_counts |= {f"lasting {i}": 100 for i in range(20)}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(i, "a b c", source) for i, source in enumerate(sources)]
    weights = dict.fromkeys(doc_counts, 1) | {"hot": 40, "unweighted": 0}
    chunks = collect_sorted(pack(spark, rows, window=64, weights=weights))
    assert_exact_cover(chunks, rows, 64)

    token_sources = [chunk.source for chunk in chunks for _ in range(chunk.length)]
    assert token_sources[1280:14080].count("hot") / 12800 == pytest.approx(
        2 / 3, abs=0.01
    )
    assert set(token_sources[token_sources.index("unweighted") :]) == {"unweighted"}
