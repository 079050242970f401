import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairtouch.llm import tokens
from fairtouch.llm.planes import UNITS, compress_planes, decompress_planes
from fairtouch.llm.queries import TOKENIZER
from fairtouch.llm.token_files import (
    chunk_index,
    read_documents,
    read_ids,
    write_token_files,
)
from fairtouch.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    unpack_ids,
)

SPACES = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000", "  "]
FRAGMENTS = st.sampled_from([*SPACES, *".,!#|<'alZ7é中🙂", "'s", "'l", "<|endoftext|>"])
TEXTS = st.one_of(st.none(), st.text(), st.lists(FRAGMENTS, max_size=30).map("".join))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(TOKENIZER), 0)


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    assert encode(encoder, texts) == list(map(token_ids, texts))


def test_encoding_is_correct_after_cache_overflow(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 2)
    for _ in range(2):
        assert encode(encoder, EDGE_CASE_TEXTS) == list(map(token_ids, EDGE_CASE_TEXTS))


def test_supports_word_bpe_tokenizer():
    name = "word_bpe_49k.json"
    encoder = Encoder(tokenizer_file(name), 0)
    assert encode(encoder, EDGE_CASE_TEXTS) == [
        token_ids(text, name) for text in EDGE_CASE_TEXTS
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1)), st.sampled_from(UNITS))
def test_planes_round_trip(ids, unit):
    frames = compress_planes(np.array(ids, np.uint32), unit, 3)
    assert decompress_planes(frames, unit, len(ids)).tolist() == ids


@pytest.mark.parametrize("unit", UNITS)
def test_store_round_trip(spark, tmp_path, unit):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
    ]
    rows = sorted(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows = [(None, "no id"), rows[0], *rows]
    docs_df = documents(spark, rows)
    store_path = str(tmp_path / "store")
    write_token_files(
        docs_df, store_path, tokenizer_file(TOKENIZER), chunk_ids=256, unit=unit
    )

    token_stream, expected = [], []
    for doc_id, text in rows:
        ids = token_ids(text)
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids
    stored_docs = read_documents(spark, store_path).orderBy("start").collect()
    assert [(*row[:3], unpack_ids(row.ids)) for row in stored_docs] == expected

    index = chunk_index(spark, store_path).orderBy("start").collect()
    assert all(a.start + a.n_ids == b.start for a, b in pairwise(index))
    assert all(a.n_ids == 256 for a, b in pairwise(index) if a.shard == b.shard)
    assert all((tmp_path / "store" / "chunks" / entry.file).exists() for entry in index)
    range_rows = read_ids(spark, store_path, 1000, 9001).orderBy("start").collect()
    assert [
        token for row in range_rows for token in unpack_ids(row.ids)
    ] == token_stream[1000:9001]


def test_empty_store(spark, tmp_path):
    store_path = str(tmp_path / "store")
    write_token_files(documents(spark, []), store_path, tokenizer_file(TOKENIZER))
    assert (
        read_documents(spark, store_path).collect()
        == read_ids(spark, store_path, 0, 9).collect()
        == []
    )
