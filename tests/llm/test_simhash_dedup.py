import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from fairtouch.llm.simhash_dedup import group_fingerprints, simhash_groups
from fairtouch.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
    split_words,
)


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows, distance):
    valid_rows = [row for row in rows if row[0] is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_rows, 2)
        if (x ^ y).bit_count() <= distance
    ]
    component_ids = find_connected_components(dict(valid_rows), edges)
    return Counter((doc_id, bits, component_ids.get(doc_id)) for doc_id, bits in rows)


def collect_unsigned(groups_df):
    return Counter(
        (doc_id, bits % 2**64, group_id)
        for doc_id, bits, group_id in groups_df.collect()
    )


def test_matches_brute_force_on_edge_cases_and_duplicates(spark, either_size):
    rng = random.Random(1)
    base_texts = [generate_text(rng, 400) for _ in range(10)]
    texts = [
        f"{base} {generate_text(rng, rng.randrange(6))}"
        for base in base_texts
        for _ in range(5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        base_texts[0].upper(),
        generate_text(rng, 40_000),
        *[base_texts[1]] * 30,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [*rows[:5], (None, base_texts[2]), (rows[0][0], base_texts[9])]
    expected = brute_force([(doc_id, fingerprint(text)) for doc_id, text in rows], 3)
    assert collect_unsigned(simhash_groups(documents(spark, rows))) == expected


@pytest.mark.parametrize(("distance", "segment_bits"), [(3, 2), (2, 8), (0, 4)])
def test_matches_brute_force_on_skewed_buckets(spark, distance, segment_bits):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randrange(1, 7))
        fingerprints.append(
            rng.choice(fingerprints[:40]) ^ sum(1 << bit for bit in flipped_bits)
        )
    rows = list(enumerate(fingerprints))
    signed_rows = [(doc_id, (bits + 2**63) % 2**64 - 2**63) for doc_id, bits in rows]
    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    groups_df = group_fingerprints(
        fingerprints_df, distance, segment_bits, block_rows=8
    )
    assert collect_unsigned(groups_df) == brute_force(rows, distance)


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
