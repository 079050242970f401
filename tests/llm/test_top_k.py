import math
import random

import pytest

from fairtouch.llm.top_k import exact_top_k
from fairtouch.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns

MAX_LONG = 2**63 - 1


def search(spark, queries, candidates, element_type="long", **options):
    schema = f"vec_id long, embedding array<{element_type}>"
    dfs = (
        with_conflicting_columns(create_local_df(spark, rows, schema))
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, exact_top_k(*dfs, 5, **options).collect()))


def brute_force(queries, candidates):
    def get_valid_vectors(rows):
        return {
            vec_id: vector
            for vec_id, vector in rows
            if None not in (vec_id, vector)
            and None not in vector
            and math.isfinite(sum(vector))
        }

    result = []
    for query_id, query in get_valid_vectors(queries).items():
        scores = [
            (
                max(
                    -MAX_LONG, min(MAX_LONG, sum(x * y for x, y in zip(query, vector)))
                ),
                -vec_id,
            )
            for vec_id, vector in get_valid_vectors(candidates).items()
            if vec_id != query_id
        ]
        top_matches = enumerate(sorted(scores, reverse=True)[:5], 1)
        result += [
            (query_id, rank, -negated_id, score)
            for rank, (score, negated_id) in top_matches
        ]
    return sorted(result)


def test_ties_and_edge_cases_across_tiles_and_merge_levels(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(4)]) for vec_id in range(-100, 200)
    ]
    rows += [(vec_id, [1, 1, 1, 1]) for vec_id in range(200, 350)]
    rows += [(400, None), (410, []), (420, [1, None, 1, 1]), (430, [9]), (440, [1] * 9)]
    rows += [*rows[:40], (None, [9])]
    queries = [row for row in rows if (row[0] or 0) % 10 == 0]
    assert search(spark, queries, rows, tile_values=150, fan_in=3) == brute_force(
        queries, rows
    )


@pytest.mark.parametrize("scale", [2**29, 2**40])
def test_large_integers_are_exact_or_saturate(spark, scale):
    rows = [
        (vec_id, [sign * scale, vec_id])
        for vec_id, sign in enumerate([1, 1, 1, -1, 0, 1, 0])
    ]
    assert search(spark, rows, rows) == brute_force(rows, rows)


def test_float_embeddings_with_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, 2.0]),
        (2, [1.5, -1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
    ]
    assert search(spark, rows, rows, "float") == [(1, 1, 2, -1.25), (2, 1, 1, -1.25)]
    with_self_match = search(spark, rows[:1], rows, "float", exclude_same_id=False)
    assert with_self_match == [(1, 1, 1, 4.25), (1, 2, 2, -1.25)]


def test_empty_tables(spark):
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []
