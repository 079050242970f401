from collections import Counter

import numpy as np
import pytest

from fairtouch.llm.cells import CellTree
from fairtouch.llm.embedding_dedup import embedding_groups
from fairtouch.runtime import create_local_df
from tests.llm.corpus import find_connected_components, with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [float("nan")] * 8,
    [float("inf")] * 8,
]


def groups(spark, rows, **options):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    result = embedding_groups(
        with_conflicting_columns(df), 0.93, "label", **options
    ).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    assert len(result) == len({row.vec_id for row in result})
    return {row.vec_id: (row.n_links, row.component_id) for row in result}


def brute_force(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum(), component_ids[vec_id])
        for vec_id in component_ids
    }


def as_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def test_probing_every_cell_counts_each_link_once(spark, either_size):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 8))[rng.integers(12, size=400)] + rng.normal(
        0, 0.3, (400, 8)
    )
    vectors[::3] = vectors[0]
    labels = rng.integers(2, size=400)
    actual = groups(
        spark, as_rows(vectors, labels), cell_rows=30, probes=99, block_rows=25
    )
    assert actual == brute_force(vectors, labels)


@pytest.mark.parametrize("sample_rows", [50_000, 200], ids=["one level", "two levels"])
def test_recall_of_pairs_just_above_the_threshold(spark, sample_rows):
    rng = np.random.default_rng(2)
    base, orthogonal = rng.normal(size=(2, 2000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = np.concatenate([base, 0.931 * base + np.sqrt(1 - 0.931**2) * orthogonal])
    labels = np.zeros(len(vectors), int)
    actual = groups(
        spark, as_rows(vectors, labels), cell_rows=32, sample_rows=sample_rows
    )
    expected = brute_force(vectors, labels)
    assert all(
        actual[vec_id][0] <= num_links for vec_id, (num_links, _) in expected.items()
    )
    assert sum(num_links for num_links, _ in actual.values()) >= 0.97 * len(vectors)


def test_handles_edge_case_rows(spark):
    ones = [1.0] * 8
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [(20, ones, 1), (20, ones, 1), (21, [1e300] * 8, 1), (22, [1e-300] * 8, 1)]
    rows += [
        (23, ones, None),
        (24, ones, None),
        (25, ones, 2),
        (26, ones * 2, 1),
        (None, ones, 1),
    ]
    singletons = {vec_id: (0, vec_id) for vec_id in [*range(12), 23, 24, 25, 26]}
    assert groups(spark, rows) == singletons | dict.fromkeys([20, 21, 22], (2, 20))


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert groups(spark, rows) == {row[0]: (0, row[0]) for row in rows}


def generate_near_duplicate_vectors(num_vectors, spread):
    """Return random vectors and zero labels. Every third vector is in one near-duplicate cluster."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(num_vectors, 32))
    vectors[::3] = 1 + spread * vectors[::3]
    vectors[3] = vectors[0]
    return vectors, np.zeros(num_vectors, int)


@pytest.mark.parametrize(
    ("spread", "sample_rows"), [(0.05, 2000), (0.19, 2000), (0.19, 60)]
)
def test_large_near_duplicate_cluster_keeps_all_links(spark, spread, sample_rows):
    vectors, labels = generate_near_duplicate_vectors(1500, spread)
    options = {"cell_rows": 15, "block_rows": 50, "sample_rows": sample_rows}
    assert groups(spark, as_rows(vectors, labels), **options) == brute_force(
        vectors, labels
    )


def test_cell_with_only_near_duplicates_matches_brute_force(spark, either_size):
    vectors, labels = (
        column[::3] for column in generate_near_duplicate_vectors(300, 0.05)
    )
    assert groups(spark, as_rows(vectors, labels), block_rows=10) == brute_force(
        vectors, labels
    )


def test_cell_size_is_bounded_when_input_far_exceeds_sample_size(spark):
    vectors = np.random.default_rng(4).normal(size=(6000, 16))
    rows = as_rows(vectors, np.zeros(len(vectors), int))
    vectors_df = create_local_df(
        spark, rows, "id long, vector array<double>, scope long"
    )
    tree = CellTree(cell_rows=20, sample_rows=40, block_rows=500, same_seed=0.93)
    assignments = tree.assign(vectors_df, probes=5).collect()
    assert [len(set(row.cells)) for row in assignments] == [5] * len(vectors)
    cell_sizes = Counter(row.cells[0] for row in assignments)
    assert len(cell_sizes) >= 250 and max(cell_sizes.values()) <= 80
