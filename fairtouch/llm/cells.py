"""Hierarchical spherical k-means that partitions any number of vectors into cells of a target size.

A bounded sample supports only a limited number of centroids. When more cells are needed, each cell
is split by its own k-means, fitted in a task. Each vector then ranks the children of all the cells
it probes and descends into the nearest ones, so it never visits more than ``probes`` per level.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from fairtouch.llm.batches import list_array, to_matrix, run_starts
from fairtouch.llm.frames import (
    sample_by_hash,
    lookup_join,
    materialize_and_clean_shuffles,
)
from fairtouch.llm.tiles import compare_in_cells
from fairtouch.llm.vectors import product_blocks, normalize_rows

_KMEANS_PASSES = 10
_SAMPLES_PER_CELL = 4


def explode_cell_assignments(assignments: DataFrame) -> DataFrame:
    """Explode ``cells`` into ``here``, and hash it with ``scope`` to form the ``cell`` key."""
    exploded = assignments.withColumn("here", explode("cells"))
    return exploded.withColumn("cell", xxhash64("scope", "here"))


@dataclass(frozen=True)
class CellTree:
    """K-means tree with about ``cell_rows`` vectors per cell.

    Each fit samples at most about ``sample_rows`` vectors. Seeds with a cosine similarity of at
    least ``same_seed`` are deduplicated, which keeps any number of near-duplicates in one cell.
    Tasks process blocks of ``block_rows`` vectors.
    """

    cell_rows: int
    sample_rows: int
    block_rows: int
    same_seed: float

    def assign(self, vectors: DataFrame, probes: int | None = None) -> DataFrame:
        """Materialize the (``id``, ``scope``, ``vector``) rows with their ``cells``, nearest first.

        The first is the vector's primary cell, and ``closeness`` is a lower bound on its cosine
        similarity to that centroid. ``probes`` defaults to ``ceil(log2(number of cells)) + 1``.
        """
        max_scope_rows = (
            vectors.groupBy("scope").count().agg(zeroifnull(F.max("count"))).first()[0]
        )
        num_cells = max(1, math.ceil(max_scope_rows / self.cell_rows))
        levels = max(1, math.ceil(math.log(num_cells, self._most_parts)))
        probes = probes or math.ceil(math.log2(num_cells)) + 1
        assignments, _ = materialize_and_clean_shuffles(
            self._first_level(vectors, max_scope_rows, levels, probes)
        )
        for remaining_levels in reversed(range(1, levels)):
            assignments, _ = materialize_and_clean_shuffles(
                self._next_level(assignments, remaining_levels, probes)
            )
        return assignments

    @property
    def _most_parts(self) -> int:
        return max(2, self.sample_rows // _SAMPLES_PER_CELL)

    def _fit(self, sample: pa.Table, num_rows: int, levels: int) -> np.ndarray:
        """Fit the top-level centroids of a tree of depth ``levels`` over ``num_rows`` vectors."""
        num_cells = min(
            math.ceil((num_rows / self.cell_rows) ** (1 / levels)), self._most_parts
        )
        return _spherical_kmeans(
            sample["vector"].combine_chunks(), num_cells, self.same_seed
        )

    def _first_level(
        self, vectors: DataFrame, num_rows: int, levels: int, probes: int
    ) -> DataFrame:
        sample = sample_by_hash(
            vectors.select("id", "vector"), "id", self.sample_rows
        ).toArrow()
        fitted_centroids = self._fit(sample, num_rows, levels) if num_rows else None
        broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
            fitted_centroids
        )

        def assign_cells(batch: pa.Array) -> pa.Array:
            centroids = broadcast_centroids.value
            points = normalize_rows(to_matrix(batch, centroids.shape[1]))
            nearest, _ = _find_nearest_centroids(
                points.astype(np.float32), centroids, probes
            )
            is_untruncated = (
                pc.list_value_length(batch).to_numpy() <= centroids.shape[1]
            )
            similarity = is_untruncated * (
                points * normalize_rows(centroids[nearest[:, 0]])
            ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [_matrix_to_list_array(nearest), similarity], ["cells", "closeness"]
            )

        assignment = arrow_udf(assign_cells, "cells array<long>, closeness double")(
            "vector"
        )
        return vectors.withColumn("place", assignment).select(
            *vectors.columns, "place.*"
        )

    def _next_level(
        self, assignments: DataFrame, levels: int, probes: int
    ) -> DataFrame:
        def split_cell(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by("id")
            centroids = self._fit(sample, sample["rows"][0].as_py(), levels)
            # Reuse the sample's hashed ids as child cell ids, since no other cell has them.
            child_ids = sample.select(["cell", "id"])[: len(centroids)]
            return child_ids.append_column("vector", _matrix_to_list_array(centroids))

        hashed_id = xxhash64("id", lit(levels)).alias("id")
        primary_members = (
            explode_cell_assignments(assignments)
            .filter("here = cells[0]")
            .select("cell", hashed_id, "vector")
        )
        child_cells = (
            lookup_join(
                primary_members,
                col("cell"),
                primary_members.groupBy("cell").count(),
                "rows",
            )
            .filter(pmod("id", "rows") < self.sample_rows)
            .groupBy("cell")
            .applyInArrow(split_cell, "cell long, id long, vector array<float>")
        )
        members = (
            materialize_and_clean_shuffles(
                child_cells.withColumn("is_part", lit(True))
            )[0]
            .union(
                explode_cell_assignments(assignments).select(
                    "cell", "id", "vector", lit(False)
                )
            )
            .withColumn("is_guest", ~col("is_part"))
        )
        schema = "id long, best array<struct<cosine: double, part: long>>"
        ranked = compare_in_cells(
            members, self.block_rows, partial(_rank_child_cells, probes), schema
        )
        top_cells = F.slice(
            sort_array(flatten(collect_list("best")), asc=False), 1, probes
        )
        child_assignments = ranked.groupBy("id").agg(top_cells.alias("best"))
        child_assignments = child_assignments.selectExpr(
            "id", "best.part AS cells", "best[0].cosine AS closeness"
        )
        return assignments.drop("cells", "closeness").join(
            child_assignments.hint("merge"), "id"
        )


def _spherical_kmeans(
    sample: pa.Array, num_cells: int, dedup_threshold: float
) -> np.ndarray:
    """Fit unit-norm centroids, seeded from the first vectors of a randomly ordered sample."""
    median_length = int(np.median(pc.list_value_length(sample).to_numpy()))
    points = normalize_rows(to_matrix(sample, median_length)).astype(np.float32)
    seeds = points[:num_cells]
    duplicate_masks = [
        np.tril(seeds[block] @ seeds.T >= dedup_threshold, block.start - 1).any(axis=1)
        for block in product_blocks(len(seeds), len(seeds))
    ]
    centroids = seeds[~np.concatenate(duplicate_masks)]
    for _ in range(_KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[0][:, 0], points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
        centroids = centroids.astype(np.float32)
    return centroids


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and cosine similarities of up to ``k`` centroids per point, nearest first."""
    count = min(k, len(centroids))
    nearest = np.empty((len(points), count), np.int64)
    cosines = np.empty((len(points), count))
    for block in product_blocks(len(points), len(centroids)):
        distances = -(points[block] @ centroids.T)
        top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
        nearest[block] = np.take_along_axis(top_k, order, axis=1)
        cosines[block] = -np.take_along_axis(distances, nearest[block], axis=1)
    return nearest, cosines


def _rank_child_cells(probes: int, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each vector's nearest child cells within its tile."""
    for start, end in pairwise([*run_starts(tiles["tile"].to_numpy()), len(tiles)]):
        tile = tiles[start:end]
        ids = tile["id"].to_numpy()
        is_centroid = tile["is_part"].to_numpy(zero_copy_only=False)
        if is_centroid.all() or not is_centroid.any():
            continue
        points = normalize_rows(to_matrix(tile["vector"]))
        nearest, cosines = _find_nearest_centroids(
            points[~is_centroid], points[is_centroid], probes
        )
        entries = [cosines.ravel(), ids[is_centroid][nearest.ravel()]]
        entries = pa.StructArray.from_arrays(entries, ["cosine", "part"])
        yield pa.record_batch(
            {"id": ids[~is_centroid], "best": list_array(entries, _edges(nearest))}
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), _edges(matrix))


def _edges(matrix: np.ndarray) -> np.ndarray:
    return np.arange(len(matrix) + 1) * matrix.shape[1]
