"""Near-duplicate detection using spherical k-means cells and blocked cosine similarity per cell.

Each vector is assigned to a primary cell (its nearest centroid) and also probes the next nearest
cells, so pairs that straddle a cell boundary are still compared. Every link is verified in double
precision; a link is missed only if neither vector probes the other's primary cell.

Exact duplicates are merged first. Near duplicates stay in one cell, and all vectors within half the
threshold angle of its centroid are linked by the triangle inequality. When such a dense core is
large, its links are counted without pairwise comparison, so its cost is linear, not quadratic.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fairtouch.llm.batches import to_matrix, run_starts
from fairtouch.llm.cells import CellTree, explode_cell_assignments
from fairtouch.llm.frames import lookup_join, materialize_and_clean_shuffles
from fairtouch.llm.tiles import compare_in_cells, is_comparable_pair, with_components
from fairtouch.llm.vectors import (
    is_finite,
    deduplicate_by_id,
    product_blocks,
    normalize_rows,
)
from fairtouch.operators.components import merge_links

_ROUNDING_TOLERANCE = 1e-9


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    *,
    cell_rows: int = 512,
    probes: int | None = None,
    sample_rows: int = 50_000,
    block_rows: int = 4096,
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``) linked by cosine similarity of at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (number of linked vectors),
    ``component_id`` (minimum id in its connected component) and ``kept`` (whether it is the
    component's representative).

    Only vectors of the same dimension are compared. If ``within`` is set, they must also have the
    same non-null value in that column. Vectors that are null, zero or empty, or contain a null or
    non-finite element, have no links. Rows with a null id are dropped, and rows that share an id
    are deduplicated by keeping the minimum row.

    One cell is created per roughly ``cell_rows`` vectors, and each k-means fit uses at most about
    ``sample_rows`` rows. Each vector is assigned to ``probes`` cells, by default log2 of the cell
    count plus one. Cells larger than ``block_rows`` are compared in tiles.
    """
    scope = lit(0) if within is None else col(within)
    df = vectors.select(col("vec_id").cast("long"), scope, "embedding")
    df = deduplicate_by_id(df.toDF("id", "scope", "vector"))
    is_valid = col("scope").isNotNull() & is_finite(col("vector"))
    is_valid &= exists("vector", lambda x: x != 0)
    content_hash = struct(*(xxhash64(lit(seed), "scope", "vector") for seed in (0, 1)))
    df, _ = materialize_and_clean_shuffles(
        df.withColumn("content", when(is_valid, content_hash))
    )
    distinct_vectors, _ = materialize_and_clean_shuffles(
        df.dropna(subset="content")
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first(xxhash64("scope", size("vector"))).alias("scope"),
            first("vector").alias("vector"),
        )
    )

    tree = CellTree(cell_rows, sample_rows, block_rows, same_seed=threshold)
    members = explode_cell_assignments(
        tree.assign(distinct_vectors.drop("content"), probes)
    )
    edges, _ = materialize_and_clean_shuffles(
        _build_similarity_edges(members, threshold, block_rows)
    )

    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = zeroifnull("links") + col("copies") - 1
    groups = (
        with_components(distinct_vectors.drop("vector"), edges.filter("id != other"))
        .join(link_counts, "id", "left")
        .filter(n_links > 0)
        .select("content", struct(n_links.alias("n_links"), "component_id"))
    )
    component_id = coalesce("group.component_id", "id")
    return lookup_join(
        df.select("id", "content"), col("content"), groups, "group"
    ).select(
        col("id").alias("vec_id"),
        zeroifnull("group.n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _build_similarity_edges(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return edges (``id``, ``other``) between vectors in the same component.

    ``links`` is a partial link count for ``id``; each link is counted once across its rows.
    """
    in_primary_cell = expr("here = cells[0]")
    near_centroid = in_primary_cell & (
        col("closeness") > math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    )
    core_stats = struct(F.min("id").alias("id"), F.sum("copies").alias("copies"))
    cores = (
        members.filter(near_centroid)
        .groupBy("cell")
        .agg(count("*").alias("rows"), core_stats)
    )
    cores = cores.filter(col("rows") > block_rows).drop("rows")
    members = lookup_join(members, col("cell"), cores, "core")

    has_core = col("core").isNotNull()
    core_edges = members.filter(has_core & near_centroid).selectExpr(
        "id", "core.id", "core.copies - copies"
    )
    is_probe = (
        when(has_core, near_centroid).otherwise(~in_primary_cell).alias("is_guest")
    )
    members = members.select(
        "cell", "id", "copies", "vector", "cells", "here", is_probe
    )
    compare_fn = partial(_compare_tiles, threshold)
    schema = "id long, other long, links long"
    return compare_in_cells(members, block_rows, compare_fn, schema).union(core_edges)


def _compare_tiles(threshold: float, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the local component root and link count for each linked row in ``tiles``."""
    column_names = ("tile", "side", "id", "copies", "here")
    tile, side, ids, copies, current_cell = (
        tiles[name].to_numpy() for name in column_names
    )
    cells = to_matrix(tiles["cells"])
    primary_cell = cells[:, 0]
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for start, end in pairwise([*run_starts(tile), len(ids)]):
        primary_rows = np.flatnonzero(primary_cell[start:end] == current_cell[start])
        if end - start == 1 or not len(primary_rows):
            continue
        vectors = normalize_rows(to_matrix(tiles["vector"][start:end]))
        primary_vectors = vectors[primary_rows].T
        for block in product_blocks(len(vectors), len(primary_rows)):
            row, column = np.nonzero(vectors[block] @ primary_vectors >= threshold)
            src = start + block.start + row
            dst = start + primary_rows[column]
            # Count each pair once: if both probe each other's cell, use the lower-numbered cell.
            is_mutual = (cells[dst] == primary_cell[src, None]).any(axis=1)
            is_duplicate = is_mutual & (primary_cell[src] < primary_cell[dst])
            keep_mask = np.where(
                primary_cell[src] == primary_cell[dst], src < dst, ~is_duplicate
            )
            keep_mask &= is_comparable_pair(side[src], side[dst])
            src, dst = src[keep_mask], dst[keep_mask]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = merge_links(roots, src, dst)
    has_links = link_counts > 0
    yield pa.record_batch(
        {
            "id": ids[has_links],
            "other": ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
