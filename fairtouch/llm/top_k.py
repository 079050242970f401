"""Exact top-k search by inner product, for query sets of any size.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) tile is
scored with a matrix product, and a partial sort keeps the top ``k`` per query. The partial results
are combined by tree aggregation, so no task holds more than one tile or a few lists per query.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from fairtouch.llm.batches import sizes_to_offsets, list_array, to_matrix, concat_ranges
from fairtouch.llm.frames import materialize_and_clean_shuffles
from fairtouch.llm.vectors import is_finite, deduplicate_by_id
from fairtouch.runtime import get_parallelism

_MAX_SCORES_PER_BLOCK = 2**21
_MAX_SCORE = 2**63 - 1


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_same_id: bool = True,
    tile_values: int = 2**21,
    fan_in: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ranks start at 1 and ties go to the
    smaller id. A query with fewer than ``k`` candidates returns all of them. If both inputs have
    integer embeddings, scores are exact longs that saturate on overflow; otherwise they are
    doubles. The shorter of two vectors is zero-padded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids keep the lexicographically smallest vector. Each side of a tile holds about ``tile_values``
    components, and ``fan_in`` partial results are merged at a time.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    types = [df.select("embedding").schema[0].dataType for df in (queries, candidates)]
    integers = all(
        isinstance(array_type.elementType, IntegralType) for array_type in types
    )
    queries, n_query_values = _materialize_valid_vectors(queries)
    candidates, n_candidate_values = _materialize_valid_vectors(candidates)
    n_blocks = max(1, math.ceil(n_query_values / tile_values))
    parallelism = get_parallelism(queries.sparkSession)
    n_shards = max(
        math.ceil(parallelism / n_blocks), math.ceil(n_candidate_values / tile_values)
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        df = df.withColumn(bucket_col, pmod(xxhash64("id"), lit(n_buckets)).cast("int"))
        df = df.withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
        return df.groupBy("block", "shard")

    # The loss is the negated score, so an ascending sort puts the best candidates first.
    entry_type = f"struct<loss: {'long' if integers else 'double'}, vec_id: long>"
    search = partial(_search_tile, k, exclude_same_id, integers)
    results = (
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search, f"query_id long, shard int, best array<{entry_type}>")
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        parent_shard = expr(f"shard DIV {fan_in}").alias("shard")
        results = results.groupBy("query_id", parent_shard).agg(merged.alias("best"))
    return results.select("query_id", posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.loss AS score"
    )


def _materialize_valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the valid, deduplicated vectors and return them with an approximate value count."""
    df = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    df = deduplicate_by_id(df.filter(is_finite(col("vector"))))
    materialized, metrics = materialize_and_clean_shuffles(
        df, values=zeroifnull(F.sum(size("vector") + 1))
    )
    return materialized, metrics["values"]


def _search_tile(
    k: int, exclude_same_id: bool, integers: bool, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    vectors = [table["vector"].combine_chunks() for table in (queries, shard)]
    n_dims = min(pc.max(pc.list_value_length(side)).as_py() or 0 for side in vectors)
    query_matrix, candidate_matrix = (to_matrix(side, n_dims) for side in vectors)
    compute_losses = (
        _integer_losses(candidate_matrix)
        if integers
        else _float_losses(candidate_matrix)
    )

    matches = [
        (
            np.empty(0, np.int64),
            candidate_ids[:0],
            np.empty(0, np.int64 if integers else np.float64),
        )
    ]
    batch_size = max(1, _MAX_SCORES_PER_BLOCK // max(len(candidate_ids), 1))
    for start in range(0, len(query_matrix) if len(candidate_ids) else 0, batch_size):
        losses = compute_losses(query_matrix[start : start + batch_size])
        # Select k + 1 candidates, since a query may match itself.
        kth = min(k, len(candidate_ids) - 1)
        row, column = np.nonzero(losses <= np.partition(losses, kth, axis=1)[:, [kth]])
        if exclude_same_id:
            ids_differ = query_ids[start + row] != candidate_ids[column]
            row, column = row[ids_differ], column[ids_differ]
        sizes = np.bincount(row)
        order = np.lexsort((column, losses[row, column], row))
        best = order[concat_ranges(sizes_to_offsets(sizes)[:-1], np.minimum(sizes, k))]
        matches.append(
            (
                start + row[best],
                candidate_ids[column[best]],
                losses[row[best], column[best]],
            )
        )

    rows, vec_ids, losses = map(np.concatenate, zip(*matches))
    entries = pa.StructArray.from_arrays([losses, vec_ids], ["loss", "vec_id"])
    top_k_lists = list_array(
        entries, sizes_to_offsets(np.bincount(rows, minlength=len(query_ids)))
    )
    return pa.table(
        {"query_id": query_ids, "shard": queries["shard"], "best": top_k_lists}
    )


def _float_losses(candidates: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    negated = -candidates.astype(np.float64).T
    return lambda queries: np.nan_to_num(queries @ negated, nan=np.inf)


def _integer_losses(candidates: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes negated integer inner products with ``candidates``.

    Doubles are fast and exact below 2**53, so only rows that could exceed that bound fall back to
    slower arbitrary-precision arithmetic.
    """
    max_safe_value = math.isqrt(2**53 // max(candidates.shape[1], 1))

    def mask_large_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_large = ((matrix > max_safe_value) | (matrix < -max_safe_value)).any(axis=1)
        return np.where(is_large[:, None], 0.0, matrix), is_large

    def compute_bigint_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(object) @ right.astype(object).T).clip(
            -_MAX_SCORE, _MAX_SCORE
        )

    small_candidates, is_large_candidate = mask_large_rows(candidates)

    def compute_losses(queries: np.ndarray) -> np.ndarray:
        small_queries, is_large_query = mask_large_rows(queries)
        scores = (small_queries @ small_candidates.T).astype(np.int64)
        if is_large_query.any():
            scores[is_large_query] = compute_bigint_scores(
                queries[is_large_query], candidates
            )
        if is_large_candidate.any():
            scores[:, is_large_candidate] = compute_bigint_scores(
                queries, candidates[is_large_candidate]
            )
        return -scores

    return compute_losses
