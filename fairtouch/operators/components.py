"""Connected components of the graph of linked ids.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every id into the neighbour with the lowest hash. This
shrinks the graph by a constant factor in expectation, regardless of chain length or node degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
)

from fairtouch import settings
from fairtouch.operators.skew import Lookup, with_group_totals
from fairtouch.runtime import materialize, materialize_with_metrics


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``id`` in either column, with its ``component`` and component ``size``.

    Components are labelled by their minimum id. Self-loops and links to null add no edges, but
    their ids are still included.
    """
    edges = materialize(
        _deduplicate_edges(links.select(src_col, dst_col).toDF("a", "b"))
    )
    ids = links.select(explode(array(src_col, dst_col)).alias("id")).dropna().distinct()
    roots = materialize(
        _replace_with_leaders(
            ids.withColumn("root", col("id")), "root", _find_component_roots(edges)
        )
    )
    components = with_group_totals(
        roots, ["root"], component=F.min("id"), size=count("*")
    )
    return components.select("id", "component", "size")


def merge_links(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find forest where each node points to its tree's minimum."""
    root = root.copy()
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def strongly_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node of a directed in-memory graph with the maximum node in its component.

    Nodes on a cycle share the same descendants and ancestors. An edge whose endpoints differ in
    their maximum descendant or ancestor cannot be on a cycle. Such edges are pruned until none remain.
    """
    while True:
        max_descendant = _max_reachable_node(src, dst, num_nodes)
        max_ancestor = _max_reachable_node(dst, src, num_nodes)
        labels_match = (max_descendant[src] == max_descendant[dst]) & (
            max_ancestor[src] == max_ancestor[dst]
        )
        if labels_match.all():
            return max_descendant
        src, dst = src[labels_match], dst[labels_match]


def _max_reachable_node(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    max_reachable = np.arange(num_nodes)
    while (max_reachable[src] < max_reachable[dst]).any():
        np.maximum.at(max_reachable, src, max_reachable[dst])
        max_reachable = max_reachable[max_reachable]
    return max_reachable


def _find_component_roots(edges: DataFrame) -> Lookup:
    """Map each ``node`` in the edges to its component's representative, ``leader``."""
    max_local_edges = settings.MAX_LOCAL_EDGES.get(edges.sparkSession)
    leader_lookups = []
    while True:
        leaders = Lookup(_choose_leaders(edges, seed=len(leader_lookups)))
        leader_lookups.append(leaders)
        partly_relabelled = _replace_with_leaders(edges, "a", leaders, rescanned=True)
        contracted = _deduplicate_edges(
            _replace_with_leaders(partly_relabelled, "b", leaders)
        )
        edges, metrics = materialize_with_metrics(contracted, edges=count("*"))
        if metrics["edges"] <= max_local_edges:
            break

    roots = Lookup(
        edges.coalesce(1).mapInArrow(_merge_remainder, "node long, leader long")
    )
    for leaders in reversed(leader_lookups):
        roots = Lookup(_replace_with_leaders(leaders.table, "leader", roots))
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter("a != b").select(*sorted_endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidate = expr(
        f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS candidate"
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), candidate)
        .groupBy("node")
        .agg(expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader"))
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: Lookup, rescanned: bool = False
) -> DataFrame:
    """Replace the ids in ``column`` with their leaders, leaving unmatched ids unchanged."""
    (other_col,) = (name for name in df.columns if name != column)
    keyed_df = df.select(col(column).alias("node"), col(other_col).alias("_other"))
    return leaders.join(keyed_df, ["node"], "left", rescanned).select(
        col("_other").alias(other_col), coalesce("leader", "node").alias(column)
    )


def _merge_remainder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the remaining components in memory. The caller has checked that the graph is small."""
    chunks = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not chunks:
        return
    nodes, endpoints = np.unique(np.concatenate(chunks, axis=1), return_inverse=True)
    root = merge_links(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "leader": nodes[root]})
