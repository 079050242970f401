"""Pairwise comparison of the members of each cell, split into tasks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fairtouch.llm.batches import Batches, rebatch_by_key
from fairtouch.llm.frames import lookup_join
from fairtouch.operators.components import connected_components


def compare_in_cells(
    members: DataFrame,
    block_rows: int,
    compare: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, covering each pair in a cell exactly once.

    ``members`` needs ``cell``, ``id`` and ``is_guest`` columns. A cell larger than ``block_rows``
    is hash-partitioned into blocks of about that size, and each pair of blocks forms a tile, which
    spreads skewed cells across the cluster. Guest-guest pairs are skipped in these cells. Batches
    are sorted by ``tile``; :func:`is_comparable_pair` uses ``side`` to select the pairs to compare.
    """
    is_guest = col("is_guest")
    predicates = {"own": ~is_guest, "guests": is_guest}
    block_counts = [
        ceil(count_if(predicate) / block_rows).alias(name)
        for name, predicate in predicates.items()
    ]
    blocks = when(count("*") > block_rows, struct(*block_counts))
    skewed_cells = members.groupBy("cell").agg(blocks.alias("blocks")).dropna()

    # Guest blocks are numbered after the non-guest blocks and are only paired with those.
    id_hash = xxhash64("id")
    own_blocks = col("blocks.own")
    guest_blocks = col("blocks.guests")
    block = when(is_guest, own_blocks + pmod(id_hash, guest_blocks)).otherwise(
        pmod(id_hash, own_blocks)
    )
    max_other_block = own_blocks + when(is_guest, 0).otherwise(guest_blocks) - 1
    block = zeroifnull(block)
    other_block = col("other")
    tiled = (
        lookup_join(members, col("cell"), skewed_cells, "blocks")
        .filter("NOT blocks.own <=> 0")
        .withColumn("other", explode(sequence(lit(0), zeroifnull(max_other_block))))
        .withColumn(
            "tile",
            xxhash64("cell", least(block, other_block), greatest(block, other_block)),
        )
        .withColumn("side", signum(block - other_block).cast("byte"))
        .drop("cell", "blocks", "other", "is_guest")
    )

    def compare_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            yield from compare(batch)

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_partition, schema)
    )


def is_comparable_pair(side: np.ndarray, other_side: np.ndarray) -> np.ndarray:
    """Return whether two rows are in different blocks of a tile, or in a single-block tile."""
    return side + other_side == 0


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable through ``edges`` (``id``, ``other``)."""
    components = connected_components(edges, "id", "other").filter("id != component")
    joined = lookup_join(
        nodes, col("id"), components.select("id", "component"), "component_id"
    )
    return joined.withColumn("component_id", coalesce("component_id", "id"))
