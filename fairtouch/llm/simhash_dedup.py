"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts are the coordinates of a point. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints.

The range join buckets the points into several grids. Axes are assigned to groups round-robin; each
grid has unit-width cells along all but ``max_distance`` groups, which it ignores. Points within the
distance differ in at most that many groups, so they share a cell in some grid and no match is
missed. Pairs in a cell are filtered by the Manhattan bound, then by exact Hamming distance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fairtouch.llm.frames import lookup_join, materialize_and_clean_shuffles
from fairtouch.llm.tiles import compare_in_cells, is_comparable_pair, with_components
from fairtouch.operators.components import merge_links
from fairtouch.runtime import materialize_with_metrics

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
# Use finer grids when the expected number of unrelated fingerprints in a cell exceeds this.
_RANDOM_NEIGHBOUR_TARGET = 64


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words (or the whole text, if
    shorter) is hashed with XXH64. A bit is set if it is set in more than half of the hashes. Returns
    0 if the text is null or has no words.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _fingerprint(t.as_py() or b"", shingle_words)
            for t in texts.cast(pa.binary())
        ]
        return pa.array(values, pa.int64())

    return arrow_udf(compute_fingerprints, "long")(text)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Two documents match if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts with no words match
    each other. A row with a null id matches nothing and gets a null component. Rows that share an id
    are treated as one document, with the matches of all its texts.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    return group_fingerprints(docs.select("doc_id", fingerprint), max_distance)


def group_fingerprints(
    docs: DataFrame, max_distance: int = 3, segment_bits: int = 2, block_rows: int = 512
) -> DataFrame:
    """Like :func:`simhash_groups`, for rows with a ``doc_id`` and a precomputed ``fingerprint``.

    ``segment_bits`` and ``block_rows`` don't affect the result. Popcounts concentrate around their
    mean, so a large corpus needs short segments to produce enough cells.
    """
    if 64 % segment_bits or not 0 <= max_distance < 64 // segment_bits:
        raise ValueError("segments must divide 64 bits, and be more than max_distance")
    docs, _ = materialize_and_clean_shuffles(
        docs.select(col("doc_id").cast("long"), "fingerprint")
    )
    id_bounds = [F.min("doc_id").alias("id"), F.max("doc_id").alias("last_id")]
    distinct_fingerprints = docs.dropna().groupBy("fingerprint").agg(*id_bounds)
    distinct_fingerprints, metrics = materialize_with_metrics(
        distinct_fingerprints, rows=F.count("*")
    )

    grid_masks = _choose_grid_masks(metrics["rows"], max_distance, segment_bits)
    cell_keys = [
        xxhash64(lit(mask), col("point").bitwiseAND(lit(mask))) for mask in grid_masks
    ]
    cell_members = (
        distinct_fingerprints.select("id", "fingerprint", lit(False).alias("is_guest"))
        .withColumn("point", _popcounts(col("fingerprint"), segment_bits))
        .withColumn("cell", explode(array(*cell_keys)))
    )
    find_edges = partial(_find_spanning_edges, max_distance, segment_bits)
    edges = compare_in_cells(
        cell_members, block_rows, find_edges, "id long, other long"
    )
    edges, _ = materialize_and_clean_shuffles(
        edges.union(_shared_id_edges(docs, distinct_fingerprints))
    )

    # A document needs no lookup entry if it has its component's smallest id and a unique fingerprint.
    lookup_entries = with_components(distinct_fingerprints, edges).filter(
        "component_id != last_id"
    )
    components = lookup_entries.select("fingerprint", "component_id")
    joined = lookup_join(docs, col("fingerprint"), components, "component_id")
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    return joined.withColumn("component_id", component_id)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point, packed into a long where each segment holds its popcount."""
    low_bit_mask = sum(1 << bit for bit in range(0, 64 - segment_bits, segment_bits))
    # Count the top segment separately, since its count may reach the sign bit.
    top_count = bit_count(shiftrightunsigned(fingerprint, 64 - segment_bits)).cast(
        "long"
    )
    lower_counts = sum(
        shiftrightunsigned(fingerprint, bit).bitwiseAND(lit(low_bit_mask))
        for bit in range(segment_bits)
    )
    return shiftleft(top_count, 64 - segment_bits).bitwiseOR(lower_counts)


def _choose_grid_masks(
    n_fingerprints: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return one signed bitmask per grid, selecting the segments that form its cell key."""
    n_segments = 64 // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for n_groups in range(min(max_distance + 3, n_segments), n_segments + 1):
        n_axes = n_segments * (n_groups - max_distance) // n_groups
        if n_fingerprints * collision_prob**n_axes <= _RANDOM_NEIGHBOUR_TARGET:
            break
    group_masks = [
        sum(
            (2**segment_bits - 1) << axis * segment_bits
            for axis in range(group, n_segments, n_groups)
        )
        for group in range(n_groups)
    ]
    unsigned_masks = map(sum, combinations(group_masks, n_groups - max_distance))
    return [(mask + 2**63) % 2**64 - 2**63 for mask in unsigned_masks]


def _find_spanning_edges(
    max_distance: int, segment_bits: int, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matching pairs in these tiles, with fewer edges than rows."""
    tile, side, ids = (tiles[name].to_numpy() for name in ("tile", "side", "id"))
    fingerprints, packed_points = (
        tiles[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
    )
    shifts = np.arange(0, 64, segment_bits, dtype=np.uint64)
    points = (
        packed_points[:, None] >> shifts & np.uint64(2**segment_bits - 1)
    ).astype(np.int8)

    root = left = np.arange(len(ids))
    for offset in count(1):
        left = left[left + offset < len(ids)]
        left = left[tile[left] == tile[left + offset]]
        if not len(left):
            break
        candidates = left[
            is_comparable_pair(side[left], side[left + offset])
            & (root[left] != root[left + offset])
        ]
        candidates = candidates[
            np.abs(points[candidates] - points[candidates + offset]).sum(axis=1)
            <= max_distance
        ]
        candidates = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        root = merge_links(root, candidates, candidates + offset)
    is_non_root = ids != ids[root]
    yield pa.record_batch({"id": ids[is_non_root], "other": ids[root[is_non_root]]})


def _shared_id_edges(docs: DataFrame, distinct_fingerprints: DataFrame) -> DataFrame:
    """Return edges connecting different fingerprints that share a ``doc_id``."""
    id_flags = docs.groupBy("doc_id").agg(
        (F.min("fingerprint") < F.max("fingerprint")).alias("many")
    )
    multi_fingerprint_docs = docs.join(
        id_flags.filter("many"), "doc_id", "semi"
    ).distinct()
    return multi_fingerprint_docs.join(distinct_fingerprints, "fingerprint").select(
        "doc_id", "id"
    )
