"""Compact storage for token ids: fixed-size chunks, transposed into planes and compressed.

The token ids of all documents form one stream, in ascending ``doc_id`` order, split into shards
that are written in parallel. A store is a directory with two tables:

``chunks``
    One row per ``chunk_ids`` ids of a shard (the last may have fewer): the ``position`` within the
    shard, ``n_ids``, the ``planes`` as one zstandard frame each, the plane ``unit``, and the
    ``docs`` that overlap the chunk.
``index``
    One metadata row per chunk: its global ``start`` offset, its size and its ``file``. The index
    is written last, so its presence marks the store as complete.

Uncompressed Parquet serves only as the container format. This allows writing to any storage that
Spark supports and makes task retries safe.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from fairtouch.llm.batches import Batches, binary_array, list_array, split_batches
from fairtouch.llm.frames import (
    lookup_join,
    small_arrow_batches,
    with_exclusive_prefix_sums,
)
from fairtouch.llm.planes import UNITS, compress_planes, decompress_planes
from fairtouch.llm.tokens import Encoder

_CHUNK_SCHEMA = (
    "shard int, position long, n_ids int, unit string, planes array<binary>, "
    "docs array<struct<doc_id: long, position: long, n_tokens: long>>"
)
_INDEX_SCHEMA = (
    "shard int, position long, n_ids int, stored_bytes int, file string, start long"
)
_DOCUMENT_PART_SCHEMA = (
    "shard int, doc_id long, position long, n_tokens long, part long, ids binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    chunk_ids: int = 2**16,
    unit: str = "byte",
    level: int = 3,
    shard_bytes: int = 48 * 2**20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write a new store at ``path``.

    ``unit`` selects ``byte`` or ``bit`` planes, ``level`` is the zstandard compression level, and
    each shard covers about ``shard_bytes`` of text. Null text is treated as empty. No rows are
    dropped: null ``doc_id`` values sort first, and duplicates are ordered by text hash.
    """
    if unit not in UNITS or chunk_ids < 1:
        raise ValueError(f"unit must be one of {UNITS}, and chunk_ids positive")
    spark = docs.sparkSession
    text_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / shard_bytes)
    )
    encoder = Encoder(tokenizer_path, end_id)
    chunks = (
        # Salt with the input partition id to spread out duplicate rows, whose order is irrelevant.
        docs.selectExpr(
            "bigint(doc_id)", "xxhash64(text)", "spark_partition_id()", "text"
        )
        .toDF("doc_id", "digest", "origin", "text")
        .repartitionByRange(n_shards, "doc_id", "digest", "origin")
        .sortWithinPartitions("doc_id", "digest")
        .mapInArrow(
            partial(_write_shard, encoder, chunk_ids, unit, level), _CHUNK_SCHEMA
        )
    )
    with small_arrow_batches(spark):
        writer = chunks.write.option("parquet.enable.dictionary", "false")
        writer.parquet(f"{path}/chunks", compression="none")

    entries = _read_table(spark, f"{path}/chunks", _CHUNK_SCHEMA).selectExpr(
        "shard",
        "position",
        "n_ids",
        "aggregate(planes, 0, (sum, plane) -> sum + length(plane)) AS stored_bytes",
        "_metadata.file_name AS file",
    )
    index = with_exclusive_prefix_sums(
        entries, [], ["shard", "position"], start=col("n_ids")
    )
    index.write.parquet(f"{path}/index")


def chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk index of the store at ``path``."""
    return _read_table(spark, f"{path}/index", _INDEX_SCHEMA)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    chunks = _read_table(spark, f"{path}/chunks", _CHUNK_SCHEMA)
    single_chunk_docs = chunks.mapInArrow(
        partial(_document_parts, True), _DOCUMENT_PART_SCHEMA
    ).drop("part")
    # Only the few documents that cross a chunk boundary are shuffled.
    parts = sort_array(collect_list(struct("part", "ids")))
    concatenated_ids = aggregate(
        parts, lit(b""), lambda acc, part: concat(acc, part["ids"])
    )
    multi_chunk_docs = (
        chunks.mapInArrow(partial(_document_parts, False), _DOCUMENT_PART_SCHEMA)
        .groupBy("shard", "doc_id", "position", "n_tokens")
        .agg(concatenated_ids.alias("ids"))
    )
    shard_starts = (
        chunk_index(spark, path).filter("position = 0").select("shard", "start")
    )
    return lookup_join(
        single_chunk_docs.unionByName(multi_chunk_docs),
        col("shard"),
        shard_starts,
        "start",
    ).selectExpr("doc_id", "start + position AS start", "n_tokens", "ids")


def read_ids(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token range ``[start, end)`` as rows of ``start`` and ``ids`` (uint32).

    The index is used to prune files, and only chunks that overlap the range are decompressed.
    """
    entries = chunk_index(spark, path).filter(
        f"start < {end:d} AND start + n_ids > {start:d}"
    )
    files = [
        f"{path}/chunks/{row.file}"
        for row in entries.select("file").distinct().collect()
    ]
    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(*files)
    join_key = struct("shard", "position")
    chunks = lookup_join(
        chunks, join_key, entries.select(join_key, "start"), "start"
    ).dropna(subset="start")

    def clip_to_range(batches: Batches) -> Batches:
        for chunk, ids in _decode_chunks(batches):
            chunk_start = chunk["start"][0].as_py()
            clipped_ids = ids[max(start - chunk_start, 0) : end - chunk_start]
            yield pa.record_batch(
                {"start": [max(start, chunk_start)], "ids": [clipped_ids.tobytes()]}
            )

    return chunks.mapInArrow(clip_to_range, "start long, ids binary")


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _write_shard(
    encoder: Encoder, chunk_ids: int, unit: str, level: int, batches: Batches
) -> Batches:
    shard = TaskContext.get().partitionId()
    for position, ids, docs in _encode_chunks(encoder, batches, chunk_ids):
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "position": [position],
                "n_ids": pa.array([len(ids)], pa.int32()),
                "unit": [unit],
                "planes": pa.array(
                    [compress_planes(ids, unit, level)], pa.list_(pa.binary())
                ),
                "docs": list_array(docs, np.array([0, len(docs)])),
            }
        )


def _encode_chunks(
    encoder: Encoder, batches: Batches, chunk_ids: int
) -> Iterator[tuple[int, np.ndarray, pa.StructArray]]:
    """Tokenize a shard and yield each chunk's position, token ids and document metadata."""
    position = 0
    ids = np.empty(0, encoder.dtype)
    docs = None
    for batch in split_batches(batches, "text"):
        new_ids, offsets = encoder.encode(batch["text"])
        new_docs = pa.StructArray.from_arrays(
            [batch["doc_id"], position + len(ids) + offsets[:-1], np.diff(offsets)],
            ["doc_id", "position", "n_tokens"],
        )
        ids = np.concatenate([ids, new_ids])
        docs = new_docs if docs is None else pa.concat_arrays([docs, new_docs])
        while len(ids) >= chunk_ids:
            end = position + chunk_ids
            doc_starts = docs.field("position").to_numpy()
            yield position, ids[:chunk_ids], docs[: doc_starts.searchsorted(end)]
            n_finished = (doc_starts + docs.field("n_tokens").to_numpy()).searchsorted(
                end, "right"
            )
            position = end
            ids = ids[chunk_ids:]
            docs = docs[n_finished:]
    if len(ids):
        yield position, ids, docs


def _decode_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each chunk as a single-row batch, along with its decompressed token ids."""
    for batch in batches:
        for row in range(len(batch)):
            fields = (batch[name][row].as_py() for name in ("planes", "unit", "n_ids"))
            yield batch.slice(row, 1), decompress_planes(*fields)


def _document_parts(whole: bool, batches: Batches) -> Batches:
    """Yield single-chunk documents if ``whole``, otherwise the parts of multi-chunk documents."""
    for chunk, ids in _decode_chunks(batches):
        docs, position = chunk["docs"].flatten(), chunk["position"][0].as_py()
        offsets = np.append(
            np.maximum(docs.field("position").to_numpy() - position, 0), len(ids)
        )
        parts = {
            "shard": pa.repeat(chunk["shard"][0], len(docs)),
            **{name: docs.field(name) for name in docs.type.names},
            "part": np.full(len(docs), position),
            "ids": binary_array(ids, offsets),
        }
        is_whole = np.diff(offsets) == docs.field("n_tokens").to_numpy()
        yield pa.record_batch(parts).filter(is_whole == whole)
