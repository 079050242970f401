"""Substring deduplication: remove passages found in earlier documents, using prefix doubling.

The first level hashes every short window of words. Each level shuffles by hash to find the windows
that occur in at least two documents. Only those are extended: a window of twice the length can be a
duplicate only if both halves are, and its hash is derived from theirs (Karp, Miller and Rosenberg,
1972). The texts are therefore read once for all levels, and later levels are much smaller than the
first. Doubling stops when no candidates remain or the target length is reached.

Windows are shuffled in compressed messages, at about 8 bytes per window, rather than as rows. At
most two occurrences of a window per input chunk are looked up, so frequent windows don't cause
skew. With very many buckets, a multi-stage shuffle merges and re-splits messages to keep them large.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from fairtouch.llm.batches import (
    Batches,
    for_each_group,
    list_array,
    concat_ranges,
    run_starts,
    split_batches,
    slice_by_bytes,
)
from fairtouch.llm.frames import (
    shuffle_lookup_join,
    unique_column_name,
    materialize_and_clean_shuffles,
    task_count,
    with_fields,
)
from fairtouch.llm.planes import byte_planes, from_byte_planes
from fairtouch.llm.words import Words, combine
from fairtouch.runtime import get_parallelism

_CHUNK_WINDOWS = 750_000
_BUCKET_WINDOWS = 1_000_000
_BYTES_PER_WORD = 6
_MOST_PARCELS_OF_A_CHUNK = 8192
_TASKS_PER_PARTITION = 4
# A hash collision between short windows only adds a false candidate, so their hashes can be truncated.
_SHORT_HASH_MASK = np.uint64(2**48 - 1)

# Message kinds: a window needs a lookup, is a known duplicate, or inherits the result of an
# identical window in the same document.
_ASKS, _REPEATS, _FOLLOWS = range(3)
_MESSAGE_SCHEMA = "bucket int, kind int, windows binary"
_CANDIDATE_SCHEMA = "windows binary, n_windows long, doc_ids array<long>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, first_window: int = 4
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs in a smaller ``doc_id``.

    Returns every row with its remaining ``text``, original ``n_words``, ``n_removed``, and the
    ``removed`` spans as zero-based, end-exclusive word positions (start, end). Windows are matched
    on the original text. Other whitespace and repeats within a document are preserved.

    A null text stays null and has no words. Rows with a null ``doc_id`` are neither compared nor
    modified. Rows that share an id are each deduplicated on their own text, never against each
    other. Full-length windows are compared by 64-bit hash.
    """
    if min(window, first_window) < 1:
        raise ValueError("a window has at least one word")
    search = _RepeatSearch(docs, min(first_window, window), window)
    while search.length < window and search.has_candidates:
        search.double()
    spans = search.later_spans().select(struct("doc_id", "variant"), "spans")

    spans_column = unique_column_name(docs, "spans")
    docs_with_spans = shuffle_lookup_join(
        docs, struct(col("doc_id").cast("long"), search.variant), spans, spans_column
    )
    # Mark the UDF nondeterministic, or a downstream filter would make Spark evaluate it twice per row.
    remove_spans_udf = arrow_udf(
        _remove_spans_from_texts, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    deduplicated = with_fields(docs_with_spans, remove_spans_udf("text", spans_column))
    return deduplicated.withColumn("removed", coalesce(spans_column, array())).drop(
        spans_column
    )


def longest_repeats(docs: DataFrame, first_window: int = 4) -> DataFrame:
    """Estimate each document's longest shared passage by doubling until no candidates remain.

    Returns ``doc_id`` and ``words`` for each document that shares ``first_window`` consecutive words
    with another. The length of its longest shared passage is in ``[words, 2 * words)``.
    """
    search = _RepeatSearch(docs, first_window, None)
    levels = search.double()
    while search.has_candidates:
        levels = levels.union(search.double())
    return levels.groupBy("doc_id").agg(F.max("words").alias("words"))


class _RepeatSearch:
    """Search state: the candidate windows of the current ``length``, as messages keyed by bucket."""

    def __init__(self, docs: DataFrame, length: int, max_length: int | None):
        self.length, self.last_length = length, max_length
        docs = docs.select(col("doc_id").cast("long"), "text").dropna()
        total_bytes, n_duplicate_ids = docs.agg(
            zeroifnull(F.sum(octet_length("text"))),
            count("*") - count_distinct("doc_id"),
        ).first()
        # Distinguishes texts that share an id. When constant, it takes no space in the messages.
        self.variant: Column = lit(0)
        if n_duplicate_ids:
            docs = docs.distinct()
            self.variant = F.hash("text")
        self.has_candidates = total_bytes > 0
        self.route = _Route.plan(docs.sparkSession, total_bytes // _BYTES_PER_WORD)
        partition_windows = partial(
            _partition_text_windows, length, length == max_length, self.route
        )
        # Sort so that a retried task produces the same chunks, and therefore the same messages.
        sorted_docs = docs.withColumn("variant", self.variant).sortWithinPartitions(
            "doc_id", "variant"
        )
        self.parcels = sorted_docs.mapInArrow(partition_windows, _MESSAGE_SCHEMA)

    def double(self) -> DataFrame:
        """Advance one level and return the documents with a duplicate at the previous length."""
        prev_length = self.length
        self.length = min(2 * prev_length, self.last_length or 2 * prev_length)
        extend = partial(
            _extend_windows, self.length - prev_length, self.length == self.last_length
        )
        extended = self.route.deliver(
            self._repeated(later_only=False), extend, _CANDIDATE_SCHEMA
        )
        candidates, metrics = materialize_and_clean_shuffles(
            extended, windows=zeroifnull(F.sum("n_windows"))
        )
        self.has_candidates = metrics["windows"] > 0
        self.route = _Route.plan(candidates.sparkSession, metrics["windows"])
        partition_windows = partial(_partition_stored_windows, self.route)
        self.parcels = candidates.select("windows").mapInArrow(
            partition_windows, _MESSAGE_SCHEMA
        )
        return candidates.select(
            explode("doc_ids").alias("doc_id"), lit(prev_length).alias("words")
        )

    def later_spans(self) -> DataFrame:
        """Return each text's spans covered by current windows that occur in an earlier document."""
        schema = "doc_id long, variant int, spans array<struct<start: int, end: int>>"
        duplicates = self._repeated(later_only=True)
        return materialize_and_clean_shuffles(
            self.route.deliver(
                duplicates, partial(_merge_windows_into_spans, self.length), schema
            )
        )[0]

    def _repeated(self, later_only: bool) -> DataFrame:
        """Return the duplicate windows as messages keyed by their document's bucket."""
        return self.route.deliver(
            self.parcels,
            partial(_find_duplicate_windows, later_only, self.route),
            _MESSAGE_SCHEMA,
        )


class _Route(NamedTuple):
    """A shuffle plan over ``buckets``: stage i routes a window to its range of ``spans[i]`` buckets."""

    buckets: int
    spans: tuple[int, ...]

    @classmethod
    def plan(cls, spark: SparkSession, windows: int) -> "_Route":
        n_buckets = task_count(spark, windows, _BUCKET_WINDOWS)
        n_stages = max(math.ceil(math.log(n_buckets, _MOST_PARCELS_OF_A_CHUNK)), 1)
        fan_out = math.ceil(n_buckets ** (1 / n_stages))
        return cls(
            n_buckets, tuple(fan_out**stage for stage in reversed(range(n_stages)))
        )

    def deliver(
        self, messages: DataFrame, process_bucket: Callable, schema: str
    ) -> DataFrame:
        """Shuffle messages to their buckets and apply ``process_bucket`` to each bucket."""
        n_partitions = min(
            self.buckets, _TASKS_PER_PARTITION * get_parallelism(messages.sparkSession)
        )
        shuffled = messages.repartitionById(
            n_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        if len(self.spans) == 1:
            return shuffled.mapInArrow(
                partial(for_each_group, process_bucket, "bucket"), schema
            )
        next_route = _Route(self.buckets, self.spans[1:])
        forward = partial(
            for_each_group, partial(_forward_messages, next_route), "bucket"
        )
        return next_route.deliver(
            shuffled.mapInArrow(forward, _MESSAGE_SCHEMA), process_bucket, schema
        )

    def parcels(self, windows: "_Windows", kinds: np.ndarray | int) -> pa.RecordBatch:
        """Pack windows into messages in order, bucketing lookups by hash and the rest by document."""
        doc_hashes = combine(windows.docs.view(np.uint64), np.uint64(0))
        bucket_ids = np.where(kinds == _ASKS, windows.names, doc_hashes) % np.uint64(
            self.buckets
        )
        if (span := self.spans[0]) > 1:
            # The intermediate bucket within a range depends on the windows, but not on their order.
            bucket_ids -= bucket_ids % span
            bucket_ids += combine(bucket_ids, windows.names.sum()) % np.minimum(
                self.buckets - bucket_ids, span
            )
        return _pack_messages(windows, bucket_ids * 3 + kinds)


class _Windows(NamedTuple):
    """Window occurrences as parallel arrays of document ids, locations and hashes (``names``).

    Each location in ``places`` packs the text variant (high 32 bits) and word position (low 32).
    """

    docs: np.ndarray
    places: np.ndarray
    names: np.ndarray

    @classmethod
    def concat(cls, parts: Iterable["_Windows"]) -> "_Windows":
        empty = cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
        return cls(*map(np.concatenate, zip(empty, *parts)))

    @classmethod
    def unpack(cls, payload: bytes) -> "_Windows":
        doc_ids, locations, hashes = np.frombuffer(
            zstandard.decompress(payload), "u1"
        ).reshape(3, 8, -1)
        deltas = (from_byte_planes(planes, "<i8") for planes in (doc_ids, locations))
        return cls(*map(np.cumsum, deltas), from_byte_planes(hashes, "<u8"))

    def pack(self, compressor: zstandard.ZstdCompressor) -> bytes:
        columns = (
            np.diff(self.docs, prepend=0),
            np.diff(self.places, prepend=0),
            self.names,
        )
        return compressor.compress(
            np.concatenate([byte_planes(column) for column in columns])
        )

    def take(self, indexer: np.ndarray) -> "_Windows":
        return _Windows(*(column[indexer] for column in self))


def _partition_text_windows(
    length: int, is_last: bool, route: _Route, batches: Batches
) -> Batches:
    def flush_chunk() -> pa.RecordBatch:
        windows = _Windows.concat(chunk)
        chunk.clear()
        return route.parcels(windows, _classify_occurrences(windows))

    chunk = []
    for part in _build_initial_windows(batches, length, is_last):
        chunk.append(part)
        if sum(len(buffered.docs) for buffered in chunk) >= _CHUNK_WINDOWS:
            yield flush_chunk()
    yield flush_chunk()


def _build_initial_windows(
    batches: Batches, length: int, is_last: bool
) -> Iterator[_Windows]:
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"])
        window_hashes = word_hashes = words.hashes()
        for offset in range(1, length):
            window_hashes = combine(window_hashes[:-1], word_hashes[offset:])
        counts = np.maximum(words.counts() - length + 1, 0)
        window_hashes = window_hashes[concat_ranges(words.word_edges[:-1], counts)]
        yield _Windows(
            np.repeat(batch["doc_id"].to_numpy(), counts),
            concat_ranges(batch["variant"].to_numpy().astype(np.int64) << 32, counts),
            window_hashes if is_last else window_hashes & _SHORT_HASH_MASK,
        )


def _partition_stored_windows(route: _Route, batches: Batches) -> Batches:
    for batch in batches:
        for payload in batch["windows"].drop_null():
            windows = _Windows.unpack(payload.as_py())
            yield route.parcels(windows, _classify_occurrences(windows))


def _forward_messages(route: _Route, batches: Batches) -> Batches:
    for kind, windows in enumerate(_group_windows_by_kind(batches)):
        yield route.parcels(windows, kind)


def _group_windows_by_kind(batches: Batches) -> list[_Windows]:
    payloads_by_kind = [[], [], []]
    for batch in batches:
        for kind, payload in zip(
            batch["kind"].to_pylist(), batch["windows"].to_pylist()
        ):
            payloads_by_kind[kind].append(payload)
    return [
        _Windows.concat(map(_Windows.unpack, payloads)) for payloads in payloads_by_kind
    ]


def _classify_occurrences(windows: _Windows) -> np.ndarray:
    """Assign a message kind to each window in a chunk that is sorted by document.

    Only the first and last occurrence of each hash need a lookup.
    """
    order, starts, sizes = _group(windows.names)
    first = np.minimum.reduceat(order, starts)
    last = np.maximum.reduceat(order, starts)
    in_later_doc = windows.docs[order] > np.repeat(windows.docs[first], sizes)
    kinds = np.full(len(windows.names), _ASKS, np.uint8)
    kinds[order] = np.where(in_later_doc, _REPEATS, _FOLLOWS)
    kinds[first] = kinds[last] = _ASKS
    return kinds


def _find_duplicate_windows(
    later_only: bool, route: _Route, batches: Batches
) -> Batches:
    """Find one bucket's cross-document duplicates and route them to their documents' buckets.

    With ``later_only``, a window is a duplicate only if it occurs in an earlier document.
    """
    lookup_payloads = []
    for batch in batches:
        needs_lookup = batch["kind"].to_numpy() == _ASKS
        lookup_payloads += batch["windows"].filter(needs_lookup).to_pylist()
        yield batch.filter(~needs_lookup)
    windows = _Windows.concat(map(_Windows.unpack, lookup_payloads))
    order, starts, sizes = _group(windows.names)
    doc_ids = windows.docs[order]
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    if later_only:
        is_duplicate = doc_ids > np.repeat(min_doc_ids, sizes)
    else:
        is_duplicate = np.repeat(
            np.maximum.reduceat(doc_ids, starts) > min_doc_ids, sizes
        )
    yield route.parcels(windows.take(np.sort(order[is_duplicate])), _REPEATS)


def _collect_duplicate_windows(batches: Batches) -> _Windows:
    """Return the duplicate windows of one bucket's documents, sorted by document and location."""
    _, windows, pending = _group_windows_by_kind(batches)
    if len(windows.docs) and len(pending.docs):
        duplicate_keys, pending_keys = (
            combine(w.docs.view(np.uint64), w.names) for w in (windows, pending)
        )
        duplicate_keys.sort()
        is_duplicate = (
            duplicate_keys[
                np.searchsorted(duplicate_keys, pending_keys) % len(duplicate_keys)
            ]
            == pending_keys
        )
        windows = _Windows.concat([windows, pending.take(is_duplicate)])
    return windows.take(np.lexsort((windows.places, windows.docs)))


def _extend_windows(step: int, is_last: bool, batches: Batches) -> Batches:
    """Combine each duplicate window with the one that starts ``step`` words later.

    All windows in between are contained in the extended window, so they must be duplicates too.
    """
    doc_ids, locations, hashes = _collect_duplicate_windows(batches)
    can_extend = (doc_ids[step:] == doc_ids[:-step]) & (
        locations[step:] - locations[:-step] == step
    )
    left = np.flatnonzero(can_extend)
    combined_hashes = combine(hashes[left], hashes[left + step])
    extended = _Windows(
        doc_ids[left],
        locations[left],
        combined_hashes if is_last else combined_hashes & _SHORT_HASH_MASK,
    )
    payload = extended.pack(zstandard.ZstdCompressor(level=1)) if len(left) else None
    yield pa.record_batch(
        {
            "windows": pa.array([payload], pa.binary()),
            "n_windows": [len(left)],
            "doc_ids": pa.array([doc_ids[run_starts(doc_ids)]], pa.list_(pa.int64())),
        }
    )


def _merge_windows_into_spans(length: int, batches: Batches) -> Batches:
    """Merge each text's overlapping or adjacent windows into spans."""
    doc_ids, locations, _ = _collect_duplicate_windows(batches)
    if not len(doc_ids):
        return
    is_new_text = np.concatenate(
        [[True], (np.diff(doc_ids) != 0) | (np.diff(locations >> 32) != 0)]
    )
    span_starts = np.flatnonzero(is_new_text | (np.diff(locations, prepend=0) > length))
    positions = locations.astype(np.int32)
    end_positions = positions[np.append(span_starts[1:], len(doc_ids)) - 1] + np.int32(
        length
    )
    spans = pa.StructArray.from_arrays(
        [positions[span_starts], end_positions], ["start", "end"]
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids[is_new_text],
            "variant": (locations[is_new_text] >> 32).astype(np.int32),
            "spans": list_array(
                spans,
                np.append(np.flatnonzero(is_new_text[span_starts]), len(span_starts)),
            ),
        }
    )


def _group(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes, grouped by hash, and each group's start and size."""
    order = np.argsort(hashes)
    equals_previous = np.zeros(len(hashes) + 1, bool)
    equals_previous[1:-1] = np.diff(hashes[order]) == 0
    order = order[equals_previous[:-1] | equals_previous[1:]]
    starts = run_starts(hashes[order])
    return order, starts, np.diff(starts, append=len(order))


def _pack_messages(windows: _Windows, routing_keys: np.ndarray) -> pa.RecordBatch:
    """Pack windows into one message row per routing key (``3 * bucket + kind``)."""
    routing_keys = routing_keys.astype(np.min_scalar_type(routing_keys.max(initial=0)))
    order = np.argsort(routing_keys, kind="stable")
    starts = run_starts(routing_keys[order])
    distinct_keys = routing_keys[order[starts]].astype(np.int32)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        windows.take(order[start:end]).pack(compressor)
        for start, end in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        {
            "bucket": distinct_keys // 3,
            "kind": distinct_keys % 3,
            "windows": pa.array(payloads, pa.binary()),
        }
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    output_chunks = []
    n_words, n_removed = np.zeros((2, len(texts)), np.int64)
    for row_slice in slice_by_bytes(texts):
        words = Words.of(texts[row_slice])
        n_words[row_slice] = words.counts()
        cleaned_texts = [None] * len(n_words[row_slice])
        for row, row_spans in enumerate(spans[row_slice].to_pylist()):
            if row_spans:
                cleaned_texts[row] = _remove_spans(words, row, row_spans)
                n_removed[row_slice.start + row] = sum(
                    span["end"] - span["start"] for span in row_spans
                )
        output_chunks.append(
            pa.array(cleaned_texts, pa.binary())
            .cast(texts.type, safe=False)
            .fill_null(texts[row_slice])
        )
    columns = [
        pa.concat_arrays([texts[:0], *output_chunks]),
        pa.array(n_words),
        pa.array(n_removed),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_spans(words: Words, row: int, cuts: list[dict[str, int]]) -> bytes:
    """Remove each span with its trailing whitespace, or its leading whitespace if it ends the text."""
    word_slice = slice(words.word_edges[row], words.word_edges[row + 1])
    starts = words.starts[word_slice]
    ends = words.ends[word_slice]
    offset, text_end = words.text_edges[row : row + 2]
    segments = []
    for span in cuts:
        if span["end"] < len(starts):
            segments.append(words.data[offset : starts[span["start"]]])
            offset = starts[span["end"]]
        else:
            text_end = ends[span["start"] - 1] if span["start"] else offset
    return b"".join([*segments, words.data[offset:text_end]])
