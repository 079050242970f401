"""Pack documents into full context windows that each hold the sources in their target proportions.

Each source is a queue of tokens, scheduled by deficit round-robin (Shreedhar and Varghese, 1995).
In each round a queue is credited its quantum (its share of one window), emits as many whole tokens
as its credit allows, and carries the fraction over as its deficit. Windows are filled turn by turn,
and a turn that doesn't fit continues in the next window. When a queue is exhausted, its quantum is
redistributed to the others.

A queue's deficit after any round can be computed from the quanta alone. A task can therefore resume
the schedule at any token of any queue with the same deficits as a sequential packer, so the result
doesn't depend on the partitioning.

Quanta of only a token or two would fragment documents, so such sources are pooled in a shared
queue. Each still tracks its own deficit: its next document is scheduled once it has accrued enough
credit at its weight.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    repeat,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fairtouch.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    flat_bytes,
    concat_ranges,
    split_batches,
)
from fairtouch.llm.frames import (
    shuffle_lookup_join,
    lookup_join,
    small_arrow_batches,
    with_exclusive_prefix_sums,
)
from fairtouch.llm.tokens import Encoder
from fairtouch.runtime import (
    materialize_with_metrics,
    new_work_folder,
    repartition_if_few_files,
)

# Credit is stored in fixed point, which allows up to 2**47 tokens per queue.
_FRACTION_BITS = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    end_id: int = 0,
    min_quantum: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Tokenize rows (``doc_id``, ``source``, ``text``) and pack them into windows as segments.

    Returns one row per segment with ``doc_id``, ``copy``, ``source``, ``start`` in the document,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as
    little-endian uint32. Every token is in exactly one segment, and all windows but the last are
    full.

    Proportions are given by ``weights`` and default to each source's share of all tokens, in which
    case no queue is exhausted early. Sources that would get fewer than ``min_quantum`` tokens per
    window are interleaved as whole documents in a shared queue, each staying within one document of
    its quota. Unweighted sources come last and are interleaved the same way, by token share.

    Null text is treated as empty, and null is treated as a regular source. Rows with duplicate or
    null ids are all packed and numbered by ``copy``. Each source is shuffled using ``seed`` and
    emits all first copies before any second copy.
    """
    if (
        window < 1
        or min_quantum <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "window and min_quantum must be positive, and no weight negative"
        )
    tokenized = _tokenize_documents(docs, Encoder(tokenizer_path, end_id))
    queue, source_rates, schedule = _build_queues(
        tokenized, weights, window, min_quantum
    )

    metadata = tokenized.select(
        "row", "doc_id", "source", "digest", "n_tokens", queue.alias("queue")
    )
    numbered = with_exclusive_prefix_sums(
        metadata, ["doc_id"], ["source", "digest", "row"], copy=lit(1)
    )
    shuffled = numbered.withColumn("draw", xxhash64(lit(seed), "doc_id", "copy"))
    queued = with_exclusive_prefix_sums(
        shuffled, ["source"], ["copy", "draw", "doc_id"], before=col("n_tokens")
    )
    if schedule.tokens[0] or schedule.tokens[-1]:
        queued = _interleave_sources(queued, source_rates, seed)
    positions = queued.select("row", struct("queue", "copy", "before"))

    positioned = shuffle_lookup_join(tokenized, col("row"), positions, "place")
    return positioned.select(
        "doc_id", "source", "n_tokens", "ids", "place.*"
    ).mapInArrow(
        partial(_split_into_windows, schedule, window),
        "doc_id long, copy long, source string, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary",
    )


def assemble_windows(
    segments: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, segment ``offsets`` and ``ids``.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "ids")))
    length = col("n_tokens")
    pad_length = when(bit_count(length) == 1, 0).otherwise(window - length).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment))
    return (
        segments.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces"))
        .withColumns({"offsets": col("pieces.offset"), "ids": concat(ids, padding)})
        .drop("pieces")
    )


class _Schedule(NamedTuple):
    """Deficit round-robin schedule, split into phases that each end when a source is exhausted."""

    # Per queue: token count. Per phase: first round, and each queue's starting credit and quantum.
    tokens: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls,
        shared_sources: np.ndarray,
        token_counts: Sequence[int],
        weights: Sequence[float],
        window: int,
    ) -> "_Schedule":
        """Build the schedule, with ``shared_sources`` pooled in queue 0.

        ``shared_sources`` holds (tokens, weight) pairs in the order they are exhausted.
        """
        breakpoints, shared_weights = _pooled_weights(*shared_sources.T)
        token_counts = np.array([breakpoints[-1], *token_counts], np.int64)
        breakpoints = breakpoints << _FRACTION_BITS
        max_credit = token_counts << _FRACTION_BITS
        credit = np.zeros_like(token_counts)
        current_round = 0
        first_rounds, credits, quanta = [], [], []
        while (is_active := credit < max_credit).any():
            n_exhausted = breakpoints[:-1].searchsorted(credit[0], "right")
            shares = is_active * np.array([shared_weights[n_exhausted], *weights])
            shares = shares if shares.any() else is_active
            quantum = np.ceil(
                shares / shares.sum() * (window << _FRACTION_BITS)
            ).astype(np.int64)
            first_rounds.append(current_round)
            credits.append(credit)
            quanta.append(quantum)
            target_credit = np.append(breakpoints[n_exhausted], max_credit[1:])
            n_rounds = (
                -((credit - target_credit)[quantum > 0] // quantum[quantum > 0])
            ).min()
            current_round = current_round + n_rounds
            credit = np.minimum(credit + n_rounds * quantum, max_credit)
        return cls(token_counts, *map(np.array, (first_rounds, credits, quanta)))

    def round_of(self, queue: int, token_index: np.ndarray) -> np.ndarray:
        """Return the round in which ``queue`` emits the token at each ``token_index``."""
        threshold = ((token_index + 1) << _FRACTION_BITS) - 1
        credits = self.credits[:, queue]
        quanta = self.quanta[:, queue]
        phase = credits.searchsorted(threshold, "right") - 1
        return self.first_rounds[phase] + (threshold - credits[phase]) // quanta[phase]

    def served(self, queues: range, rounds: np.ndarray) -> np.ndarray:
        """Return the total number of tokens emitted by ``queues`` before each round."""
        phase = self.first_rounds.searchsorted(rounds, "right") - 1
        elapsed = rounds - self.first_rounds[phase]
        total = np.zeros_like(rounds)
        for queue in queues:
            credit = (
                self.credits[:, queue][phase] + elapsed * self.quanta[:, queue][phase]
            )
            total += np.minimum(credit >> _FRACTION_BITS, self.tokens[queue])
        return total

    def turns(
        self, queue: int, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each turn's start and end offsets in the queue, and its start in the output."""
        current = range(queue, queue + 1)
        preceding = range(queue)
        remaining = range(queue, len(self.tokens))
        output_starts = self.served(preceding, rounds + 1) + self.served(
            remaining, rounds
        )
        return (
            self.served(current, rounds),
            self.served(current, rounds + 1),
            output_starts,
        )


def _pooled_weights(
    token_counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared queue's token breakpoints and its weight up to each. The last weight is 0."""
    shared_weights = np.append(weights[::-1].cumsum()[::-1], 0)
    breakpoints = np.append(
        token_counts.cumsum() + token_counts / weights * shared_weights[1:],
        token_counts.sum(),
    )
    return (
        np.maximum.accumulate(breakpoints.clip(max=breakpoints[-1])).astype(np.int64),
        shared_weights,
    )


def _tokenize_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize the documents and persist them to Parquet, each with a unique ``row`` id."""

    def encode(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            columns = [
                batch["doc_id"],
                batch["source"],
                np.diff(offsets),
                binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "source", "n_tokens", "ids"])

    tokenized = (
        repartition_if_few_files(
            docs.select(
                col("doc_id").cast("long"), col("source").cast("string"), "text"
            )
        )
        .mapInArrow(encode, "doc_id long, source string, n_tokens long, ids binary")
        .withColumns({"row": monotonically_increasing_id(), "digest": xxhash64("ids")})
    )
    folder = new_work_folder(docs.sparkSession, "tokens")
    with small_arrow_batches(docs.sparkSession):
        tokenized.write.option("parquet.enable.dictionary", "false").parquet(folder)
    return docs.sparkSession.read.schema(tokenized.schema).parquet(folder)


def _build_queues(
    tokenized: DataFrame,
    weights: Mapping[str | None, float] | None,
    window: int,
    min_quantum: float,
) -> tuple[Column, DataFrame, _Schedule]:
    """Return each row's queue index, each source's rate within its queue, and the schedule.

    Small sources share the first queue, and unweighted sources share the last.
    """
    weight = col("tokens").cast("double")
    if weights is not None:
        weight = get(
            lit([0.0, *map(float, weights.values())]), _source_index(list(weights))
        )
    sources = tokenized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    sources, totals = materialize_with_metrics(
        sources.withColumn("weight", weight),
        weight=zeroifnull(F.sum("weight")),
        unweighted=zeroifnull(F.sum(when(col("weight") == 0, col("tokens")))),
    )
    is_large = (col("weight") > 0) & (
        col("weight") * window >= min_quantum * totals["weight"]
    )
    # Safe to collect: there are at most window / min_quantum large sources.
    large_sources = sources.filter(is_large).collect()
    large_sources.sort(key=lambda row: (row.source is None, row.source))
    # Group sources that are exhausted together, leaving one row in total or one per given weight.
    small_sources = sources.filter(~is_large & (col("weight") > 0))
    small_sources = small_sources.groupBy(expr("tokens / weight")).agg(
        F.sum("tokens"), F.sum("weight")
    )
    shared_sources = np.array(
        [row[1:] for row in sorted(small_sources.collect())], float
    ).reshape(-1, 2)
    token_counts = [*(row.tokens for row in large_sources), totals["unweighted"]]
    schedule = _Schedule.plan(
        shared_sources,
        token_counts,
        [*(row.weight for row in large_sources), 0],
        window,
    )

    queue = _source_index([row.source for row in large_sources])
    if weights is not None:
        queue = when(weight > 0, queue).otherwise(len(large_sources) + 1)
    return (
        queue,
        sources.selectExpr("struct(source)", "IF(weight > 0, weight, tokens)"),
        schedule,
    )


def _interleave_sources(df: DataFrame, source_rates: DataFrame, seed: int) -> DataFrame:
    """Convert ``before`` from a token offset within the source to an offset within the queue.

    A document is due once its source has accrued credit for all earlier documents plus a fraction
    of this one. The fraction is a per-source jitter; without it, all sources with few documents
    would be due at the same times.
    """
    jitter = shiftrightunsigned(xxhash64(lit(seed), "source"), 12) / 2**52
    due_time = (col("before") + jitter * col("n_tokens")) / col("pace")
    scheduled = lookup_join(df, struct("source"), source_rates, "pace").withColumn(
        "due", due_time
    )
    scheduled = scheduled.selectExpr(
        "row", "queue", "copy", "n_tokens", "due", "source", "before AS own"
    )
    return with_exclusive_prefix_sums(
        scheduled, ["queue"], ["due", "source", "own"], before=col("n_tokens")
    )


def _source_index(sources: Sequence[str | None]) -> Column:
    """Return the 1-based index of each row's source in ``sources``, or 0 if it is not listed."""
    source_array = array(*(array(lit(source)) for source in sources)).cast(
        "array<array<string>>"
    )
    return array_position(source_array, array("source")).cast("int")


def _split_into_windows(schedule: _Schedule, window: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "ids"):
        queues = batch["queue"].to_numpy()
        yield pa.concat_batches(
            _split_queue_into_windows(
                schedule, window, int(queue), batch.filter(queues == queue)
            )
            for queue in np.unique(queues)
        )


def _split_queue_into_windows(
    schedule: _Schedule, window: int, queue: int, docs: pa.RecordBatch
):
    """Split a batch of documents from one queue into window segments."""
    doc_starts = docs["before"].to_numpy()
    sizes = docs["n_tokens"].to_numpy()
    first_round = schedule.round_of(queue, doc_starts)
    last_round = schedule.round_of(queue, doc_starts + sizes - 1)
    doc_idx = np.repeat(np.arange(len(docs)), last_round - first_round + 1)
    turn_starts, turn_ends, out_starts = schedule.turns(
        queue, concat_ranges(first_round, last_round - first_round + 1)
    )
    starts = np.maximum(turn_starts, doc_starts[doc_idx])
    lengths = np.minimum(turn_ends, (doc_starts + sizes)[doc_idx]) - starts
    out_starts += starts - turn_starts
    doc_idx, out_starts, lengths = (
        column[lengths > 0] for column in (doc_idx, out_starts, lengths)
    )

    # Merge a document's contiguous turns into runs, then split the runs at window boundaries.
    is_new_run = (np.diff(doc_idx) != 0) | (np.diff(out_starts) != lengths[:-1])
    run_idx = np.flatnonzero(np.concatenate([[True], is_new_run]))
    doc_idx, out_starts, out_ends = (
        doc_idx[run_idx],
        out_starts[run_idx],
        out_starts[run_idx] + np.add.reduceat(lengths, run_idx),
    )
    n_windows = (out_ends - 1) // window - out_starts // window + 1
    sequence_ids = concat_ranges(out_starts // window, n_windows)
    doc_idx, out_starts, out_ends = (
        np.repeat(column, n_windows) for column in (doc_idx, out_starts, out_ends)
    )
    out_starts = np.maximum(out_starts, sequence_ids * window)
    lengths = np.minimum(out_ends, (sequence_ids + 1) * window) - out_starts

    data = flat_bytes(docs["ids"])[0]
    offsets = sizes_to_offsets(lengths)
    ids = data.view(f"<u{len(data) // offsets[-1]}").astype("<u4")
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_idx) for name in ("doc_id", "copy", "source")},
            "start": offsets[:-1] - sizes_to_offsets(sizes)[doc_idx],
            "length": lengths,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_ids,
            "offset": out_starts % window,
            "ids": binary_array(ids, offsets),
        }
    )
