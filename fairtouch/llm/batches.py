"""Arrow and numpy helpers for code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Work on text takes some 30 times its size in temporary arrays.
_BATCH_BYTES = 2 * 2**20


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The starts of consecutive items of these sizes, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, one after the other."""
    edges = sizes_to_offsets(sizes)
    return np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])


def slice_by_size(sizes: np.ndarray, about: int) -> Iterator[slice]:
    """Cut items into consecutive slices of ``about`` this total size. No item is split."""
    cuts = run_starts(sizes_to_offsets(sizes)[:-1] // about).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(sizes)]))


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Slices of a string or binary array that are small enough to be worked on at once."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    total = int(sizes.sum())
    return slice_by_size(sizes, total // max(round(total / _BATCH_BYTES), 1) + 1)


def split_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Cut a task's batches by the size of their string or binary ``column``."""
    # Workers outlive tasks, and would hold on to the peaks of numpy's and of Arrow's allocator.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pool.release_unused()
    return (batch[part] for batch in batches for part in slice_by_bytes(batch[column]))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Recut batches that are sorted by ``key`` so that no key is split. Groups must be bounded."""
    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        last_group = int(run_starts(held[key].to_numpy())[-1])
        if last_group:
            yield held[:last_group]
            held = held[last_group:]
    if held is not None:
        yield held


def for_each_group(
    work: Callable[[Batches], Batches], key: str, batches: Batches
) -> Batches:
    """Run ``work`` on the rows of one key after the other, given batches sorted by ``key``."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*run_starts(batch[key].to_numpy()).tolist(), len(batch)]
        )
    )
    for _, group in groupby(runs, lambda run: run[key][0].as_py()):
        yield from work(group)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and the boundaries of its values. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def binary_array(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two neighbouring ``edges``."""
    offsets = (edges * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, edges: np.ndarray) -> pa.Array:
    """One list for each stretch of ``values`` between two neighbouring ``edges``."""
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values)


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of numbers as rows, cut or filled up with zeros to ``width`` or to the longest."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    used = np.minimum(lengths, width)
    rows = np.zeros((len(vectors), width), values.dtype)
    rows[np.arange(width) < used[:, None]] = values[
        concat_ranges(sizes_to_offsets(lengths)[:-1], used)
    ]
    return rows
