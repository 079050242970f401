"""Vectorized tokenization and word hashing for text batches, with no Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from fairtouch.llm.batches import flat_bytes, run_starts

# Words are delimited by ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLE_1 = 0xBF58476D1CE4E5B9
_SCRAMBLE_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def word_count(text: Column) -> Column:
    """Return a Spark expression for the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")), lit(0)).cast(
        "long"
    )


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit integers."""
    mixed = left * np.uint64(_GOLDEN) + right
    for shift, multiplier in ((30, _SCRAMBLE_1), (27, _SCRAMBLE_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | in_range(data, 0x09, 0x0D)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are uppercase or lowercase ASCII letters."""
    return in_range(data | 0x20, ord("a"), ord("z"))


def in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
    return data - np.uint8(low) <= high - low


class Words(NamedTuple):
    """Spans of UTF-8 bytes in a batch of texts. Each span is typically a word."""

    data: np.ndarray
    text_edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text i contains the words in the index range [word_edges[i], word_edges[i + 1]).
    word_edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace."""
        data, offsets = flat_bytes(texts)
        return cls.runs(data, offsets, ~is_whitespace(data))

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Split the texts into lowercase alphanumeric tokens."""
        data, offsets = flat_bytes(pc.utf8_lower(texts))
        token_mask = (
            is_ascii_letter(data) | in_range(data, ord("0"), ord("9")) | (data >= 0x80)
        )
        # Exclude characters with these UTF-8 lead bytes: punctuation, spaces and symbols.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
            token_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return cls.runs(data, offsets, token_mask)

    @classmethod
    def runs(
        cls, data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
    ) -> "Words":
        """Find contiguous runs of bytes selected by ``token_mask``, split at text boundaries."""
        continues_run = np.zeros(len(data) + 1, bool)
        continues_run[1:-1] = token_mask[:-1] & token_mask[1:]
        continues_run[offsets] = False
        starts = np.flatnonzero(token_mask & ~continues_run[:-1])
        ends = np.flatnonzero(token_mask & ~continues_run[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.word_edges)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.word_edges) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches and processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine(lengths.astype(np.uint64), first_chunk)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = combine(hashes[pending], chunk)
            pending = pending[bytes_left > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[self.starts[index] : self.ends[index]]
            )
        return hashes

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and word hashes, deduplicated within each text."""
        text_indices, hashes = self.texts(), self.hashes()
        keys = combine(text_indices.astype(np.uint64), hashes)
        order = np.argsort(keys)
        unique_indices = order[run_starts(keys[order])]
        return text_indices[unique_indices], hashes[unique_indices]
