"""Turning batches of texts into token ids with a tokenizer file of the ``tokenizers`` library."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from fairtouch.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flat_bytes,
    concat_ranges,
)
from fairtouch.llm.words import in_range, is_ascii_letter, is_whitespace

_REMEMBERED_PIECES = 1_000_000
_MAX_CACHE_BYTES = 32 * 2**20
_PIECES_PER_CALL = 256
# These follow letters inside special tokens such as <|endoftext|>, which must not be cut.
_TOKEN_MARKS = b"|>]_"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens, and ends each with ``end_id``.

    Every task gets a copy of the encoder, so executors needn't see the tokenizer's file.

    A byte-level BPE tokenizer never merges across words. With such a one, texts are cut into
    pieces at word borders and the library encodes each distinct piece once, which gives the same
    ids several times faster. Any other tokenizer gets the whole texts.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._by_piece = _splits_at_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 2**16 else "<u4"
        )
        # In a byte-level vocabulary every character stands for one byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the boundaries of the texts. Null is empty."""
        if self._by_piece:
            ids, edges = self._encode_pieces(texts)
        else:
            ids, edges = self._encode_whole(texts.fill_null("").to_pylist())
        return np.insert(ids, edges[1:], self._end_id), edges + np.arange(len(edges))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), self.dtype), sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_edges = flat_bytes(texts)
        is_cut = _find_safe_split_points(data)
        is_cut[text_edges] = True
        cuts = np.flatnonzero(is_cut)
        pieces = binary_array(data, cuts).dictionary_encode()
        slots = self._slots_of(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._edges[slots]
        sizes = self._edges[slots + 1] - starts
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[cuts.searchsorted(text_edges)],
        )

    def _slots_of(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of these distinct pieces are remembered, after encoding the new ones."""
        if (
            len(self._pieces) > _REMEMBERED_PIECES
            or self._pieces.nbytes > _MAX_CACHE_BYTES
        ):
            self._forget()
        found = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        slots = np.full(len(pieces), -1)
        slots[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = np.flatnonzero(slots < 0)
        slots[new] = len(self._pieces) + np.arange(len(new))
        self._remember(pieces.take(new))
        return slots

    def _remember(self, pieces: pa.Array) -> None:
        """Encode pieces. Neighbours that are sure to split apart again share a call."""
        data, edges = flat_bytes(pieces)
        ends_call = ~_find_safe_split_points(data)[edges]
        ends_call[::_PIECES_PER_CALL] = ends_call[-1] = True
        texts = binary_array(data, edges[ends_call]).cast(pa.string())
        ids, _ = self._encode_whole(texts.to_pylist())
        id_edges = sizes_to_offsets(self._token_bytes[ids]).searchsorted(edges[1:])
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._edges = np.concatenate([self._edges, len(self._ids) + id_edges])
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._edges = np.empty(0, self.dtype), np.zeros(1, np.int64)


def _splits_at_words(settings: dict) -> bool:
    """Whether the tokenizer begins a new token at each of the :func:`_sure_cuts`."""

    def stays_whole(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        reaches_out = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            _is_visible(content).all()
            and not reaches_out
            and not _find_safe_split_points(content).any()
        )

    splitter = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        all(map(stays_whole, settings.get("added_tokens", [])))
        and not settings.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Before which bytes the byte-level split pattern cuts, whatever stands further away."""
    visible = _is_visible(data)
    letter = is_ascii_letter(data)
    ends_word = (
        visible
        & ~letter
        & np.logical_and.reduce([data != mark for mark in _TOKEN_MARKS])
    )
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = visible[:-1] & is_whitespace(data[1:]) | letter[:-1] & ends_word[1:]
    # Of the characters beyond ASCII, only some that begin with C2, E1, E2 or E3 are white space.
    opens_word = visible | (data > 0xC2) & ~in_range(data, 0xE1, 0xE3)
    cuts[: len(data[1:])] |= (data[:-1] == 0x20) & opens_word[1:]
    return cuts


def _is_visible(data: np.ndarray) -> np.ndarray:
    return in_range(data, 0x21, 0x7E)
