"""Batched byte-level BPE encoding that encodes each distinct word only once.

The standard byte-level BPE pre-tokenization pattern never merges a word with the preceding whitespace (apart from
a single space) or with the following punctuation. Texts can therefore be split at these boundaries and the pieces
encoded independently without changing any token ids.
"""

import os
import posixpath
from collections.abc import Callable, Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tagtide.llm.arrays import (
    to_binary_array,
    combine_hashes,
    flatten_bytes,
    lengths_to_offsets,
    mix64,
)
from tagtide.sources.filesystem import Location

# Pre-tokenization regex used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each cache slot holds a 16-byte key (the piece and its length) and up to eight token ids.
_SLOT_BITS = 21
_KEY_BYTES = 16
_SLOT_IDS = 8
_PIECES_PER_CALL = 256
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# UTF-8 lead bytes that cannot start whitespace. Non-ASCII whitespace always starts with one of the four excluded bytes.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [
        0x20 < byte < 0x7F or (byte >= 0xC2 and byte not in b"\xc2\xe1\xe2\xe3")
        for byte in range(256)
    ]
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a vocabulary file from any path Spark can read, defaulting to a local file in ``TOKENIZER_DIR``."""
    if path is None:
        path = posixpath.join(
            f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}", default_name
        )
    return spark.sparkContext.broadcast(Location(spark, path).read_text())


def _find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the split offsets: at text boundaries, at whitespace before a word, and at punctuation after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    candidates = np.flatnonzero(data[:-1] < ord("A"))
    candidate_bytes = data[candidates]
    before_word = (
        _IS_NON_SPACE_LEAD_BYTE[data[candidates + 1]] & ~is_boundary[candidates + 1]
    )
    after_letter = _IS_ASCII_LETTER[data[candidates - 1]]
    is_boundary[
        candidates[
            after_letter
            | (
                before_word
                & ((candidate_bytes == ord(" ")) | (candidate_bytes == ord("\n")))
            )
        ]
    ] = True
    is_boundary[candidates[before_word & (candidate_bytes == ord("\n"))] + 1] = True
    return np.flatnonzero(is_boundary)


class PieceEncoder:
    """Wraps a string encoding function with a fixed-size cache of token ids for short pieces.

    The cache is direct-mapped and each slot stores the full piece, so hash collisions cannot cause false hits.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        token_bytes: np.ndarray,
    ) -> None:
        self._encode = encode
        self._token_bytes = token_bytes
        # Store ids as id + 1, reserving 0 for slot padding.
        self._id_type = np.min_scalar_type(len(token_bytes))
        self._slots = np.zeros(
            (2**_SLOT_BITS, (_KEY_BYTES + _SLOT_IDS * self._id_type.itemsize) // 8),
            np.uint64,
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece counts. Pieces are concatenated where safe, then separated by byte length."""
        data, offsets = flatten_bytes(pieces)
        starts = offsets[:-1]
        second_bytes = np.append(data, np.uint8(0))[starts + 1]
        joins_previous = (
            (np.diff(offsets) > 1)
            & (data[starts] == ord(" "))
            & _IS_NON_SPACE_LEAD_BYTE[second_bytes]
        )
        joins_previous[::_PIECES_PER_CALL] = False
        buffer = data.tobytes()
        strings = [
            buffer[start:stop].decode()
            for start, stop in pairwise(
                [*starts[~joins_previous].tolist(), len(buffer)]
            )
        ]
        ids = np.fromiter(chain.from_iterable(self._encode(strings)), np.int32)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, packed as bytes. Encode misses and cache those that fit."""
        data, offsets = flatten_bytes(pieces)
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
            offsets[:-1]
        ]
        keys *= np.arange(_KEY_BYTES) < lengths[:, None]
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        slot_indices = (
            mix64(combine_hashes(mix64(keys[:, 0]), keys[:, 1])) >> (64 - _SLOT_BITS)
        ).view(np.int64)
        slots = self._slots.take(slot_indices, axis=0)
        is_hit = (slots[:, 0] == keys[:, 0]) & (slots[:, 1] == keys[:, 1])
        cached_ids = np.ascontiguousarray(slots[is_hit, 2:]).view(self._id_type)

        misses = np.flatnonzero(~is_hit)
        new_ids, new_counts = self._encode_pieces(pieces.take(misses))
        is_cacheable = (lengths[misses] < _KEY_BYTES) & (new_counts <= _SLOT_IDS)
        entries = np.zeros((np.count_nonzero(is_cacheable), _SLOT_IDS), self._id_type)
        entries[np.arange(_SLOT_IDS) < new_counts[is_cacheable, None]] = (
            new_ids[np.repeat(is_cacheable, new_counts)] + 1
        )
        self._slots[slot_indices[misses[is_cacheable]]] = np.hstack(
            [keys[misses[is_cacheable]], entries.view(np.uint64)]
        )

        ids = np.concatenate([cached_ids[cached_ids > 0].astype(np.int32) - 1, new_ids])
        byte_offsets = (
            lengths_to_offsets(
                np.concatenate([np.count_nonzero(cached_ids, axis=1), new_counts])
            )
            * ids.itemsize
        )
        input_order = (
            np.where(is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit))
            - 1
        )
        return to_binary_array(ids.view(np.uint8), byte_offsets).take(input_order)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return their concatenated token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        piece_starts = _find_piece_starts(data, offsets)
        pieces = to_binary_array(data, piece_starts).dictionary_encode()
        id_bytes, byte_offsets = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(piece_starts, offsets)] // 4,
        )
