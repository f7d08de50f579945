"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

SentencePiece merges the highest-scoring adjacent pair, breaking ties leftmost first. A model that maps each
byte to a character, scores each token by its negative rank and disables normalisation therefore reproduces the
merge order of the ranks exactly. The model is serialised directly from the vocabulary, without training.
"""

import base64
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.arrays import (
    to_binary_array,
    limit_batch_bytes,
    flatten_bytes,
    flatten_lists,
    to_list_array,
)
from tagtide.llm.columns import document_id, sanitized_text
from tagtide.llm.pieces import SPLIT_PATTERN, PieceEncoder, broadcast_vocabulary
from tagtide.llm.workers import Batches, map_batches

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Byte b maps to the character U+0100 + b; none of these characters is special to SentencePiece.
_TO_SYMBOLS = [chr(0x100 + byte) for byte in range(256)]
_FROM_SYMBOLS = {0x100 + byte: byte for byte in range(256)}

# Field numbers and enum values from SentencePiece's protobuf model schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _bytes_to_symbols(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_SYMBOLS)


def parse_ranks(text: str) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a base64-encoded token and its rank, which is also the token id."""
    lines = (line.split() for line in text.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks.pop(b"", None)
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model with the tokens in input order, followed by the required unknown piece."""
    pieces = [
        _encode_field(_PIECE_TEXT, _bytes_to_symbols(token).encode())
        + _encode_field(_PIECE_SCORE, -float(rank))
        for token, rank in ranks.items()
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>")
        + _encode_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_flags = (
        _encode_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACE, _ESCAPE_WHITESPACE)
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _BPE_MODEL))
        + _encode_field(
            _MODEL_NORMALIZER,
            _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(disabled_flags),
        )
    )


class ByteBpe:
    """Batch encoder and decoder for one vocabulary. ``encode`` returns flattened token ids and per-text offsets."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=serialise_model(ranks)
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._ranks = ranks
        self._rank_of_piece = list(ranks.values())
        tokens = [None] * (max(ranks.values()) + 1)
        for piece_id, rank in enumerate(self._rank_of_piece):
            tokens[rank] = (
                self._model.id_to_piece(piece_id)
                .translate(_FROM_SYMBOLS)
                .encode("latin-1")
            )
        self._tokens = pa.array(tokens, pa.large_binary())
        self.encode = PieceEncoder(
            self._encode_pre_tokens, np.diff(flatten_bytes(self._tokens)[1])
        )

    def _encode_pre_tokens(self, strings: list[str]) -> list[list[int]]:
        pre_tokens = [
            match.encode() for string in strings for match in self._split(string)
        ]
        piece_ids = self._model.encode(
            [_bytes_to_symbols(pre_token) for pre_token in pre_tokens], num_threads=1
        )
        # A pre-token found in the vocabulary maps directly to that token, even if no merge sequence produces it.
        return [
            (
                [self._ranks[pre_token]]
                if pre_token in self._ranks
                else [self._rank_of_piece[piece] for piece in pieces]
            )
            for pre_token, pieces in zip(pre_tokens, piece_ids)
        ]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids, delimited by ``offsets``, to bytes."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        data, byte_offsets = flatten_bytes(tokens)
        return to_binary_array(data, byte_offsets[offsets])


@lru_cache(maxsize=1)
def _get_codec(rank_file: str) -> ByteBpe:
    """Return the codec, cached per Python worker so that it is reused across tasks."""
    return ByteBpe(parse_ranks(rank_file))


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids``, empty for null or empty text. There are no special tokens."""
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path, DEFAULT_RANKS)

    def encode_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            ids = to_list_array(*_get_codec(ranks.value).encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return map_batches(
        docs.select(document_id(), sanitized_text().alias("text")),
        encode_batches,
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with the ``decoded`` bytes of its ``ids``, which may end mid-character.

    Null arrays and null ids decode to no bytes. An out-of-vocabulary id fails the job.
    """
    ranks = broadcast_vocabulary(encoded_df.sparkSession, ranks_path, DEFAULT_RANKS)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded = _get_codec(ranks.value).decode(*flatten_lists(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = F.array_compact(F.col("ids").cast("array<int>")).alias("ids")
    return map_batches(
        encoded_df.select(document_id(), ids),
        decode_batches,
        "doc_id long, decoded binary",
    )


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode in a single pass, for verifying that a vocabulary is lossless on a corpus.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` as little-endian 32-bit integers, and the bytes
    ``decoded`` from them. Both binary columns are empty for null or empty text.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path, DEFAULT_RANKS)

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            codec = _get_codec(ranks.value)
            ids, offsets = codec.encode(batch["text"])
            packed_ids = to_binary_array(ids.astype("<u4").view(np.uint8), offsets * 4)
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                packed_ids,
                codec.decode(ids, offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "packed_ids", "decoded"]
            )

    texts = docs.select(document_id(), sanitized_text().alias("text"))
    return map_batches(
        texts,
        round_trip_batches,
        "doc_id long, n_tokens long, packed_ids binary, decoded binary",
    )
