"""Token ids stored as Parquet list columns, laid out for efficient random access during training.

``tokens/`` has one file per shard and one row per document, globally sorted by ``doc_id``. Small row groups
and page indexes let a filter on ``doc_id`` or position skip nearly all token id pages, and the other columns
can be read without scanning them. ``shards/`` records each shard's start offset in the global token stream.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtide.llm.arrays import limit_batch_bytes, to_list_array, lengths_to_offsets
from tagtide.llm.columns import document_id, sanitized_text
from tagtide.llm.pieces import PieceEncoder, broadcast_vocabulary
from tagtide.llm.workers import Batches, map_batches
from tagtide.operators.lookup import Lookup
from tagtide.sources.filesystem import Location
from tagtide.sources.scratch import shuffles_released

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long, longest long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet storage settings. Dictionary encoding suits most vocabularies; delta encoding suits increasing ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        """Return Spark's Parquet writer options. The v2 writer uses delta encoding when the dictionary is disabled."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": "true",
                "delta": "false",
            }[self.encoding],
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    model = config["model"]
    customizations = [
        pre_tokenizer.get("add_prefix_space"),
        config.get("normalizer"),
        *(
            model.get(option)
            for option in (
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(not token["special"] for token in config.get("added_tokens", ())),
    ]
    return uses_default_split and model.get("type") == "BPE" and not any(customizations)


@lru_cache(maxsize=1)
def _get_encoder(
    tokenizer_file: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes texts to token ids and offsets, cached per Python worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [ids for text in texts.to_pylist() for ids in encode([text])]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    if not _is_plain_byte_level(json.loads(tokenizer_file)):
        return encode_full_texts
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return PieceEncoder(encode, token_lengths)


class TokenStore:
    """A directory that stores a tokenized corpus as one contiguous stream of documents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._tokens, self._shards = (
            str(Location(spark, path) / name) for name in ("tokens", "shards")
        )

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        eos_id: int = 0,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize the texts with a Hugging Face ``tokenizers`` file and store each one followed by ``eos_id``.

        A null or empty text is stored as just that id, and special token strings are treated as ordinary text.
        Rows with duplicate ids are all stored, ordered by text hash, and null ids sort last. Fails if the store
        already exists.
        """
        vocabulary = broadcast_vocabulary(
            self._spark, tokenizer_path, DEFAULT_TOKENIZER
        )

        def encode_shard(batches: Batches) -> Batches:
            tokens_written = 0
            for batch in limit_batch_bytes(batches):
                ids, offsets = _get_encoder(vocabulary.value)(batch["text"])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                metadata = {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": tokens_written + offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        **metadata,
                        "n_tokens": np.diff(offsets),
                        "ids": to_list_array(ids, offsets),
                    }
                )
                tokens_written += offsets[-1]

        # The last sort key is only there so that any number of identical rows can be split across shards.
        texts = docs.select(
            document_id(),
            sanitized_text().alias("text"),
            F.spark_partition_id().alias("origin"),
        )
        ordered = texts.orderBy(
            F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
        )
        sharded = ordered.select(
            "doc_id", "text", F.spark_partition_id().alias("shard")
        )
        with shuffles_released(self._spark):
            encoded = map_batches(sharded, encode_shard, _TOKENS_SCHEMA)
            encoded.write.options(**layout.writer_options()).parquet(self._tokens)

        size_aggs = [
            F.sum("n_tokens").alias("shard_tokens"),
            F.max("n_tokens").alias("longest"),
        ]
        start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        self._rows().groupBy("shard").agg(*size_aggs).withColumn(
            "shard_start", start
        ).write.parquet(self._shards)
        return self

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).parquet(self._tokens)

    def _shard_table(self) -> DataFrame:
        return self._spark.read.schema(_SHARDS_SCHEMA).parquet(self._shards)

    def _placed(self, rows: DataFrame) -> DataFrame:
        start = (F.col("shard_start") + F.col("offset")).alias("start")
        joined = Lookup.measure(self._shard_table(), "shard").attach(
            rows, "shard_start"
        )
        return joined.select("doc_id", start, "n_tokens", "ids")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its global ``start``, ``n_tokens`` and ``ids``. ``doc_id`` filters skip pages."""
        return self._placed(self._rows())

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions ``[start, stop)``, as rows of ``documents`` clipped to that range."""
        shard_start = F.col("shard_start")
        shards = self._shard_table().filter(
            (shard_start < stop) & (shard_start + F.col("shard_tokens") > start)
        )
        shard_info = F.struct("shard", "shard_start", "longest")
        first, last = shards.agg(F.min(shard_info), F.max(shard_info)).first()
        if first is None:
            return self.documents().filter(F.lit(False))
        shard_id, offset = F.col("shard"), F.col("offset")
        above_lower = (shard_id > first.shard) | (
            offset > start - first.shard_start - first.longest
        )
        below_upper = (shard_id < last.shard) | (offset < stop - last.shard_start)
        candidates = self._rows().filter(
            shard_id.between(first.shard, last.shard) & above_lower & below_upper
        )

        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        overlapping = self._placed(candidates).filter(length > 0)
        return overlapping.select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )
