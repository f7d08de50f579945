"""Compute corpus-wide n-gram counts and return them to the texts that contain those n-grams.

A table of all n-grams is too large to broadcast, and joining one row per occurrence to it shuffles many times
the corpus size. Instead, deduplicated texts are partitioned into blocks of a few megabytes. Each block sends its
distinct n-grams, as packets of sorted fingerprints, to the shards that own them. A shard sums the counts and
responds to each block with only the totals, in request order. This limits skew: even the most frequent n-gram
costs its shard one entry per block. When that is still too much, relays pre-aggregate the packets of several
blocks into one request (tree aggregation). Blocks, relays and shards therefore grow in number, not in size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from tagtide.llm.columns import document_id, text_fingerprint, sanitized_text
from tagtide.llm.workers import prepare_workers
from tagtide.operators.lookup import find_hot_keys, get_shuffle_partitions
from tagtide.sources.scratch import materialize, materialize_with

BLOCK_BYTES = 4 * 1024 * 1024

_MIN_BLOCK_BYTES = 256 * 1024
_ROW_BYTES = 64
# Maximum fan-in of a shard or relay, roughly equal to its typical number of entries.
_MOST_SENDERS = 2**20
# Packets that cover less text than this are too small to be worth compressing individually.
_COMPRESSED_PACKET_TEXT_BYTES = 512

_REQUEST_SCHEMA = "shard int, block int, fingerprints binary, counts binary"
_RESPONSE_SCHEMA = "block int, shard int, totals binary, kinds long, total long"

# Returns the sorted 64-bit hashes of a block's n-grams and their counts within the block.
CountFunction = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _PacketCodec:
    """Serializes segments of 64-bit integers into binary packets for the shuffle.

    Long segments are split into byte planes and ``compressed``, so unused bytes take almost no space. With very
    many shards the segments are short, so they are stored raw and rely on Spark's own compression.
    """

    compressed: bool

    def pack(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        planes = values.view(np.uint8).reshape(-1, 8)
        if not self.compressed:
            return to_binary_array(planes.ravel(), offsets * 8)
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(
            [compress(planes[a:b].T.tobytes()) for a, b in pairwise(offsets.tolist())],
            pa.binary(),
        )

    def unpack(self, packets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        if not (self.compressed and len(packets)):
            data, offsets = flatten_bytes(packets.combine_chunks())
            return data.view(np.int64), offsets // 8
        decompress = zstandard.ZstdDecompressor().decompress
        parts = [
            np.frombuffer(decompress(packet), np.uint8).reshape(8, -1).T.ravel()
            for packet in packets.to_pylist()
        ]
        return np.concatenate(parts).view(np.int64), lengths_to_offsets(
            [len(part) // 8 for part in parts]
        )


class _ShardAggregate:
    """Aggregates requests for one shard into sorted distinct ``fingerprints`` and their count ``sums``."""

    def __init__(self, requests: pa.Table, codec: _PacketCodec) -> None:
        self._requests, self._packets = requests, codec
        deltas, self._offsets = codec.unpack(requests["fingerprints"])
        prefix_sums = lengths_to_offsets(deltas)
        requested = prefix_sums[1:] - np.repeat(
            prefix_sums[self._offsets[:-1]], np.diff(self._offsets)
        )
        self._order = np.argsort(requested, kind="stable")
        self._starts = np.flatnonzero(run_start_mask(requested[self._order]))
        self.fingerprints = requested[self._order[self._starts]]
        self.sums = np.add.reduceat(
            codec.unpack(requests["counts"])[0][self._order], self._starts
        )

    def answer(self) -> pa.Table:
        """Return each sender's totals. Runs on the shard, which has the requests of all senders."""
        marked_counts = self.sums[self.fingerprints & 1 == 1]
        return self._replies(
            self.sums, np.count_nonzero(marked_counts), marked_counts.sum()
        )

    def forward(self) -> pa.Table:
        """Combine the requests of a relay's senders into a single upstream request."""
        offsets = np.array([0, len(self.sums)])
        return pa.table(
            {
                "shard": self._requests["shard"][:1],
                "block": self._requests["relay"][:1],
                "fingerprints": self._packets.pack(
                    np.diff(self.fingerprints, prepend=0), offsets
                ),
                "counts": self._packets.pack(self.sums, offsets),
            }
        )

    def pass_back(self, response: pa.Table) -> pa.Table:
        """Split the response to a relay's combined request into one response per sender."""
        totals = self._packets.unpack(response["totals"])[0]
        return self._replies(
            totals, response["kinds"][0].as_py(), response["total"][0].as_py()
        )

    def _replies(
        self, totals: np.ndarray, marked_distinct: int, marked_total: int
    ) -> pa.Table:
        """Build one row per sender, with totals in request order. Only the first row has the marked n-gram stats."""
        ordered_totals = np.empty(len(self._order), np.int64)
        ordered_totals[self._order] = np.repeat(
            totals, np.diff(self._starts, append=len(self._order))
        )
        stats = np.zeros((2, len(self._requests)), np.int64)
        stats[:, 0] = marked_distinct, marked_total
        sender_columns = self._requests.select(["block", "shard"]).columns
        columns = [
            *sender_columns,
            self._packets.pack(ordered_totals, self._offsets),
            *stats,
        ]
        return pa.table(columns, names=["block", "shard", "totals", "kinds", "total"])


@dataclass(frozen=True)
class CorpusCounts:
    """Materialized shard responses, plus the number of marked n-grams with a nonzero count and their total count."""

    answers: DataFrame
    marked_kinds: int
    marked_total: int


@dataclass(frozen=True)
class TextBlocks:
    """The deduplicated texts of a corpus, partitioned into blocks.

    ``members`` has one row per document: ``doc_id``, the ``key`` of its text and its ``weight``. ``texts`` has
    one row per distinct text: ``block``, ``key``, ``text``, the number of ``copies``, their summed ``weight``
    and their lowest document id, ``first_id``.
    """

    members: DataFrame
    texts: DataFrame
    shard_bits: int
    packets: _PacketCodec
    tasks: int

    @classmethod
    def of(
        cls, docs: DataFrame, weight: Column, block_bytes: int = BLOCK_BYTES
    ) -> "TextBlocks":
        """Deduplicate texts and partition them by content hash. Hot keys are pre-aggregated to avoid skew."""
        spark = docs.sparkSession
        prepare_workers(spark)
        df = docs.select(
            document_id(),
            sanitized_text().alias("text"),
            weight.cast("long").alias("weight"),
        )
        df = df.withColumn("key", text_fingerprint(F.col("text")))
        sizes_df = df.withColumn(
            "bytes", F.octet_length("text").cast("long") + _ROW_BYTES
        ).drop("text")
        members, size = materialize_with(sizes_df, F.coalesce(F.sum("bytes"), F.lit(0)))
        num_blocks = max(
            1,
            -(-size // block_bytes),
            min(get_shuffle_partitions(spark), size // _MIN_BLOCK_BYTES),
        )

        def deduplicate(texts_df: DataFrame) -> DataFrame:
            sum_aggs = [F.sum(name).alias(name) for name in ("copies", "weight")]
            representative_aggs = [
                F.any_value("text").alias("text"),
                F.min("first_id").alias("first_id"),
            ]
            return texts_df.groupBy("block", "key").agg(*sum_aggs, *representative_aggs)

        block_id = F.pmod(F.xxhash64("key"), F.lit(num_blocks)).cast("int")
        df = df.withColumns({"block": block_id, "copies": F.lit(1).cast("long")})
        df = df.withColumnRenamed("doc_id", "first_id")
        duplicate_bytes_df = members.groupBy("key").agg(
            (F.sum("bytes") - F.max("bytes")).alias("bytes")
        )
        if hot_keys := find_hot_keys(duplicate_bytes_df, "key", "bytes", size):
            is_hot = F.col("key").isin(*hot_keys)
            df = df.filter(~is_hot).unionByName(deduplicate(df.filter(is_hot)))
        codec = _PacketCodec(
            compressed=block_bytes >> num_blocks.bit_length()
            >= _COMPRESSED_PACKET_TEXT_BYTES
        )
        # Blocks are few and equally sized, so round-robin assignment balances far better than hash partitioning.
        num_tasks = min(num_blocks, get_shuffle_partitions(spark))
        texts = deduplicate(df.repartitionById(num_tasks, "block"))
        return cls(
            members.drop("bytes"), texts, num_blocks.bit_length(), codec, num_tasks
        )

    def mark(self, fingerprint_bits: int) -> int:
        """Return a mask for the lowest hash bit kept in a fingerprint. N-grams with this bit set are marked."""
        return 1 << max(0, 64 - self.shard_bits - fingerprint_bits)

    def count(self, count_fn: CountFunction, fingerprint_bits: int) -> CorpusCounts:
        """Aggregate per-block n-gram counts into corpus-wide counts.

        The leading bits of a hash select its shard, and the next ``fingerprint_bits`` distinguish it from the
        million or so other hashes in that shard. The collision rate is therefore independent of corpus size.
        """
        shard_shift = 64 - self.shard_bits
        dropped_bits = self.mark(fingerprint_bits).bit_length() - 1
        codec = self.packets

        def build_requests(texts: pa.Table) -> pa.Table:
            hashes, counts = count_fn(texts)
            shards = (hashes >> shard_shift).astype(np.int32)
            starts = np.flatnonzero(run_start_mask(shards))
            fingerprints = (hashes >> dropped_bits).view(np.int64)
            deltas = np.diff(fingerprints, prepend=0)
            deltas[starts] = fingerprints[starts]
            offsets = np.append(starts, len(hashes))
            return pa.table(
                {
                    "shard": shards[starts],
                    "block": pa.repeat(texts["block"][0], len(starts)),
                    "fingerprints": codec.pack(deltas, offsets),
                    "counts": codec.pack(counts.astype(np.int64), offsets),
                }
            )

        responses = self._exchange(
            self.texts.groupBy("block").applyInArrow(build_requests, _REQUEST_SCHEMA),
            2**self.shard_bits,
        )
        responses, marked_distinct, marked_total = materialize_with(
            responses, F.sum("kinds"), F.sum("total")
        )
        return CorpusCounts(
            responses.select("block", "shard", "totals"),
            marked_distinct or 0,
            marked_total or 0,
        )

    def _exchange(self, requests: DataFrame, num_senders: int) -> DataFrame:
        """Return the responses to requests from up to ``num_senders`` senders, adding relay levels as needed."""
        codec = self.packets
        if num_senders <= _MOST_SENDERS:
            by_shard = requests.repartitionById(self.tasks, "shard").groupBy("shard")
            return by_shard.applyInArrow(
                lambda group: _ShardAggregate(group, codec).answer(), _RESPONSE_SCHEMA
            )

        def split_response(group: pa.Table, response: pa.Table) -> pa.Table:
            return _ShardAggregate(group, codec).pass_back(response)

        num_relays = -(-num_senders // _MOST_SENDERS)
        by_relay = materialize(
            requests.withColumn("relay", F.col("block") % num_relays)
        ).groupBy("shard", "relay")
        forwarded = by_relay.applyInArrow(
            lambda group: _ShardAggregate(group, codec).forward(), _REQUEST_SCHEMA
        )
        responses = materialize(self._exchange(forwarded, num_relays))
        return by_relay.cogroup(responses.groupBy("shard", "block")).applyInArrow(
            split_response, _RESPONSE_SCHEMA
        )

    def apply(
        self,
        counts: CorpusCounts,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block's texts, sorted by key, and the corpus-wide count of each of its hashes."""
        codec = self.packets

        def process_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                texts.sort_by("key"),
                codec.unpack(responses.sort_by("shard")["totals"])[0],
            )

        responses = counts.answers.repartitionById(self.tasks, "block")
        return (
            self.texts.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, schema)
        )
