"""Pack sequences into training batches under a token budget, using length buckets that minimize padding."""

from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm import bpe
from tagtide.llm.columns import document_id
from tagtide.operators.ranking import with_exclusive_prefix_sum
from tagtide.sources.scratch import materialize


@dataclass(frozen=True)
class BatchingConfig:
    """Limits on tokens per sequence, the number of length buckets, and tokens per batch including padding."""

    max_length: int = 4096
    buckets: int = 16
    batch_tokens: int = 65_536

    def __post_init__(self) -> None:
        if not 0 < self.max_length <= self.batch_tokens or self.buckets < 1:
            raise ValueError(
                "a batch must hold the longest sequence, and there must be a bucket"
            )


def _bucketing_dp_step(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Run one DP step, returning the minimum padded size and last split point for each prefix of ``lengths``.

    For the j shortest lengths, starting the last bucket after i lengths costs
    ``costs[i] + length * (cum_counts[j] - cum_counts[i])``. For each i this is linear in the length, so the best
    split is always at the front of the lines' lower envelope (the convex hull trick).
    """

    def is_dominated(a: int, b: int, c: int) -> bool:
        return (costs[c] - costs[b]) * (cum_counts[b] - cum_counts[a]) <= (
            costs[b] - costs[a]
        ) * (cum_counts[c] - cum_counts[b])

    min_costs, splits, hull = [0], [0], deque([0])
    for j, length in enumerate(lengths, 1):
        while len(hull) > 1 and costs[hull[1]] - costs[hull[0]] < length * (
            cum_counts[hull[1]] - cum_counts[hull[0]]
        ):
            hull.popleft()
        splits.append(hull[0])
        min_costs.append(
            costs[hull[0]] + length * (cum_counts[j] - cum_counts[hull[0]])
        )
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], j):
            hull.pop()
        hull.append(j)
    return min_costs, splits


def optimal_bucket_bounds(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return at most ``max_buckets`` padded lengths, chosen to minimize total padding."""
    lengths = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [length * count for length, count in zip([0, *lengths], cum_counts)]
    backpointers = [[0] * len(cum_counts)]
    for _ in range(1, min(max_buckets, len(lengths))):
        costs, splits = _bucketing_dp_step(costs, lengths, cum_counts)
        backpointers.append(splits)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bounds[::-1]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    """Split each row's ``n_tokens`` into sequences of at most ``max_length``, each with its ``token_offset``."""
    total_tokens = F.col("n_tokens").cast("long")
    starts = F.explode(F.sequence(F.lit(0), total_tokens - 1, F.lit(max_length)))
    length = (
        F.least(total_tokens - F.col("token_offset"), F.lit(max_length))
        .cast("int")
        .alias("n_tokens")
    )
    passthrough_cols = lengths_df.drop("doc_id", "n_tokens").columns
    exploded_df = lengths_df.filter(total_tokens > 0).withColumn("token_offset", starts)
    return exploded_df.select("doc_id", "token_offset", length, *passthrough_cols)


def _placed(sequences: DataFrame, batching: BatchingConfig) -> DataFrame:
    sequences = materialize(sequences)
    # Safe to collect: there is at most one row per possible length.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = optimal_bucket_bounds(histogram, batching.buckets) or [batching.max_length]
    bucket_counts = Counter()
    for length, count in histogram.items():
        bucket_counts[bisect_left(bounds, length)] += count
    batch_sizes = [batching.batch_tokens // bound for bound in bounds]
    batch_counts = [
        -(-bucket_counts[bucket] // size) for bucket, size in enumerate(batch_sizes)
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.lit(values)[F.col("bucket")]

    bucket = F.array_size(
        F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))
    )
    sort_keys = [
        "bucket",
        F.xxhash64("doc_id", "token_offset"),
        "doc_id",
        "token_offset",
        "n_tokens",
    ]
    numbered_df = with_exclusive_prefix_sum(
        sequences.withColumn("bucket", bucket), sort_keys, F.lit(1), "number"
    )
    index_in_bucket = F.col("number") - lookup_by_bucket(
        [0, *accumulate(bucket_counts[bucket] for bucket in range(len(bounds)))]
    )
    batch_id = lookup_by_bucket([0, *accumulate(batch_counts)]) + F.call_function(
        "div", index_in_bucket, lookup_by_bucket(batch_sizes)
    )
    return numbered_df.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(bounds).alias("padded_length"),
        batch_id.alias("batch_id"),
        (index_in_bucket % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def pack_lengths(
    lengths_df: DataFrame, batching: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``n_tokens``, to batches.

    Documents longer than ``max_length`` are split into multiple sequences, so no tokens are dropped. Returns one
    row per sequence: ``doc_id``, its ``token_offset`` in the document, ``n_tokens``, its ``bucket``, that
    bucket's ``padded_length``, a contiguous 0-based ``batch_id``, and its ``slot`` in the batch.
    Only the last batch of a bucket can be partial. Within a bucket, sequences are shuffled deterministically by
    a hash of their ids. Duplicate rows get separate slots; rows with a null or zero length are dropped.
    """
    return _placed(
        _split_into_sequences(
            lengths_df.select(document_id(), "n_tokens"), batching.max_length
        ),
        batching,
    )


def pack_documents(
    docs: DataFrame,
    batching: BatchingConfig = BatchingConfig(),
    ranks_path: str | None = None,
) -> DataFrame:
    """Run ``pack_lengths`` on each text's byte-level BPE token count plus an end token. Empty texts have length 1."""
    encoded_df = bpe.encode(docs, ranks_path)
    return pack_lengths(
        encoded_df.select("doc_id", (F.array_size("ids") + 1).alias("n_tokens")),
        batching,
    )


def build_padded_batches(
    docs: DataFrame,
    end_id: int,
    batching: BatchingConfig = BatchingConfig(),
    ranks_path: str | None = None,
) -> DataFrame:
    """Build one row per ``pack_documents`` batch: ``batch_id`` and per-slot ``doc_ids``, ``lengths`` and ``ids``.

    ``end_id`` is both the end-of-document token and the padding token. The token budget bounds the row size.
    """
    encoded_df = bpe.encode(docs, ranks_path).withColumn(
        "ids", F.array_append("ids", end_id)
    )
    sequences = _split_into_sequences(
        encoded_df.withColumn("n_tokens", F.array_size("ids")), batching.max_length
    )
    sequences = sequences.withColumn(
        "ids", F.slice("ids", F.col("token_offset").cast("int") + 1, "n_tokens")
    )
    padded_ids = F.concat(
        "ids", F.array_repeat(F.lit(end_id), F.col("padded_length") - F.col("n_tokens"))
    )
    slots = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    ).alias("slots")
    batches = _placed(sequences, batching).groupBy("batch_id").agg(slots)
    result_df = batches.select(
        "batch_id", "slots.doc_id", "slots.n_tokens", "slots.ids"
    )
    return result_df.toDF("batch_id", "doc_ids", "lengths", "ids")
