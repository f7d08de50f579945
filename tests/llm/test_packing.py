"""Tests for length bucketing (checked against exhaustive search) and batching within buckets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.llm import bpe
from tagtide.llm.packing import (
    BatchingConfig,
    optimal_bucket_bounds,
    pack_documents,
    pack_lengths,
    build_padded_batches,
)
from tests import builders
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import make_edge_case_rows, documents, with_conflicting_columns


def padded_size(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


def make_lengths_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, total long")
    ).withColumnsRenamed({"n_tokens": "bucket", "total": "n_tokens"})


histograms = st.dictionaries(
    st.integers(1, 40), st.integers(1, 9) | st.just(10**15), min_size=1, max_size=9
)


@settings(max_examples=300, deadline=None)
@given(histograms, st.integers(1, 5))
def test_bucket_bounds_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    bounds = optimal_bucket_bounds(histogram, num_buckets)
    assert len(bounds) <= num_buckets
    assert padded_size(histogram, bounds) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_pack_lengths_assigns_expected_buckets_and_batches(spark):
    lengths_df = make_lengths_df(
        spark, [(1, 2), (2, 3), (3, 3), (4, 10), (5, 7), (6, 0), (7, None)]
    )
    packed_df = pack_lengths(
        lengths_df, BatchingConfig(max_length=8, buckets=2, batch_tokens=12)
    )
    short_bucket_rows = [
        (1, 0, 2, 0, 3),
        (2, 0, 3, 0, 3),
        (3, 0, 3, 0, 3),
        (4, 8, 2, 0, 3),
    ]
    assert_rows_equal(
        packed_df.drop("batch_id", "slot"),
        [*short_bucket_rows, (4, 0, 8, 1, 8), (5, 0, 7, 1, 8)],
    )
    assert_rows_equal(packed_df.groupBy("batch_id").count(), [(0, 4), (1, 1), (2, 1)])


def test_batches_are_full_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(4, 1)) + 1) for doc_id in range(2000)] + [
        (None, 64)
    ] * 1000
    config = BatchingConfig(max_length=256, buckets=5, batch_tokens=1000)
    with builders.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_rows = pack_lengths(make_lengths_df(spark, rows), config).collect()
    assert_rows_equal(
        pack_lengths(make_lengths_df(spark, rows[::-1]).coalesce(1), config),
        [tuple(row) for row in packed_rows],
    )
    assert sum(row.n_tokens for row in packed_rows) == sum(length for _, length in rows)

    slots_by_batch = defaultdict(list)
    for row in packed_rows:
        assert row.n_tokens <= row.padded_length
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    assert all(
        sorted(slots) == list(range(min(len(slots), 1000 // width)))
        for (_, width), slots in slots_by_batch.items()
    )
    assert (
        max(
            Counter(
                width
                for (_, width), slots in slots_by_batch.items()
                if len(slots) < 1000 // width
            ).values()
        )
        == 1
    )


def test_packs_all_tokens_of_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    token_counts = Counter()
    for doc_id, ids in bpe.encode(docs_df).collect():
        token_counts[doc_id] += len(ids) + 1
    assert_rows_equal(
        pack_documents(docs_df).groupBy("doc_id").sum("n_tokens"),
        list(token_counts.items()),
    )
    assert collect_rows(pack_documents(documents(spark, []))) == []


def test_padded_batches_contain_sequence_token_ids(spark):
    docs_df = documents(spark, [(1, "a b c d e"), (2, None)])
    eos_id = 50_256
    (ids,) = bpe.encode(docs_df).filter("doc_id = 1").first()[1:]
    batches_df = build_padded_batches(
        docs_df, eos_id, BatchingConfig(max_length=4, buckets=2, batch_tokens=4)
    )
    sequences_df = batches_df.select(
        "batch_id", F.inline(F.arrays_zip("doc_ids", "lengths", "ids"))
    )
    assert_rows_equal(
        sequences_df,
        [(0, 1, 2, [ids[4], eos_id]), (0, 2, 1, [eos_id, eos_id]), (1, 1, 4, ids[:4])],
    )
