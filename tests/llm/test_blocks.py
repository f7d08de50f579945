"""Tests for the count exchange between blocks and shards, and the underlying array helpers."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.llm.arrays import (
    SortedHashIndex,
    factorize_hashes,
    segment_sums,
    hash_words,
)
from tagtide.llm.blocks import BLOCK_BYTES, TextBlocks
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, split_lowercase_words, generate_text


@pytest.mark.parametrize(
    ("block_bytes", "compressed", "most_senders"),
    [(2000, False, 1000), (BLOCK_BYTES, True, 1000), (2000, False, 6)],
)
def test_each_text_receives_global_word_counts(
    spark, block_bytes, compressed, most_senders
):
    rng = random.Random(0)
    texts = [generate_text(rng, 100) for _ in range(200)] + [""]
    blocks = TextBlocks.of(
        documents(spark, enumerate(texts + texts[:1] * 100)), F.lit(1), block_bytes
    )
    assert blocks.packets.compressed == compressed

    def count_words(block):
        return np.unique(
            hash_words(block["text"].combine_chunks())[0], return_counts=True
        )

    def sum_word_counts(block, global_counts):
        hashes, offsets = hash_words(block["text"].combine_chunks())
        sums = segment_sums(global_counts[factorize_hashes(hashes)[1]], offsets)
        return block.select(["first_id", "copies"]).append_column("sum", [sums])

    word_counts = Counter(" ".join(texts).split())
    expected_sums = [sum(word_counts[word] for word in text.split()) for text in texts]
    with mock.patch("tagtide.llm.blocks._MOST_SENDERS", most_senders):
        result_df = blocks.apply(
            blocks.count(count_words, 48),
            sum_word_counts,
            "first_id long, copies long, sum long",
        )
    assert_rows_equal(
        result_df,
        [
            (doc_id, 1 if doc_id else 101, total)
            for doc_id, total in enumerate(expected_sums)
        ],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aA \n\v\x00É", "b" * 7, "c" * 31])).map("".join),
        min_size=1,
    )
)
def test_hashes_match_iff_lowercased_words_match(texts):
    hashes, offsets = hash_words(pa.array(texts))
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert np.diff(offsets).tolist() == [
        len(split_lowercase_words(text)) for text in texts
    ]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 2)))
def test_factorize_and_lookup_handle_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    unique_hashes, codes, _ = factorize_hashes(hashes)
    assert (
        unique_hashes.tolist() == sorted(set(values))
        and unique_hashes[codes].tolist() == values
    )
    assert (
        SortedHashIndex(unique_hashes[1:]).find(hashes).tolist() == (codes - 1).tolist()
    )
