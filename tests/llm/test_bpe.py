"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import bpe, queries
from tagtide.llm.arrays import to_list_array
from tagtide.llm.pieces import SPLIT_PATTERN
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import make_edge_case_rows, documents, read_table_rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　'sa1.é東", "  ", "'re", "the", "aaaa"]


@cache
def codecs():
    ranks = bpe.parse_ranks(
        (Path(os.environ["TOKENIZER_DIR"]) / bpe.DEFAULT_RANKS).read_text()
    )
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.ByteBpe(ranks), reference_encoding.encode_ordinary


assigned_characters = st.characters(exclude_categories=["Cs", "Cn"])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | assigned_characters).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    codec, reference_encode = codecs()
    ids, offsets = codec.encode(pa.array(texts))
    assert to_list_array(ids, offsets).to_pylist() == [
        reference_encode(text) for text in texts
    ]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows))
    assert_rows_equal(
        encoded_df, [(doc_id, codecs()[1](text or "")) for doc_id, text in rows]
    )
    assert_rows_equal(
        bpe.decode(encoded_df),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
    assert collect_rows(bpe.round_trip(documents(spark, []))) == []


def test_token_unreachable_by_merges_is_used_on_exact_match(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    ranks_path = tmp_path / "tiny.tiktoken"
    ranks_path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    assert_rows_equal(
        bpe.encode(documents(spark, [(1, "abc abc")]), str(ranks_path)),
        [(1, [256, 32, 97, 98, 99])],
    )
    edge_case_df = spark.createDataFrame(
        [(1, [256, None, 200]), (2, None)], "doc_id long, ids array<int>"
    )
    assert_rows_equal(
        bpe.decode(edge_case_df, str(ranks_path)), [(1, b"abc\xc8"), (2, b"")]
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(IndexError):
        codecs()[0].decode(np.array([10**6]), np.array([0, 1]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.parse_ranks("YQ== 0")


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = np.array(codecs()[1](row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.bpe_digests(spark, sample_dir), expected)
