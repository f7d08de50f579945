"""Tests for the token store's Parquet layout and its parity with the tokenizers library."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tagtide.llm import queries
from tagtide.llm.token_store import DEFAULT_TOKENIZER, StorageLayout, TokenStore
from tests.builders import settings
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
)

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_form_contiguous_ordered_token_stream(spark, tmp_path, name):
    rows = make_edge_case_rows()
    with settings(spark, NO_COALESCING_CONF):
        store = TokenStore(spark, str(tmp_path)).write(
            documents(spark, rows), tokenizer_path(name)
        )
    doc_ids, texts = zip(*rows)
    assert_rows_equal(
        store.documents().select("doc_id", "ids"),
        list(zip(doc_ids, reference_token_ids(texts, name))),
    )
    stored_rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [len(row.ids) for row in stored_rows[:-1]]
    ).tolist()

    stream = [token for row in stored_rows for token in row.ids]
    for start, stop in [
        (0, 1),
        (2, 90),
        (500, 510),
        (len(stream) - 300, len(stream) + 5),
        (10**9, 10**9 + 1),
    ]:
        span_rows = store.span(start, stop).orderBy("start").collect()
        assert [token for row in span_rows for token in row.ids] == stream[start:stop]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_have_configured_encoding_row_groups_and_page_indexes(
    spark, tmp_path, encoding, stored_as
):
    rng = random.Random(0)
    docs_df = documents(
        spark, [(doc_id, generate_text(rng, 300)) for doc_id in range(600)]
    )
    store = TokenStore(spark, str(tmp_path)).write(
        docs_df, layout=StorageLayout(encoding, 100_000, page_bytes=16_000)
    )
    (file,) = (tmp_path / "tokens").glob("*.parquet")
    metadata = pq.read_metadata(file)
    ids_chunk = metadata.row_group(0).column(4)
    assert metadata.num_row_groups > 2 and ids_chunk.total_compressed_size < 120_000
    assert (
        stored_as in ids_chunk.encodings
        and ids_chunk.has_offset_index
        and metadata.row_group(0).column(0).has_column_index
    )

    plan = get_physical_plan(store.documents().filter("doc_id = 77").drop("ids"))
    assert (
        "EqualTo(doc_id,77)" in plan
        and "ids" not in plan.partition("FileScan")[2].partition("]")[0]
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(documents(spark, []))
    assert collect_rows(store.documents()) == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "a")]))


def test_sample_corpus_checksums_match_reference(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )
    expected, start = [], 0
    for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts)):
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert_rows_equal(queries.stored_token_checksums(spark, sample_dir), expected)
