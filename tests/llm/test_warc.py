"""Tests for WARC round trips, revisit records and payloads that contain nested WARC records."""

import base64
import gzip
import hashlib
import random
from unittest import mock

import pytest

from tagtide.llm import queries, warc
from tagtide.llm.warc import (
    CorruptArchiveError,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_warc_record(target_uri, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {target_uri}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def stored_member(data):
    """Return an uncompressed gzip member, so nested members remain visible in the raw bytes."""
    return gzip.compress(data, compresslevel=0)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_payloads(spark, no_broadcast, tmp_path, compress):
    fake_records = make_warc_record("decoy", b"not a page").decode() * 40
    texts = [
        *EDGE_CASE_TEXTS,
        fake_records,
        "\r\n\r\n",
        generate_text(random.Random(0), 40_000),
    ] * 2
    rows = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    output_dir = str(tmp_path / "odd name 100%")
    assert write_warc(pages(spark, rows), output_dir, compress=compress) == len(rows)
    records_df = resolve_revisits(read_warc(spark, output_dir, range_bytes=1500))
    assert_rows_equal(
        records_df.select("page_id", "url", "payload"),
        [(*row[:2], (row[2] or "").encode()) for row in rows],
    )


@pytest.mark.parametrize(
    ("scheme", "opened_as"), [("s3a", "s3"), ("s3", "s3"), ("hdfs", "hdfs")]
)
def test_hadoop_uri_schemes_map_to_arrow_schemes(scheme, opened_as):
    with mock.patch.object(warc, "FileSystem") as mock_filesystem:
        warc._resolve_filesystem(f"{scheme}://example/a crawl/part-0.warc")
    mock_filesystem.from_uri.assert_called_once_with(
        f"{opened_as}://example/a%20crawl/part-0.warc"
    )


def test_lowest_id_is_response_record_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (3, "a", "long"),
        (3, "a", "long"),
        (9, None, "long"),
        (None, "x\r\nPage-ID: 1", "long"),
        (4, "b", "ab"),
    ]
    write_warc(
        pages(spark, [*rows, (4, "b", "ab"), (5, "c", "ab")]),
        str(tmp_path),
        min_revisit_bytes=4,
    )
    records_df = resolve_revisits(read_warc(spark, str(tmp_path), payloads=False))
    revisits = [
        (*page, "revisit", 3, 4)
        for page in [(3, "a"), (9, "about:blank"), (None, "x%0D%0APage-ID:%201")]
    ]
    small_responses = [
        (4, "b", "response", None, 2),
        (4, "b", "response", None, 2),
        (5, "c", "response", None, 2),
    ]
    actual_df = records_df.select(
        "page_id", "url", "record_type", "refers_to", "payload_bytes"
    )
    assert_rows_equal(
        actual_df, [(3, "a", "response", None, 4), *revisits, *small_responses]
    )
    assert records_df.select("record_id").distinct().count() == 7
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"long")
            for file in tmp_path.glob("*.warc.gz")
        )
        == 1
    )


@pytest.mark.parametrize(
    ("suffix", "wrap"), [(".warc", bytes), (".warc.gz", stored_member)]
)
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, suffix, wrap):
    nested_archive = b"".join(
        wrap(make_warc_record(f"inner {i}", b"x" * i)) for i in range(50)
    )
    blocks = [nested_archive if i % 7 == 3 else b"y" * i for i in range(40)]
    (tmp_path / f"crawl{suffix}").write_bytes(
        b"".join(wrap(make_warc_record(*entry)) for entry in enumerate(blocks))
    )
    actual_df = read_warc(spark, str(tmp_path), range_bytes=333).select(
        "url", "payload"
    )
    assert_rows_equal(actual_df, [(str(i), block) for i, block in enumerate(blocks)])


def test_truncated_file_raises_if_strict_and_returns_complete_records_otherwise(
    spark, tmp_path
):
    complete_records = make_warc_record("first", b"1") + make_warc_record(
        "second", b"2"
    )
    (tmp_path / "crawl.warc").write_bytes(
        complete_records
        + make_warc_record("third", make_warc_record("inner", b"3") * 2)[:-20]
    )
    with pytest.raises(CorruptArchiveError, match=f"byte {len(complete_records)}$"):
        read_warc(spark, str(tmp_path))
    assert_rows_equal(
        read_warc(spark, str(tmp_path), strict=False).select("url"),
        [("first",), ("second",)],
    )


def test_empty_input_writes_no_records_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    assert write_warc(pages(spark, []), str(tmp_path / "empty")) == 0
    assert (
        collect_rows(resolve_revisits(read_warc(spark, str(tmp_path / "empty")))) == []
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path))


def test_archived_sample_pages_match_reference(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        (row["page_id"], row["html"].encode())
        for row in read_table_rows(sample_dir, "pages")
    ):
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    assert_rows_equal(queries.archived_pages(spark, sample_dir), expected)
