"""Write web pages to WARC archives, and read archives of any size in parallel without an index.

A task that starts in the middle of a file cannot tell whether the magic bytes it finds start a record or
are part of a payload. Tasks therefore only report candidate offsets and their successors. Valid records are
those reachable from the start of the file, which pointer jumping finds in a logarithmic number of steps:
first within each byte range, then across ranges.

Executors open the files with PyArrow, so the directory must be on a file system that PyArrow supports.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tagtide.llm import warc_records
from tagtide.llm.warc_records import RESPONSE, REVISIT, ArchiveRange
from tagtide.llm.workers import Batches, map_batches
from tagtide.operators.lookup import Lookup
from tagtide.sources.filesystem import SUCCESS_MARKER, Location
from tagtide.sources.scratch import materialize, materialize_with, shuffles_released

RANGE_BYTES = 8 * 1024 * 1024
MISSING_URL = "about:blank"

_COPIES_PER_ROW = 10_000
_URL_CHARACTERS = "%/:?#[]@!$&'()*+,;="
# Sentinel offset before the start of a file. Its successor is the file's first record.
_FILE_START = -1
# Maps Hadoop URI schemes to their PyArrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records stops before the end of a file."""


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    scheme, _, location = quote(uri, safe="/:@").partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(repr(key_parts).encode()).digest()[:16], version=5)}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_CHARACTERS) if url else MISSING_URL


def _build_page_records(row: dict, date: str, compress: bool) -> Iterator[bytes]:
    """Yield records for a range of copies of one page. Revisits refer to copy 0 of the payload's first page."""
    page, first_page = row["page"], row["first"]
    for copy_index in range(row["from_copy"], row["to_copy"]):
        headers = {
            "WARC-Type": RESPONSE,
            "WARC-Record-ID": _make_record_id(date, row["digest"], page, copy_index),
            "WARC-Date": date,
            "WARC-Target-URI": _target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha1:{warc_records.base32(row['digest'])}",
            "Page-ID": page["page_id"],
        }
        if first_page is not None:
            headers |= {
                "WARC-Type": REVISIT,
                "WARC-Profile": warc_records.REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(date, row["digest"], first_page, 0),
                "WARC-Refers-To-Target-URI": _target_uri(first_page["url"]),
                "WARC-Refers-To-Date": date,
            }
        yield warc_records.build_record(
            headers, row["size"], row["payload"] or b"", compress
        )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per bounded chunk of copies of a ``page``. Revisit rows reference their ``first`` page."""
    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    page = F.struct(
        page_id.isNull().alias("has_no_id"), page_id.alias("page_id"), url.alias("url")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(page.alias("page"), payload.alias("payload"))
    rows = rows.withColumns(
        {"digest": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")}
    )
    is_large = F.col("size") >= min_revisit_bytes

    # With partial aggregation, each task shuffles one copy of a payload, however many pages share it.
    responses = (
        rows.groupBy("digest", "size", F.when(~is_large, F.col("page")).alias("apart"))
        .agg(
            F.min("page").alias("page"),
            F.any_value("payload").alias("payload"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {
                "skipped": F.lit(0),
                "copies": F.when(is_large, 1).otherwise(F.col("copies")),
            }
        )
    )
    visits = materialize(
        rows.where(is_large)
        .groupBy("digest", "size", "page")
        .agg(F.count("*").alias("copies"))
    )
    payload_stats = visits.groupBy("digest").agg(
        F.min("page").alias("first"), F.sum("copies").alias("visits")
    )
    revisits = (
        Lookup.store(payload_stats.where(F.col("visits") > 1), "digest", "visits")
        .attach(visits, "first")
        .withColumn("skipped", (F.col("page") == F.col("first")).cast("int"))
        .where(F.col("skipped") < F.col("copies"))
    )

    def split_into_chunks(df: DataFrame) -> DataFrame:
        starts = F.explode(
            F.sequence("skipped", F.col("copies") - 1, F.lit(_COPIES_PER_ROW))
        )
        stop = F.least(F.col("from_copy") + _COPIES_PER_ROW, "copies")
        return (
            df.withColumn("from_copy", starts)
            .withColumn("to_copy", stop)
            .drop("apart", "skipped", "copies")
        )

    revisit_chunks = split_into_chunks(revisits).repartition("page", "from_copy")
    return split_into_chunks(responses).unionByName(
        revisit_chunks, allowMissingColumns=True
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to an empty directory and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as the
    response and the others as revisits. Null ids sort last, the URL breaks ties, and duplicate rows become
    revisits of their first copy. A null ``html`` is written as an empty payload. URLs are percent-encoded where
    required, and a missing URL becomes ``about:blank``. Each file is moved to its final name only once it is
    complete, so tasks are safe to retry.
    """
    target = Location(pages.sparkSession, output_dir).qualified()
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    uri = str(target)
    suffix = ".warc.gz" if compress else ".warc"
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            record
            for row in rows
            for record in _build_page_records(row, timestamp, compress)
        )
        if (first_record := next(records, None)) is None:
            return
        fs, path = _resolve_filesystem(uri)
        temp_path = posixpath.join(path, f"_attempt-{uuid.uuid4().hex}")
        count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=RANGE_BYTES
        ) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                count += 1
        fs.move(
            temp_path,
            posixpath.join(path, f"part-{TaskContext.get().partitionId():06d}{suffix}"),
        )
        yield pa.record_batch({"records": [count]})

    record_counts = map_batches(
        _plan_records(pages, min_revisit_bytes), write_partition, "records long"
    )
    with shuffles_released(pages.sparkSession):
        total = record_counts.agg(F.sum("records")).first()[0] or 0
    (target / SUCCESS_MARKER).write_text("")
    return total


def _read_ranges(batches: Batches) -> Iterator[tuple[str, ArchiveRange]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        fs, path = _resolve_filesystem(row["path"])
        with fs.open_input_file(path) as file:
            yield row["path"], ArchiveRange(file, row["start"], row["stop"])


def _find_hops(batches: Batches) -> Batches:
    """Map each candidate ``src`` to ``dst``, the first offset on its chain that is not a candidate in its range."""
    for path, archive in _read_ranges(batches):
        offsets, successors = (
            np.array(list(archive.candidates()), np.int64).reshape(-1, 2).T
        )
        for _ in range(len(offsets).bit_length()):
            indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
            successors = np.where(
                offsets[indices] == successors, successors[indices], successors
            )
        yield pa.record_batch(
            {"path": pa.repeat(path, len(offsets)), "src": offsets, "dst": successors}
        )


def _repartition_ranges(ranges: DataFrame, count: int) -> DataFrame:
    """Repartition byte ranges explicitly, because each row is tiny but represents megabytes of input."""
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    return ranges.select("path", "start", "stop").repartition(
        max(1, min(count, parallelism), count // 16)
    )


def _find_verified_ranges(
    spark: SparkSession, path: str, range_bytes: int, strict: bool
) -> DataFrame:
    """Return record-aligned ranges of about ``range_bytes`` that together cover all valid records."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    ranges_per_file = F.ceil(F.col("length") / range_bytes)
    non_empty_files = listing.where(F.col("length") > 0).select("path", "length")
    files, max_ranges, total_ranges = materialize_with(
        non_empty_files, F.max(ranges_per_file), F.sum(ranges_per_file)
    )
    ranges = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))),
    )
    ranges = ranges.withColumn("stop", F.least(F.col("start") + range_bytes, "length"))

    hops = map_batches(
        _repartition_ranges(ranges, total_ranges or 0),
        _find_hops,
        "path string, src long, dst long",
    )
    hops = materialize(hops.union(files.select("path", F.lit(_FILE_START), F.lit(0))))
    is_reachable = F.col("src") == _FILE_START
    # Later steps only need the candidates at which a chain enters a range: about one per range.
    entry_points = hops.select("path", F.col("dst").alias("src")).distinct()
    hops = hops.join(entry_points, ["path", "src"], "left_semi").unionByName(
        hops.where(is_reachable)
    )
    for _ in range((max_ranges or 0).bit_length()):
        doubled_hops = hops.toDF("path", "src", "via").join(
            hops.toDF("path", "via", "dst"), ["path", "via"]
        )
        hops = materialize(
            doubled_hops.select("path", "src", "dst").union(hops.where(is_reachable))
        )

    reachable = hops.where(is_reachable).select("path", F.col("dst").alias("start"))
    reachable = reachable.withColumn(
        "stop", F.lead("start").over(Window.partitionBy("path").orderBy("start"))
    )
    corrupt_files = (
        reachable.where(F.isnull("stop"))
        .join(files, "path")
        .where(F.col("start") < F.col("length"))
    )
    if strict and (corrupt_file := corrupt_files.first()):
        raise CorruptArchiveError(
            f"{corrupt_file.path} has no whole record at byte {corrupt_file.start}"
        )
    return _repartition_ranges(reachable.where(F.isnotnull("stop")), total_ranges or 0)


def _record_to_row(path: str, offset: int, record: bytes) -> dict:
    headers, payload = warc_records.parse_record(record)
    return {
        "path": path,
        "offset": offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": warc_records.payload_digest(payload),
    }


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a path into one row per record, without resolving revisits.

    Each row has the record's ``path`` and ``offset``, its main headers, and the size and digest of the payload
    that was read. ``payloads=False`` omits only the ``payload`` column. A corrupt file raises
    ``CorruptArchiveError``; with ``strict=False``, the records before the corruption are returned instead.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_ranges(batches: Batches) -> Batches:
        for file, archive in _read_ranges(batches):
            yield pa.RecordBatch.from_pylist(
                [_record_to_row(file, *entry) for entry in archive.records()], schema
            )

    ranges = _find_verified_ranges(spark, path, range_bytes, strict)
    return map_batches(ranges, parse_ranges, from_arrow_schema(schema).toDDL())


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill in the payload columns and ``refers_to``, the response's page id.

    These columns are null for a revisit whose response is not in ``records``.
    """
    records = materialize(records)
    columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = records.where(is_revisit).drop(*columns)
    non_revisits = records.where(~is_revisit)
    revisit_counts = Lookup.store(
        revisits.groupBy("refers_to_record").count(), "refers_to_record"
    )
    originals = non_revisits.select("record_id", "page_id", *columns).toDF(
        "refers_to_record", "refers_to", *columns
    )
    referenced = revisit_counts.attach(originals, "count").dropDuplicates(
        ["refers_to_record"]
    )
    resolved = Lookup.store(referenced, "refers_to_record", "count").attach(
        revisits, "refers_to", *columns, how="left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
