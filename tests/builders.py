"""Helpers for building small test inputs. All posts and accounts in the tests are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.store import StoreTransaction

POSTS_ARROW_SCHEMA = pa.schema(
    {
        "post_id": pa.int64(),
        "created_at": pa.timestamp("us", "UTC"),
        "screen_name": pa.string(),
        "text": pa.string(),
        "verified": pa.bool_(),
        "followers_count": pa.int64(),
        "country_code": pa.string(),
        "place_type": pa.string(),
    }
)
FEED_ARROW_SCHEMA = pa.schema(
    [("arrival_no", pa.int64()), ("delivery", pa.int32()), *POSTS_ARROW_SCHEMA]
)
LINES_ARROW_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "shard": pa.int32(), "line": pa.string()}
)
TERMS_ARROW_SCHEMA = pa.schema(
    {"term_id": pa.int64(), "needle": pa.string(), "country": pa.string()}
)
TABLE_SCHEMAS = {
    "posts": POSTS_ARROW_SCHEMA,
    "post_feed": FEED_ARROW_SCHEMA,
    "post_lines": LINES_ARROW_SCHEMA,
    "watch_terms": TERMS_ARROW_SCHEMA,
}


def at(time: str) -> datetime:
    """Parse an ISO timestamp into the naive UTC datetime used to compare results."""
    return datetime.fromisoformat(time)


def post(
    text: str | None = None,
    name: str | None = "ann",
    time: str | None = None,
    **fields: object,
) -> dict:
    """Build a post record. ``time`` is an ISO timestamp in UTC, and omitted fields are null."""
    return {
        "text": text,
        "screen_name": name,
        "created_at": time and at(time).replace(tzinfo=UTC),
        **fields,
    }


def _add_default_ids(rows: Iterable[dict], *id_columns: str) -> list[dict]:
    return [
        {**dict.fromkeys(id_columns, index), **row} for index, row in enumerate(rows)
    ]


def make_posts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(_add_default_ids(rows, "post_id"), POSTS_ARROW_SCHEMA)
    )


def make_posts_df_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_posts_df(spark, map(post, texts))


def make_feed_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        _add_default_ids(rows, "post_id", "arrival_no"), FEED_ARROW_SCHEMA
    )


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_feed_table(rows))


def write_dataset(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write the given rows to a dataset folder and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = _add_default_ids(
            rows_by_table.get(name, []), "post_id", "arrival_no", "line_id", "term_id"
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_lines(path: Path, lines: Iterable[str | dict]) -> str:
    """Write a JSON Lines file and return its path. Dicts are serialized as JSON and strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(
        (line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines
    )
    path.write_text(text, encoding="utf-8")
    return str(path)


def read_part_file_lines(folder: Path) -> list[str]:
    """Read the lines of all part files under ``folder``, recursively."""
    return [
        line
        for part_file in sorted(folder.rglob("part-*"))
        for line in part_file.read_text("utf-8").split("\n")[:-1]
    ]


@contextmanager
def crash_before_commit() -> Iterator[None]:
    """Make every store transaction fail after writing its tables but before committing."""
    with mock.patch.object(StoreTransaction, "manifest", side_effect=InterruptedError):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
