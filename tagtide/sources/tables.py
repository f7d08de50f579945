"""Schemas and readers for the Parquet tables in a dataset folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

POST_FIELD_TYPES = {
    "created_at": "timestamp",
    "screen_name": "string",
    "text": "string",
    "verified": "boolean",
    "followers_count": "bigint",
    "country_code": "string",
    "place_type": "string",
}
POST_FIELDS = tuple(POST_FIELD_TYPES)

POST_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POST_FIELD_TYPES.items()
)
ARCHIVE_SCHEMA = f"post_id bigint, {POST_SCHEMA}"
FEED_SCHEMA = f"arrival_no bigint, delivery int, {ARCHIVE_SCHEMA}"
LINE_SCHEMA = "line_id bigint, shard int, line string"
TERM_SCHEMA = "term_id bigint, needle string, country string"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with one of the schemas above. Timestamps without a time zone are interpreted as UTC."""
    return spark.read.schema(schema).parquet(path)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return read_table(spark, posixpath.join(data_dir, f"{table_name}.parquet"), schema)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, one row per collected post. IDs may be duplicated and all other columns are nullable."""
    return _read(spark, data_dir, "posts", ARCHIVE_SCHEMA)


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the packed raw corpus, one row per line of its JSON Lines shards."""
    return _read(spark, data_dir, "post_lines", LINE_SCHEMA)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages that the collector delivered after the archive was created."""
    return _read(spark, data_dir, "post_feed", FEED_SCHEMA)


def load_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the watchlist terms, each a literal search string with an optional country filter."""
    return _read(spark, data_dir, "watch_terms", TERM_SCHEMA)
