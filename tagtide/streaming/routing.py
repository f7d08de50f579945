"""Match incoming posts against watchlist terms, with exactly-once output."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.watchlist import match_terms
from tagtide.streaming.feed import start

_MATCHES_TABLE = "matches"
_MATCH_SCHEMA = "term_id bigint, arrival_no bigint, post_id bigint, created_at timestamp, screen_name string"


def start_watchlist_matches(
    feed_df: DataFrame,
    terms_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends one row per matching pair of incoming message and watchlist term."""
    matches_df = match_terms(
        feed_df, terms_df, "arrival_no", "post_id", "created_at", "screen_name"
    )
    writer = matches_df.writeStream.format("parquet").option(
        "path", posixpath.join(output_dir, _MATCHES_TABLE)
    )
    return start(writer, output_dir, interval)


def read_watchlist_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all committed matches."""
    return spark.read.schema(_MATCH_SCHEMA).parquet(
        posixpath.join(output_dir, _MATCHES_TABLE)
    )
