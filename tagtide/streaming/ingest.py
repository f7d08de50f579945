"""Ingest raw JSON Lines into a typed table, so that downstream analyses don't have to parse them again.

Posts are written to ``loaded/table=posts/day=<date>`` in the output folder, or to the null day partition if
they have no timestamp. Malformed lines are written to ``loaded/table=quarantine``. Both are partitions of
one file sink, so they are written in a single pass and committed together. The checkpoint ensures that
each input file is ingested exactly once.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide import defaults
from tagtide.functions.posts import post_day, all_not_null
from tagtide.sources.json_lines import MALFORMED_LINE, stream_posts_and_rejects
from tagtide.sources.tables import POST_FIELDS, POST_SCHEMA
from tagtide.streaming.feed import start

# Limit the files per micro-batch, so that a failure during a large backfill reprocesses only one batch.
FILES_PER_BATCH = 10_000

_LOADED_DIR = "loaded"
_POSTS = "posts"
_QUARANTINE = "quarantine"


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    interval: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    verified_key: str = defaults.VERIFIED_KEY,
) -> StreamingQuery:
    """Ingest new JSON Lines files from ``input_dir``, and keep polling for more if ``interval`` is set."""
    table_col = (
        F.when(all_not_null(MALFORMED_LINE), _QUARANTINE)
        .otherwise(_POSTS)
        .alias("table")
    )
    parsed_df = stream_posts_and_rejects(
        spark, input_dir, files_per_batch, verified_key
    ).select("*", table_col, post_day())
    writer = (
        parsed_df.hint("rebalance", "table", "day")
        .writeStream.format("parquet")
        .partitionBy("table", "day")
    )
    return start(
        writer.option("path", posixpath.join(output_dir, _LOADED_DIR)),
        output_dir,
        interval,
    )


def _read(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    reader = spark.read.schema(
        f"{POST_SCHEMA}, {MALFORMED_LINE} string, table string, day date"
    )
    return reader.parquet(posixpath.join(output_dir, _LOADED_DIR)).filter(
        F.col("table") == table_name
    )


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ingested posts with their ``day`` column. Filtering on it enables partition pruning."""
    return _read(spark, output_dir, _POSTS).select("day", *POST_FIELDS)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined malformed lines in their raw form."""
    return _read(spark, output_dir, _QUARANTINE).select(MALFORMED_LINE)
