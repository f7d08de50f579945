"""Read the collector's feed as a stream and run jobs on it.

Every streaming job stores its checkpoint in its output folder and resumes from it. With a trigger
``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one, it processes the available
data and terminates, which suits scheduled runs.
"""

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.jobs.incremental import IncrementalJob
from tagtide.sources.filesystem import NO_MAX_FILE_AGE_OPTIONS, Location
from tagtide.sources.tables import FEED_SCHEMA

_CHECKPOINT_DIR = "checkpoint"


def read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the messages delivered to ``input_dir``. Each delivery is a Parquet file or a folder of them.

    Each micro-batch includes all new files, so as long as deliveries are moved in atomically and in
    ascending order, jobs see complete deliveries in that order.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(recursiveFileLookup=True, **NO_MAX_FILE_AGE_OPTIONS)
        .parquet(input_dir)
    )


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in ``output_dir``."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", posixpath.join(output_dir, _CHECKPOINT_DIR)
    ).start()


def start_incremental_query(
    stream_df: DataFrame, job: IncrementalJob, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to the job's store. For a streaming aggregation, a batch holds only the updated rows.

    Batches replayed after a crash are skipped. The query fails if the store's checkpoint has been lost.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_file = Location(job.spark, job.root) / _CHECKPOINT_DIR / "metadata"
        job.apply_micro_batch(
            batch_df, json.loads(metadata_file.read_text())["id"], batch_id
        )

    return start(
        stream_df.select(*job.columns)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch),
        job.root,
        interval,
    )
