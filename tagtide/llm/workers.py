"""Helpers for running this package's Arrow batch functions in the executors' Python workers."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.workers import distribute_library

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was already submitted as an archive.

    Document rows are large, so this also sets a small Arrow batch size if the session has not configured one.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    distribute_library(spark)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)
