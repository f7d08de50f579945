"""Intermediate tables stored in the cluster's shared folder, so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    scoped_folders = _scoped_temp_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Can also be used as a decorator.

    Intended for jobs that write out their results: DataFrames built inside the block must not be used after it.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, so that each write in this block frees its shuffle files on completion."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, avoids recomputation across consumers and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    with shuffles_released(spark):
        rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with(rows: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``rows`` and return the DataFrame followed by the aggregate values observed during the write."""
    observation = Observation()
    aggregates_by_name = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        rows.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates_by_name.items()),
        )
    )
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in aggregates_by_name)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the DataFrame and its row count."""
    return materialize_with(rows, F.count("*"))
