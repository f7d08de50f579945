"""Loaders for the corpus tables in a dataset directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the document texts with their ``doc_id``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(posixpath.join(data_dir, "pages.parquet"))


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(posixpath.join(data_dir, "embeddings.parquet"))
