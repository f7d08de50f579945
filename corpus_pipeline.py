"""Turn raw documents into training batches: language filtering, quality filtering, deduplication and packing.

Each stage consumes the output of the previous one. All but the last preserve the input schema, including extra
columns of any name. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm.language import LanguageIdentifier
from tagtide.llm.packing import pack_documents
from tagtide.llm.quality import filter_by_quality
from tagtide.llm.similarity import drop_near_duplicates
from tagtide.llm.tables import load_documents
from tagtide.session import build_session
from tagtide.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not among the corpus's language labels.

    Texts that are null or contain no letters are also dropped. A null ``lang`` is imputed, with ties broken
    by language name. Duplicate rows are kept or dropped together.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their language and source.

    Null and empty texts count as too short. A null language or source forms its own group, thresholds are
    inclusive, and duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near-duplicates.

    Null ids sort last, ties on id are broken by content, and identical rows are reduced to one. Documents
    without words are not treated as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document a position in a batch.

    Long texts are split into several sequences, and a null or empty text yields only its end token. Duplicate
    rows and rows with null ids are each packed separately.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a dataset directory, materializing each result as Parquet."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("dataset", help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new folder for the places of the sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.dataset).write.parquet(args.output)
