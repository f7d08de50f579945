"""Predefined corpus queries over a dataset directory."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import bpe, warc
from tagtide.llm.arrays import flatten_lists
from tagtide.llm.columns import id_fold
from tagtide.llm.language import LanguageIdentifier
from tagtide.llm.licenses import scan_licenses
from tagtide.llm.neighbours import VectorIndex
from tagtide.llm.packing import pack_documents
from tagtide.llm.quality import assess_quality
from tagtide.llm.scoring import score_texts
from tagtide.llm.similarity import find_near_duplicate_groups
from tagtide.llm.tables import load_documents, load_embeddings, load_pages
from tagtide.llm.token_store import TokenStore
from tagtide.llm.workers import Batches, map_batches
from tagtide.sources.scratch import create_scratch_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = load_documents(spark, data_dir)
    held_out = id_fold(4).eqNullSafe(2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(load_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(load_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    archive_dir = create_scratch_folder(spark)
    warc.write_warc(load_pages(spark, data_dir), archive_dir)
    records = warc.resolve_revisits(warc.read_warc(spark, archive_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    return assess_quality(load_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out a tenth of the documents."""
    return score_texts(load_documents(spark, data_dir), held_out=id_fold(10) == 0)


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's tokens in training batches with optimal length buckets."""
    return pack_documents(load_documents(spark, data_dir))


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's byte-level BPE token ids and of the decoded bytes."""
    return bpe.round_trip(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, querying with every twentieth one."""
    embeddings = load_embeddings(spark, data_dir)
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), count=20
    )


def _with_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids, offsets = flatten_lists(batch["ids"])
        checksums = [
            zlib.crc32(ids[start:stop].astype("<u4"))
            for start, stop in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read back each document's position and checksum its token ids."""
    store = TokenStore(spark, create_scratch_folder(spark)).write(
        load_documents(spark, data_dir)
    )
    return map_batches(
        store.documents(),
        _with_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
