"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tagtide.sources.scratch import materialize
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import DOCUMENTS_ARROW_SCHEMA, SYLLABLES, documents, generate_text


def test_each_stage_drops_targeted_rows_and_keeps_clean_documents(spark):
    rng = random.Random(0)
    clean = [
        (doc_id, generate_text(rng, 120, lang), lang, "web")
        for doc_id, lang in enumerate(list(SYLLABLES) * 60)
    ]
    clean += [(None, generate_text(rng, 9000), None, None)]
    unknown_lang = [
        (200, "Это совсем другой язык " * 20, None, "web"),
        (201, None, "north", "web"),
        (202, "", None, None),
    ]
    low_quality = [
        (210, generate_text(rng, 20), "north", "web"),
        (211, generate_text(rng, 120).replace(" ", " | "), "north", "web"),
    ]
    duplicates = [
        clean[0],
        (220, *clean[1][1:]),
        (221, f"{clean[2][1]} kaki", "north", "web"),
    ]
    docs_df = documents(spark, clean + unknown_lang + low_quality + duplicates)
    input_columns = docs_df.columns

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages,
        [clean + low_quality + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == input_columns
        assert_rows_equal(
            docs_df.select("doc_id", "text"), [row[:2] for row in expected]
        )
    assert {row.doc_id for row in pack_stage(spark, docs_df, "").collect()} == {
        row[0] for row in clean
    }


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENTS_ARROW_SCHEMA), tmp_path / "documents.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
