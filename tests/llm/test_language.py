"""Tests for language identification: smoothing, held-out accuracy and rejection rules."""

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtide.llm import characters, language, queries
from tagtide.llm.characters import CharacterModel, NormalizedTexts
from tagtide.llm.language import LanguageIdentifier
from tagtide.llm.tables import load_documents
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import SYLLABLES, make_edge_case_rows, documents, generate_text


def make_labelled_rows(num_rows=200):
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * (num_rows // 2))
    ]


def reference_cross_entropy(training_text, text, order):
    def extract_ngrams(chars):
        padded = "\0" * (order - 1) + chars + " "
        return [padded[start : start + order] for start in range(len(chars) + 1)]

    counts_by_order = {order: Counter(extract_ngrams(training_text))}
    for length in range(order - 1, 0, -1):
        counts_by_order[length] = Counter(
            ngram[1:] for ngram in counts_by_order[length + 1]
        )

    def probability(ngram):
        if not ngram:
            return 2**-18
        counts = counts_by_order[len(ngram)]
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropies_match_reference_kneser_ney_across_windows():
    rng = random.Random(1)
    training_text = generate_text(rng, 300)
    texts = [generate_text(rng, 20), generate_text(rng, 20, "south"), "k"]
    (counts,) = NormalizedTexts(pa.array([training_text]), 4).counts()
    with mock.patch.object(characters, "_WINDOW_CHARACTERS", 7):
        actual = NormalizedTexts(pa.array(texts), 4).cross_entropies(
            [CharacterModel.estimate(*counts)]
        )
    assert actual[:, 0] == pytest.approx(
        [reference_cross_entropy(training_text, text, 4) for text in texts], abs=1e-3
    )


def test_keeps_known_languages_and_rejects_unknown_languages(spark):
    rng = random.Random(2)
    identifier = LanguageIdentifier.fit(documents(spark, make_labelled_rows()))
    texts = [
        generate_text(rng, 50).upper() + " 123 !!!",
        generate_text(rng, 2, "south"),
        "Это совсем другой язык и другое письмо",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)),
        "12 + 34",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    predictions = sorted(identifier.identify(docs_df).collect())
    assert [row.rejected for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [row.lang_pred for row in predictions[:2] + predictions[4:]] == [
        "north",
        "south",
        "und",
        "und",
    ]
    assert (
        min(row.score for row in predictions[:2])
        > 0.5
        > max(row.score for row in predictions[2:])
    )
    filtered_df = identifier.keep_identified(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "lang", "prediction"),
        [(0, "north", "extra"), (1, "south", "extra")],
    )


def test_every_edge_case_row_gets_a_prediction_based_only_on_text(spark):
    rows = [
        (*row, "north") for row in make_edge_case_rows(long_words=300_000)
    ] + make_labelled_rows(20)
    docs_df = documents(spark, rows)
    predictions = LanguageIdentifier.fit(docs_df).identify(docs_df).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert sum(row.lang_pred == "und" for row in predictions) == 5
    # The two duplicate rows and their copy with a null ID must get the same prediction.
    assert (
        3
        in Counter(
            row[1:] for row in predictions if row.doc_id in (9100, None)
        ).values()
    )


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "42")])
    identifier = LanguageIdentifier.fit(docs_df)
    assert_rows_equal(
        identifier.identify(docs_df),
        [(1, "und", 0.0, None, False), (2, "und", 0.0, None, True)],
    )
    assert collect_rows(identifier.identify(documents(spark, []))) == []


def test_stratified_sample_is_bounded_and_includes_every_language(spark):
    rows = (
        make_labelled_rows(1000)
        + [(0, "the one text of a much copied language", "copied")] * 2000
    )
    sample_df = language._stratified_sample(documents(spark, rows), sample_bytes=30_000)
    bytes_by_lang = dict(
        sample_df.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()
    )
    assert (
        bytes_by_lang.keys() == {"north", "south", "copied"}
        and max(bytes_by_lang.values()) < 11_000
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        load_documents(spark, sample_dir), "doc_id"
    )
    rates = (
        F.avg(flag.cast("int"))
        for flag in (F.col("lang_pred") == F.col("lang"), F.col("rejected"))
    )
    accuracy, rejection_rate = predictions_df.filter("held_out").agg(*rates).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.01
