"""Tests for the backoff automaton, using a recursive n-gram model as the reference."""

import math
import random
import zlib
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.automaton import Smoothing
from tagtide.llm.scoring import score_texts
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    split_lowercase_words,
    generate_text,
    read_table_rows,
)


class ReferenceNgramModel:
    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.grams = Counter()
        self.histories = Counter()
        for ngram in (
            ngram[offset:]
            for text in texts
            for ngram in self.windows(text)
            for offset in range(smoothing.order)
        ):
            self.grams[ngram] += 1
            self.histories[ngram[:-1]] += 1
        self.vocabulary = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    def windows(self, text):
        tokens = (
            ["begin"] * (self.smoothing.order - 1)
            + split_lowercase_words(text)
            + ["end"]
        )
        return list(zip(*(tokens[offset:] for offset in range(self.smoothing.order))))

    def chance(self, ngram):
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.grams[ngram] + 0.1) / (
                history_count + 0.1 * (len(self.vocabulary) + 1)
            )
        estimated_successors = (
            self.smoothing.novelty * max(history_count, 1) ** self.smoothing.growth
        )
        return (self.grams[ngram] + estimated_successors * self.chance(ngram[1:])) / (
            history_count + estimated_successors
        )


def reference_scores(rows, is_held_out, smoothing=Smoothing()):
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], smoothing
    )
    for doc_id, text in rows:
        ngrams = model.windows(text)
        num_in_vocab = sum(model.grams[ngram[-1:]] > 0 for ngram in ngrams)
        unigram_score, score = (
            math.fsum(math.log10(model.chance(ngram[offset:])) for ngram in ngrams)
            for offset in (-1, 0)
        )
        yield doc_id, is_held_out(doc_id), len(ngrams), num_in_vocab, model.histories[
            ()
        ], unigram_score, score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, no_broadcast, order):
    rng = random.Random(order)
    duplicate_text = generate_text(rng, 400)
    rows = [
        (
            doc_id,
            (
                duplicate_text
                if doc_id % 4 == 1
                else generate_text(rng, rng.randint(0, 300))
            ),
        )
        for doc_id in range(120)
    ]
    rows += make_edge_case_rows()
    scores_df = score_texts(
        documents(spark, rows),
        F.col("doc_id") % 3 == 0,
        Smoothing(order),
        block_bytes=30_000,
    )
    expected = reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, Smoothing(order)
    )
    assert_rows_equal(scores_df.drop("perplexity"), list(expected))


def test_scores_match_reference_with_multi_stage_count_aggregation(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, f"in every text {generate_text(rng, 200)}") for doc_id in range(150)
    ]
    with mock.patch("tagtide.llm.blocks._MOST_SENDERS", 5):
        scores_df = score_texts(
            documents(spark, rows), F.col("doc_id") % 3 == 0, block_bytes=10_000
        )
    assert_rows_equal(
        scores_df.drop("perplexity"),
        list(reference_scores(rows, lambda doc_id: doc_id % 3 == 0)),
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a b c", "b c a", ""], Smoothing())
    for history in [("begin", "begin"), (b"a", b"b"), (b"c", b"b"), (b"new", b"new")]:
        assert sum(
            model.chance((*history, token)) for token in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a b")]), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert collect_rows(score_texts(documents(spark, []), F.lit(False))) == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    scores_df = queries.language_model_scores(spark, sample_dir)
    expected = reference_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert_rows_equal(scores_df.drop("perplexity"), list(expected))
    unigram_score, score = (
        scores_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert score > 0.9 * unigram_score
