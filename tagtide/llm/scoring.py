"""Text scoring with a word n-gram language model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and is never collected on a single node. Each block of
texts fetches the counts of its own n-grams, builds the reachable part of the backoff automaton, and scores
its texts with it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.arrays import segment_sums
from tagtide.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from tagtide.llm.blocks import BLOCK_BYTES, TextBlocks
from tagtide.operators.lookup import Lookup

# A word is identified by a 48-bit fingerprint within its shard. Higher-order n-grams are far more numerous
# and use one byte less, so about one in a million collides with another and shares its count.
_FINGERPRINT_BITS = 48
_SPARE_BITS = 8

_SCORES = ("n_tokens", "n_known", "base_score", "score")
_SCHEMA = "key binary, copies long, n_tokens long, n_known long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all documents for which ``held_out`` is not true, and score every document.

    Tokens are the words, with A-Z lowercased, plus an end-of-text token; a null or empty text has only that
    token. Duplicate rows are all counted. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (in-vocabulary tokens), ``train_tokens``, the log10 probabilities ``base_score`` (unigram model) and
    ``score`` (full model), and ``perplexity``. With no training data, every token maps to the unknown token
    and both scores are 0.
    """
    blocks = TextBlocks.of(docs, F.when(held_out, 0).otherwise(1), block_bytes)
    unigram_flag = np.uint64(blocks.mark(_FINGERPRINT_BITS))
    ngram_mask = ~(
        unigram_flag | np.uint64(blocks.mark(_FINGERPRINT_BITS - _SPARE_BITS) - 1)
    )

    def count_ngrams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngrams = NGrams(texts["text"].combine_chunks(), smoothing.order)
        weights = np.repeat(texts["weight"].to_numpy(), np.diff(ngrams.offsets))
        counts = np.bincount(ngrams.at.ravel(), np.tile(weights, smoothing.order))
        return (
            np.where(
                ngrams.levels == 0,
                ngrams.hashes | unigram_flag,
                ngrams.hashes & ngram_mask,
            ),
            counts,
        )

    counts = blocks.count(count_ngrams, _FINGERPRINT_BITS)
    n_train = counts.marked_total
    vocab_size = counts.marked_kinds

    def score_block(texts: pa.Table, global_counts: np.ndarray) -> pa.Table:
        ngrams = NGrams(texts["text"].combine_chunks(), smoothing.order)
        automaton = BackoffAutomaton.build(
            ngrams, global_counts, n_train, vocab_size, smoothing
        )
        token_counts = global_counts[ngrams.at[0]]
        return pa.table(
            {
                "key": texts["key"],
                "copies": texts["copies"],
                "n_tokens": np.diff(ngrams.offsets),
                "n_known": segment_sums(token_counts > 0, ngrams.offsets),
                "base_score": segment_sums(
                    np.log10(smoothing.single(token_counts, n_train, vocab_size)),
                    ngrams.offsets,
                ),
                "score": segment_sums(
                    automaton.traverse(ngrams.tokens), ngrams.offsets
                ),
            }
        )

    scores = Lookup.store(blocks.apply(counts, score_block, _SCHEMA), "key", "copies")
    return scores.attach(blocks.members, *_SCORES).select(
        "doc_id",
        (F.col("weight") == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
