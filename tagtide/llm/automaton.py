"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history seen in training is a state, and each n-gram is an arc weighted by its log probability.
If a token has no matching arc, the automaton follows the failure arc to the history without its oldest
token, adds the backoff weight, and retries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tagtide.llm.arrays import (
    SortedHashIndex,
    combine_hashes,
    factorize_hashes,
    mix64,
    hash_words,
)

# Sentinel hashes for the begin-of-text and end-of-text markers, distinct from any word hash.
_BEGIN, _END = mix64(np.array([1, 2], np.uint64))

# Tokens per lane. Traversal splits the token stream into lanes and advances them in lockstep.
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation of n-grams up to ``order`` over additively smoothed unigrams.

    A history seen c times gives ``p(w | h) = (c(h w) + t * p(w | shorter h)) / (c + t)``. Its number of
    distinct successors t is estimated by Heaps' law, ``novelty * c ** growth``, so counts alone define the
    model. All out-of-vocabulary words map to one token; including it, each state's probabilities sum to 1.
    """

    order: int = 3
    novelty: float = 2.0
    growth: float = 0.9
    pseudo_count: float = 0.1

    def single(
        self, counts: np.ndarray | int, num_tokens: int, vocab_size: int
    ) -> np.ndarray | float:
        """Return smoothed unigram probabilities, given the training token count and vocabulary size."""
        return (counts + self.pseudo_count) / (
            num_tokens + self.pseudo_count * (vocab_size + 1)
        )

    def followers(self, counts: np.ndarray) -> np.ndarray:
        """Estimate the number of distinct successor tokens of each history from its count."""
        scaled_counts = np.ones(len(counts))
        repeated = np.flatnonzero(counts > 1)
        scaled_counts[repeated] = counts[repeated] ** self.growth
        return self.novelty * scaled_counts


class NGrams:
    """The tokens of a batch of texts and their distinct n-grams up to length ``order``, sorted by hash.

    ``at[k, i]`` is the index of the (k + 1)-gram ending at token i, left-padded with begin markers.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        word_hashes, word_offsets = hash_words(texts)
        self.tokens = np.insert(word_hashes, word_offsets[1:], _END)
        self.offsets = word_offsets + np.arange(len(word_offsets))
        # Hashes of the padding-only histories: entry k consists of k begin markers.
        self.beginnings = np.zeros(order, np.uint64)
        hashes = [self.tokens]
        for length in range(1, order):
            self.beginnings[length:] = combine_hashes(
                self.beginnings[length - 1 : length], _BEGIN
            )
            histories = np.roll(hashes[-1], 1)
            histories[self.offsets[:-1]] = self.beginnings[length]
            hashes.append(combine_hashes(histories, self.tokens))
        self.hashes, ngram_ids, occurrences = factorize_hashes(np.concatenate(hashes))
        self.at = ngram_ids.reshape(order, -1)
        self.levels = occurrences // len(self.tokens)
        self.ends = occurrences - self.levels * len(self.tokens)


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with arcs keyed by the hash of (state, token). ``root`` accepts unknown words and never fails."""

    order: int
    start: int
    root: int
    state_hashes: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    arcs: SortedHashIndex
    arc_targets: np.ndarray
    arc_weights: np.ndarray

    @classmethod
    def build(
        cls,
        ngrams: NGrams,
        counts: np.ndarray,
        num_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the part of the corpus automaton reachable by a batch of texts, from their n-grams' training counts.

        ``num_tokens`` and ``vocab_size`` are the total and distinct token counts of the training data.
        """
        order, root = smoothing.order, len(ngrams.hashes)
        start = root + order - 1
        # The root and padding-only states follow the n-gram states. Each occurs once per training text.
        counts = np.append(counts, np.full(order, counts[ngrams.at[0, -1]]))
        backoff_states = np.append(
            np.full(root + 1, root), np.arange(root, start)
        ).astype(np.int32)
        probs = smoothing.single(counts, num_tokens, vocab_size)
        for level in range(1, order):
            ngram_ids = np.flatnonzero(ngrams.levels == level)
            history_suffix_pairs = np.stack(
                [np.roll(ngrams.at[level - 1], 1), ngrams.at[level - 1]], axis=1
            )
            history_suffix_pairs[ngrams.offsets[:-1], 0] = root + level
            histories, suffixes = history_suffix_pairs.take(
                ngrams.ends.take(ngram_ids), axis=0
            ).T
            history_counts = counts.take(histories)
            # Cap each n-gram's count at its history and suffix counts, since a fingerprint collision can inflate it.
            ngram_counts = np.minimum(
                counts.take(ngram_ids),
                np.minimum(history_counts, counts.take(suffixes)),
            )
            num_successors = smoothing.followers(history_counts)
            probs[ngram_ids] = (
                ngram_counts + num_successors * probs.take(suffixes)
            ) / (history_counts + num_successors)
            counts[ngram_ids], backoff_states[ngram_ids] = ngram_counts, suffixes

        targets = np.where(
            ngrams.levels == order - 1,
            backoff_states[:root],
            np.arange(root, dtype=np.int32),
        )
        targets[ngrams.at[:, ngrams.offsets[1:] - 1]] = start
        observed_ids = np.flatnonzero(counts[:root])
        return cls(
            order=order,
            start=start,
            root=root,
            state_hashes=np.append(ngrams.hashes, ngrams.beginnings),
            failure_targets=backoff_states,
            failure_weights=-np.log10(1 + counts / smoothing.followers(counts)),
            arcs=SortedHashIndex(ngrams.hashes[observed_ids]),
            # A lookup miss (-1) selects the last arc, which is the root's self-loop for unknown words.
            arc_targets=np.append(targets[observed_ids], np.int32(root)),
            arc_weights=np.log10(
                np.append(
                    probs[observed_ids], smoothing.single(0, num_tokens, vocab_size)
                )
            ),
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token in each state and return the next states and log10 probabilities."""
        arc_ids = self.arcs.find(combine_hashes(self.state_hashes.take(states), tokens))
        targets = self.arc_targets.take(arc_ids)
        weights = self.arc_weights.take(arc_ids)
        if len(misses := np.flatnonzero((arc_ids < 0) & (states != self.root))):
            targets[misses], weights[misses] = self.step(
                self.failure_targets.take(states[misses]), tokens[misses]
            )
            weights[misses] += self.failure_weights.take(states[misses])
        return targets, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a batch of texts, in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens. Each lane first consumes that many preceding
        tokens as warm-up, which puts it in the same state as a sequential scan of the whole stream.
        """
        num_warmup = self.order - 1
        stream = np.concatenate(
            [
                np.full(num_warmup, _END),
                tokens,
                np.full(-len(tokens) % _LANE_TOKENS, _END),
            ]
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), self.start)
        weights = np.empty((num_warmup + _LANE_TOKENS, len(lane_starts)))
        for position in range(num_warmup + _LANE_TOKENS):
            states, weights[position] = self.step(
                states, stream[lane_starts + position]
            )
        return weights[num_warmup:].T.ravel()[: len(tokens)]
